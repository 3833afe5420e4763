"""Scores texts as they arrive, with a classifier that was fitted and saved before.

The file sink lists the files of each finished batch, and the checkpoint knows which rows were read, so a stop and
restart neither loses nor repeats a row.  A text that arrives more than once is scored each time and counts once
when the scores are read.

Run it as a script, which goes on until it is stopped::

    spark-submit -m logfit.streaming.texts <folder of Parquet files> <model-folder> <output-folder> <checkpoint-folder>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfit.plans.text_models import score
from logfit.sources.model_store import load_model

TEXT_SCHEMA = "doc_id bigint, text string, label double"


def text_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Rows of doc_id, text and label from Parquet files, those present and those still to come."""
    reader = spark.readStream.schema(TEXT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_scoring(
    spark: SparkSession, texts: DataFrame, model_dir: str, out_dir: str, checkpoint_dir: str, until_caught_up: bool = True
) -> StreamingQuery:
    """Start, or resume, scoring the unlabelled rows of ``texts`` with the latest model in ``model_dir``."""
    new = texts.where(F.col("label").isNull() & F.col("text").isNotNull())
    scored = score(load_model(spark, model_dir), new)
    query = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).option("path", out_dir)
    return query.trigger(availableNow=True).start() if until_caught_up else query.trigger(processingTime="10 seconds").start()


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per scored doc_id: the probability that its label is 1, and the prediction."""
    saved = spark.read.schema("doc_id bigint, probability double").parquet(out_dir)
    once = saved.groupBy("doc_id").agg(F.max("probability").alias("probability"))
    return once.withColumn("prediction", (F.col("probability") >= 0.5).cast("double"))


def main(argv: list[str]) -> None:
    if len(argv) != 4:
        raise SystemExit("usage: texts <folder of Parquet files> <model-folder> <output-folder> <checkpoint-folder>")
    spark = SparkSession.builder.appName("text-scores").getOrCreate()
    start_scoring(spark, text_stream(spark, argv[0]), *argv[1:], until_caught_up=False).awaitTermination()


if __name__ == "__main__":
    main(sys.argv[1:])
