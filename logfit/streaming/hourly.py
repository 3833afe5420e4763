"""Streaming requests, errors and distinct hosts per hour of event time.

Lines arrive as log files, in any order and however late.  Each micro-batch counts its own lines per
(hour, host) and saves the counts under its batch id; a batch that is delivered again after a crash
replaces what it saved.  The hourly table adds the batches' counts up when it is read, so no line is
ever too late, and nothing but the list of files already seen is kept between batches.
Distinct hosts are counted from (hour, host) rows, never from a set held in one place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfit.functions.logparse import valid_parsed_fields
from logfit.streaming.ingest import log_file_stream

COUNTS = "hour_host_counts"


def hourly_host_counts(lines: DataFrame) -> DataFrame:
    """Requests and errors per written hour and host of a table of ``line`` rows."""
    valid = valid_parsed_fields(lines, "line")
    return valid.groupBy("day", F.hour("ts").alias("hour"), "host").agg(
        F.count("*").alias("requests"), F.count_if(F.col("status").between(400, 599)).alias("errors")
    )


def save_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Save one micro-batch's counts, in place of any that an earlier attempt left."""
    rows = hourly_host_counts(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(os.path.join(out_dir, COUNTS)))


def run_hourly_counts(spark: SparkSession, input_dir: str, out_dir: str, checkpoint_dir: str,
                      files_per_batch: int | None = None):
    """Start (or resume) the hourly-count stream; stops when all present files are done."""
    return (
        log_file_stream(spark, input_dir, files_per_batch).writeStream
        .foreachBatch(lambda df, bid: save_batch(df, bid, out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Hourly requests, errors and distinct hosts over all batches."""
    schema = "day date, hour int, host string, requests bigint, errors bigint, batch_id bigint"
    saved = spark.read.schema(schema).parquet(os.path.join(out_dir, COUNTS))
    per_host = saved.groupBy("day", "hour", "host").agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    return per_host.groupBy("day", "hour").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("errors").cast("bigint").alias("errors"),
        F.count("*").alias("hosts"),
    ).select(written_hour().alias("hour_start"), "requests", "errors", "hosts")


def written_hour() -> F.Column:
    """The wall-clock start of the hour in columns ``day`` and ``hour``, in no time zone."""
    return F.timestamp_add("HOUR", F.col("hour"), F.col("day").cast("timestamp_ntz"))
