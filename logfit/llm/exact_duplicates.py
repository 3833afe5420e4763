"""Documents that hold the same text, white space aside, found by merging sorted runs of digests.

Every partition of the corpus is a run: its digests in order, each with its number of rows and the row to
keep.  In each round the runs of neighbouring partitions are merged, many at a time, until one is left; the results
then go back down the same tree.  A text that fills a third of the corpus is thus one row per run
from the first round on, and no task ever meets all its copies.  DataFrame operations only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfit.session import cut_lineage

#: Runs that are merged into one in each round.
FAN_IN = 64
WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: A second hash beside the digest, so that different texts stay apart even if one of the two collides.
_TEXT = ["digest", "check"]


def _parent(fan_in: int):
    return F.expr(f"run div {fan_in}").cast("int")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = FAN_IN) -> DataFrame:
    """For every row: doc_id, keep_id, group_size, kept and digest (SHA-256 of the text without white space).

    Of rows with the same text, the one with the longest original stays, then the one with the smallest id
    (``keep_id``), then any one; a null id sorts last.  A null text counts as empty.  Exactly one row of each group has
    ``kept``, also if rows are repeated in full.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    bare = F.regexp_replace(text, F.lit(WHITE_SPACE), F.lit(""))
    id_ = docs[id_col]
    rows = docs.select(id_.alias("id"), F.length(text).alias("length"), bare.alias("bare")).select(
        F.struct((-F.col("length")).alias("length"), F.col("id").isNull().alias("last"), "id", F.monotonically_increasing_id().alias("row")).alias("own"),
        F.unhex(F.sha2("bare", 256)).alias("digest"), F.xxhash64("bare").alias("check"), F.spark_partition_id().alias("run"),
    )
    rows = cut_lineage(rows, "digest-runs")
    last = rows.agg(F.max("run")).first()[0] or 0

    merged = rows.groupBy("run", *_TEXT).agg(F.min("own").alias("keep"), F.count("*").alias("group_size"))
    below = []
    while last:
        below.append(merged)
        up = merged.withColumn("run", _parent(fan_in))
        merged = up.groupBy("run", *_TEXT).agg(F.min("keep").alias("keep"), F.sum("group_size").alias("group_size"))
        last //= fan_in
    for runs in reversed(below):
        down = runs.select("run", *_TEXT, _parent(fan_in).alias("parent"))
        merged = down.join(merged.withColumnRenamed("run", "parent"), ["parent", *_TEXT]).drop("parent")
    return rows.join(merged, ["run", *_TEXT]).select(
        F.col("own.id").alias("doc_id"), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("own.row") == F.col("keep.row")).alias("kept"), "digest",
    )
