"""Split each key's events into visits separated by more than a gap of silence.

A silence longer than the gap can't lie within a stretch of half a gap, so events are first added up by key,
stretch and item.  Only the stretches, far fewer than the events, are put in order for each key, and a proxy that
writes a third of the log is not a single straggler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logfit.session import cut_lineage


def sessionize(
    events: DataFrame,
    key: str = "host",
    ts: str = "ts",
    gap_seconds: int = 1800,
    item: str = "path",
    amount: str = "bytes",
) -> DataFrame:
    """Visits per ``key``: start, end, events, distinct ``item`` values and summed ``amount``.

    ``ts`` may be ``TIMESTAMP_NTZ`` (wall-clock) or ``TIMESTAMP``; gaps are measured on the
    value as stored, so the session time zone never matters.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    stretch = F.floor(F.timestamp_diff("SECOND", epoch, F.col(ts)) / (gap_seconds / 2))
    # saved once: both the visits and their distinct items are made from this table
    per_item = cut_lineage(
        events.groupBy(F.col(key).alias("k"), stretch.alias("stretch"), F.col(item).alias("item")).agg(
            F.min(ts).alias("first"), F.max(ts).alias("last"), F.count("*").alias("n"), F.sum(amount).alias("amount")
        ),
        "visit-pieces",
    )
    stretches = per_item.groupBy("k", "stretch").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("amount").alias("amount")
    )
    by_key = Window.partitionBy("k").orderBy("stretch")
    before = F.lag("last").over(by_key)
    starts_visit = before.isNull() | (F.timestamp_diff("SECOND", before, F.col("first")) > gap_seconds)
    visit_start = F.max(F.when(F.col("starts"), F.col("first"))).over(by_key.rowsBetween(Window.unboundedPreceding, 0))
    mapped = stretches.withColumn("starts", starts_visit).withColumn("start", visit_start)

    visits = mapped.groupBy("k", "start").agg(
        F.max("last").alias("end"),
        F.sum("n").alias("requests"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("bytes"),
    )
    items = (
        per_item.where(F.col("item").isNotNull())
        .select("k", "stretch", "item")
        .join(mapped.select("k", "stretch", "start"), ["k", "stretch"])
        .groupBy("k", "start")
        .agg(F.count_distinct("item").alias("distinct_items"))
    )
    out = visits.join(items, ["k", "start"], "left")
    return out.select(
        F.col("k").alias(key),
        "start",
        "end",
        F.col("requests").cast("bigint"),
        F.coalesce("distinct_items", F.lit(0)).cast("bigint").alias(f"distinct_{item}s"),
        "bytes",
    )
