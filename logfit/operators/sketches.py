"""Bounded-memory summaries: distinct counts, quantiles and heavy hitters.

* Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): a few KB per group,
  exact while a group holds few values, mergeable across partitions and days.
* Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna style summary).
* Heavy hitters use ``approx_top_k``, a frequent-items sketch of fixed size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, key: str, value: str, lg_k: int = 14, out: str = "approx") -> DataFrame:
    """Approximate distinct ``value`` per ``key`` from one HLL sketch per key."""
    sketches = df.groupBy(key).agg(F.hll_sketch_agg(value, lg_k).alias("sketch"))
    return sketches.select(key, F.hll_sketch_estimate("sketch").cast("bigint").alias(out))


def approx_quantiles(df: DataFrame, value: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One row per probability ``q`` with an approximate quantile of ``value``.

    Rank error is at most ``1 / accuracy`` of the non-null count.
    """
    got = df.agg(F.percentile_approx(value, list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("x"))
    return got.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.x").alias(value)
    )


def heavy_hitters(df: DataFrame, column: str, share: float, k: int = 10_000) -> DataFrame:
    """Keys of ``column`` that hold more than ``share`` of all rows: key, estimate, total.

    One aggregation whose sketch tracks ``k`` keys, so an estimate is off by less than ``4 / k`` of all
    rows.  No key above the share is missed; one slightly below it may be reported.
    """
    top = F.call_function("approx_top_k", F.col(column), F.lit(int(2 / share)), F.lit(k))
    found = df.agg(top.alias("top"), F.count("*").alias("total"))
    hits = found.select(F.inline("top").alias("key", "estimate"), "total")
    return hits.where(F.col("key").isNotNull() & (F.col("estimate") > F.col("total") * (share - 4 / k)))
