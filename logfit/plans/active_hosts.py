"""Active visitors over any range of days, from one small saved summary per day.

A summary is a HyperLogLog sketch of the day's hosts (16 KB at most).  Sketches merge, and a host that is added again
changes nothing; so new log files are added without reading earlier ones, late lines go to the summary of their own day,
and files that are added twice after a crash do no harm.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from logfit.plans.logs import valid_log
from logfit.session import cut_lineage, shared_scratch

#: Binary logarithm of a sketch's size; the standard error is 0.8 %.
SKETCH_SIZE = 14
WINDOWS = (1, 7, 30)


def read_summaries(spark: SparkSession, store: str) -> DataFrame:
    """The saved summaries: hosts (a sketch) and day; none if nothing was saved yet."""
    schema = "hosts binary, day date"
    try:
        return spark.read.schema(schema).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def add_requests(requests: DataFrame, store: str) -> None:
    """Add the hosts of new requests (day, host) to the summaries in ``store``; only the days they name are rewritten."""
    new = cut_lineage(requests.groupBy("day").agg(F.hll_sketch_agg("host", SKETCH_SIZE).alias("hosts")), "new-hosts")
    old = read_summaries(requests.sparkSession, store).join(new.select("day"), "day", "left_semi")
    merged = old.unionByName(new).groupBy("day").agg(F.hll_union_agg("hosts").alias("hosts"))
    # saved elsewhere first, since the days that it was made from are replaced
    cut_lineage(merged, "merged-hosts").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store)


def active_hosts(spark: SparkSession, store: str, first: date, last: date) -> float:
    """About how many hosts were active from ``first`` to ``last``, both included."""
    days = read_summaries(spark, store).where(F.col("day").between(first, last))
    return float(days.agg(F.hll_sketch_estimate(F.hll_union_agg("hosts"))).first()[0] or 0)


def active_host_windows(spark: SparkSession, store: str) -> DataFrame:
    """For every saved day and each of ``WINDOWS``: about how many hosts were active in the days up to it."""
    saved = read_summaries(spark, store)
    later = F.explode(F.sequence(F.lit(0), F.lit(max(WINDOWS) - 1))).alias("later")
    ends = saved.select("hosts", "day", later).select("hosts", F.date_add("day", "later").alias("day"), "later")
    ends = ends.join(saved.select("day"), "day", "left_semi")
    windows = ends.withColumn("days", F.explode(F.array(*map(F.lit, WINDOWS)))).where("later < days")
    return windows.groupBy("day", "days").agg(F.hll_sketch_estimate(F.hll_union_agg("hosts")).cast("double").alias("approx_hosts"))


def log_active_hosts(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Daily, weekly and monthly active hosts of the log; ``store`` keeps the summaries and is extended by later runs."""
    store = store or shared_scratch(spark, "active-hosts")
    add_requests(valid_log(spark, data_dir), store)
    return active_host_windows(spark, store)
