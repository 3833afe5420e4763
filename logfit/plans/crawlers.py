"""Find crawlers by what they do: learned from visitors whose agent names its kind, applied to all visitors."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfit.functions.hashing import unit_hash
from logfit.operators.vectors import assemble, to_array
from logfit.plans.combined_logs import site, visitor_lines
from logfit.session import cut_lineage

TRAIN_SEED = 42
TRAIN_SHARE = 0.7
#: Requests are counted per stretch of so many seconds, which shows pace without putting a visitor's lines in order.
STRETCH_SECONDS = 60
FEATURES = [
    "log_requests", "log_stretches", "pace", "pace_spread", "log_span", "days", "hours", "new_pages", "errors", "missing", "unchanged",
    "images", "rules_file", "no_referrer", "sites", "only_heads", "mean_bytes",
]


def visitor_behaviour(lines: DataFrame) -> DataFrame:
    """One row per visitor (host and agent) with its kind, requests and what ``FEATURES`` names.

    Lines are counted by visitor and minute first, so the lines of a busy proxy never meet in one task.
    """
    total = lambda condition: F.count_if(condition).alias
    path, status = F.lower("path"), F.col("status")
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts"))
    stretch = F.floor(seconds / STRETCH_SECONDS)
    counted = lines.groupBy("host", "agent", "kind", stretch.alias("stretch")).agg(
        F.count("*").alias("n"),
        F.min("day").alias("day"),
        F.min(F.hour("ts")).alias("hour"),
        F.hll_sketch_agg(F.coalesce("path", F.lit("")), 10).alias("pages"),
        total(status.between(400, 599))("errors"),
        total(status == 404)("missing"),
        total(status == 304)("unchanged"),
        total(path.rlike(r"\.(gif|jpe?g|png|css|js|ico)$"))("images"),
        total(path.startswith("/robots.txt"))("rules_file"),
        total(F.col("referrer").isin("-", ""))("no_referrer"),
        total(site(F.col("referrer")).isNotNull())("sites"),
        total(F.col("request").startswith("HEAD "))("only_heads"),
        F.sum("bytes").alias("bytes"),
    )
    n = F.sum("n")
    part = lambda name: (F.sum(name) / n).alias(name)
    return counted.groupBy("host", "agent", "kind").agg(
        n.alias("requests"),
        F.log1p(n).alias("log_requests"),
        F.log1p(F.count("*")).alias("log_stretches"),
        F.avg("n").alias("pace"),
        (F.stddev_pop("n") / F.avg("n")).alias("pace_spread"),
        F.log1p(F.max("stretch") - F.min("stretch")).alias("log_span"),
        F.count_distinct("day").cast("double").alias("days"),
        F.count_distinct("hour").cast("double").alias("hours"),
        (F.hll_sketch_estimate(F.hll_union_agg("pages")) / n).alias("new_pages"),
        *map(part, ["errors", "missing", "unchanged", "images", "rules_file", "no_referrer", "sites", "only_heads"]),
        F.log1p(F.coalesce(F.sum("bytes"), F.lit(0)) / n).alias("mean_bytes"),
    )


def crawler_probability(visitors: DataFrame, declared: Column, trains: Column) -> DataFrame:
    """Add ``probability`` (that a visitor is a crawler), learned from rows of ``trains`` with a known ``declared`` (0 or 1).

    Crawlers are few, so both kinds get the same weight in total.  If one kind is missing, every visitor gets
    the known one, and 0.5 if both are.
    """
    known = assemble(visitors, FEATURES).select("*", declared.alias("label"))
    train = known.where(trains & F.col("label").isNotNull())
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    if len(counts) < 2:
        return visitors.withColumn("probability", F.lit(float(next(iter(counts), 0.5))))
    weight = F.when(F.col("label") == 1, 1 / counts[1]).otherwise(1 / counts[0]) * sum(counts.values()) / 2
    forest = RandomForestClassifier(numTrees=100, maxDepth=8, minInstancesPerNode=2, weightCol="weight", seed=42)
    scored = forest.fit(train.withColumn("weight", weight)).transform(known)
    return scored.select(*visitors.columns, to_array("probability")[1].alias("probability"))


def log_crawler_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each visitor is a crawler, by its behaviour alone; ``declared`` is what its agent says, if anything."""
    visitors = cut_lineage(visitor_behaviour(visitor_lines(spark, data_dir)), "visitor-behaviour")
    declared = F.when(F.col("kind") == "crawler", 1).when(F.col("kind") == "browser", 0)
    trains = unit_hash(TRAIN_SEED, F.concat_ws("|", "host", "agent")) < TRAIN_SHARE
    scored = crawler_probability(visitors, declared, trains)
    return scored.select("host", "agent", "requests", declared.alias("declared"), "probability")
