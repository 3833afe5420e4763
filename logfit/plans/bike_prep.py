"""Hourly bike rentals: typed table, category levels, splits and feature encodings.

``bike_hours`` arrives as all-string CSV cells; records re-sent at the end of the table are
exact copies of a record with the same ``instant`` and are dropped.  Modelling jobs use
complete records split 70/30 by a hash of ``instant``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfit.functions.hashing import split_label
from logfit.functions.numbers import strict_double
from logfit.operators import features, prep
from logfit.session import read_table

CATEGORICAL = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]
CONTINUOUS = ["temp", "atemp", "hum", "windspeed"]
FEATURES = CATEGORICAL + CONTINUOUS
LABEL = "cnt"
LABEL_PARTS = ["cnt", "casual", "registered"]
SPLIT_SEED = 42
TRAIN_SHARE = 0.7


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record: copies of a record share its ``instant`` and are dropped."""
    return read_table(spark, data_dir, "bike_hours").dropDuplicates(["instant"])


def typed_cells(raw: DataFrame) -> DataFrame:
    """The record number as text and the modelling columns as doubles (bad cells null)."""
    return raw.select(F.col("instant").cast("string"), *[strict_double(F.col(c)).alias(c) for c in FEATURES + [LABEL]])


def bike_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling columns cast to double (bad cells null), with a completeness flag."""
    typed = typed_cells(raw_records(spark, data_dir))
    numeric = FEATURES + [LABEL]
    complete = F.lit(True)
    for c in numeric:
        complete = complete & F.col(c).isNotNull()
    shown = ["season", "hr", "weathersit", "temp", "hum", "windspeed", "cnt"]
    rest = [c for c in numeric if c not in shown]
    return typed.select("instant", *shown, complete.alias("complete"), *rest)


def complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete typed records with their train/test split."""
    typed = bike_typed_table(spark, data_dir).where("complete").drop("complete")
    return typed.withColumn("split", split_label(SPLIT_SEED, F.col("instant"), TRAIN_SHARE))


def bike_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed values per categorical column (null counted), with their counts."""
    rows = read_table(spark, data_dir, "bike_hours").distinct()
    cells = rows.select(*[F.nullif(F.trim(F.col(c)), F.lit("")).alias(c) for c in CATEGORICAL])
    return prep.category_levels(cells, CATEGORICAL)


def bike_assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve features, in order, as one array per complete record; label cnt."""
    features.reject_leaks(FEATURES, LABEL_PARTS)
    df = complete_records(spark, data_dir)
    return df.select("instant", F.array(*[F.col(c) for c in FEATURES]).alias("features"), F.col(LABEL).alias("label"))


def bike_weather_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather levels indexed by frequency (most frequent 0), from a fitted StringIndexer."""
    rows = read_table(spark, data_dir, "bike_hours").distinct()
    levels = rows.select(F.trim("weathersit").alias("level")).where(F.col("level") != "")
    model = features.frequency_indexer(levels, "level")
    counts = levels.groupBy("level").agg(F.count("*").alias("rows"))
    return model.transform(counts).select("level", "rows", F.col("index").alias("index"))


def bike_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator blocks for the eight categorical columns, largest level of each dropped."""
    df = complete_records(spark, data_dir)
    enc = features.fit_one_hot(df, CATEGORICAL)
    return df.select("instant", enc.expr().alias("onehot"))


def bike_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous features standardized with training-row statistics, on both splits."""
    df = complete_records(spark, data_dir)
    scaler = features.fit_standardizer(df.where(F.col("split") == "train"), CONTINUOUS)
    return df.select("instant", "split", *scaler.exprs("_z"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random 70/30 split of every rental row (repeats included)."""
    rows = read_table(spark, data_dir, "bike_hours").select("instant")
    return prep.random_split_labels(rows, [0.7, 0.3], 42)
