"""Advertising spend and sales: profile, labelled examples and the stable 60/40 split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfit.functions.hashing import split_label
from logfit.operators import prep
from logfit.session import read_table

FEATURES = ["TV", "radio", "newspaper"]
LABEL = "sales"
SPLIT_SEED = 6012
TRAIN_SHARE = 0.6


def ad_budgets_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, nulls, mean, sample deviation, min and max of each column (repeats counted)."""
    return prep.profile_columns(read_table(spark, data_dir, "ad_budgets"), FEATURES + [LABEL])


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeated in full once; rows with a null feature or label left out."""
    df = read_table(spark, data_dir, "ad_budgets").dropDuplicates(["_c0"])
    return df.dropna(how="any", subset=FEATURES + [LABEL])


def with_split(df: DataFrame) -> DataFrame:
    return df.withColumn("split", split_label(SPLIT_SEED, F.col("_c0"), TRAIN_SHARE))


def ad_labeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales label paired with the [TV, radio, newspaper] feature vector, per row."""
    df = clean_rows(spark, data_dir)
    return df.select(
        F.col("_c0").cast("bigint"),
        F.col(LABEL).alias("label"),
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
    )
