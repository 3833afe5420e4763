"""Forecast of hourly rentals per station from earlier records, for planning where bikes are needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfit.functions.numbers import strict_double
from logfit.operators import models
from logfit.operators.features import fit_one_hot
from logfit.operators.vectors import to_vector
from logfit.plans.bike_prep import FEATURES, LABEL, raw_records
from logfit.session import cut_lineage

FORECAST_FROM = "2024-10-01"
#: A station's level counts in full once its expected rentals pass this number by far; before, it leans towards 1.
LEVEL_WEIGHT = 500.0
LEVELS = ["shape", "mnth", "weathersit"]
NUMBERS = ["yr", "holiday", "temp", "atemp", "hum", "windspeed"]


def dated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete records with a real date: instant, station, day, shape, the features and cnt.

    ``shape`` numbers the hours of working days and of other days apart, since commuters follow other hours.
    """
    cells = [strict_double(F.col(c)).alias(c) for c in [*FEATURES, LABEL]]
    typed = raw_records(spark, data_dir).select("instant", "station", F.col("dteday").try_cast("date").alias("day"), *cells)
    return typed.dropna(subset=["day", *FEATURES, LABEL]).withColumn("shape", F.col("hr") * 2 + F.col("workingday"))


def forecast(train: DataFrame, ahead: DataFrame) -> DataFrame:
    """Predict ``cnt`` of the rows ``ahead`` from calendar, weather and station.

    One Poisson model of all stations multiplies the effects of year, month, hour and weather.  A station's level is
    what it rented out in training over what that model expects of it; a station without training records has
    level 1.  No forecast exceeds the busiest hour in training.  Without any rentals in training all forecasts are 0.
    """
    most = train.agg(F.max(LABEL)).first()[0]
    if not most:
        return ahead.withColumn("predicted", F.lit(0.0))
    levels = fit_one_hot(train, LEVELS)
    features = to_vector(F.concat(levels.expr(), F.array(*NUMBERS)))
    design = models.training_cache(train.select("station", F.col(LABEL).alias("label"), features.alias("features")))
    try:
        model = models.fit_glm(design, "poisson", "log", lam=1e-4, max_iter=50)
        by_station = cut_lineage(model.transform(design).groupBy("station").agg(
            ((F.sum("label") + LEVEL_WEIGHT) / (F.sum("prediction") + LEVEL_WEIGHT)).alias("level")
        ), "station-levels")
    finally:
        design.unpersist()
    expected = model.transform(ahead.withColumn("features", features)).join(by_station, "station", "left")
    level = F.coalesce("level", F.lit(1.0))
    return expected.withColumn("predicted", F.least(F.col("prediction") * level, F.lit(most))).drop("features", "prediction", "level")


def bike_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every station's hourly rentals for the last quarter of 2024 from the records before it."""
    records = dated_records(spark, data_dir)
    first = F.lit(FORECAST_FROM).cast("date")
    found = forecast(records.where(F.col("day") < first), records.where(F.col("day") >= first))
    return found.select("instant", "station", "day", "hr", "cnt", "predicted")
