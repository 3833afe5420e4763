"""Saved pipelines that can be replaced while others load them.

Every save makes a new folder and is listed only when it is complete; loading takes the latest one listed.  A save that
breaks off is therefore never seen, and a job that is reading an older model can go on.
"""

from __future__ import annotations

import os
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LIST = "saved"


def latest_model(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """Number and folder name of the latest complete model, or None."""
    try:
        listed = spark.read.schema("number int, name string").parquet(os.path.join(folder, LIST))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    found = listed.orderBy(F.desc("number"), "name").first()
    return tuple(found) if found else None


def save_model(model: PipelineModel, spark: SparkSession, folder: str) -> None:
    """Save ``model`` in ``folder`` as the latest one."""
    number, _ = latest_model(spark, folder) or (0, None)
    name = f"model-{uuid.uuid4().hex}"
    model.save(os.path.join(folder, name))
    spark.createDataFrame([(number + 1, name)], "number int, name string").coalesce(1).write.mode("append").parquet(os.path.join(folder, LIST))


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The latest model saved in ``folder``."""
    found = latest_model(spark, folder)
    if found is None:
        raise FileNotFoundError(f"no model in {folder}")
    return PipelineModel.load(os.path.join(folder, found[1]))
