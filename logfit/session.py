"""Helpers over the caller's session: table paths and the shared scratch folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_scratch(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared scratch root (see ``scratch_root``)."""
    return os.path.join(scratch_root(spark).removeprefix("file:"), f"{purpose}-{uuid.uuid4().hex}")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate output: ``spark.checkpoint.dir``.

    A local session without one gets a fresh private folder (local mode has no executors
    to lose); a cluster session without one is an error, since machine-local folders are
    not visible to other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        base = tempfile.mkdtemp(prefix="logfit-")
        spark.sparkContext.setCheckpointDir(base)
        return spark.sparkContext.getCheckpointDir() or base
    raise RuntimeError("spark.checkpoint.dir is not set; a shared folder is required")


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared scratch folder and read it back.

    Later plans start from the saved rows: a lost executor re-reads them instead of
    recomputing the whole chain, and the optimizer no longer re-plans wide upstream
    projections for every model fit.
    """
    path = shared_scratch(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def python_batches(spark: SparkSession, most_rows: int) -> Iterator[None]:
    """Hand at most ``most_rows`` rows at a time to Python functions of plans that run inside the block.

    Spark holds several copies of a batch outside its heap, for every task.  A smaller limit of the session
    stays, and its own setting returns after the block.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if int(before) <= 0 or int(before) > most_rows:  # zero or less means no limit
        spark.conf.set(name, str(most_rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over at least the cluster's default parallelism before heavy per-row work.

    A scan of a few large row groups yields a few partitions, so a regex parse would run on
    a few cores; such input is redistributed round-robin.  Input that already has enough
    partitions (any large table) is returned unchanged - no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
