"""Main components of very wide, sparse rows, without a matrix of width times width.

A few random directions are multiplied again and again by the rows and their transpose, which turns them towards the
directions that hold most of the rows' length.  Each round is one pass over the rows; the driver and every task
hold one number per used column and direction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Directions beyond those asked for, which speed up the approach.
SPARE = 10
#: Rounds end when no sum of leading squares grows by more than this share.
TOLERANCE = 1e-4
MOST_ROUNDS = 40


def _products(batch: pd.DataFrame, columns: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each row times the directions; with the row, column and value of all entries."""
    size = batch["indices"].str.len().to_numpy(int)
    row = np.repeat(np.arange(len(batch)), size)
    index = np.concatenate([*batch["indices"], np.zeros(0, np.int32)]).astype(np.int64)
    value = np.concatenate([*batch["values"], np.zeros(0)])
    column = np.searchsorted(columns, index)
    out = np.zeros((len(batch), directions.shape[1]))
    filled = np.flatnonzero(size)
    if len(filled):
        out[filled] = np.add.reduceat(directions[column] * value[:, None], (np.cumsum(size) - size)[filled])
    return out, row, column, value


def main_directions(rows: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The used columns, ascending, and ``k`` directions over them, at right angles and of length 1.

    ``rows`` has ``indices`` (distinct column numbers) and ``values``.  The first directions hold the most of the rows'
    squared length.  With fewer columns than ``k`` there are as many directions as columns.
    """
    spark = rows.sparkSession
    columns = np.sort(rows.select(F.explode("indices").alias("i")).distinct().toPandas()["i"].to_numpy(np.int64))
    width = min(k + SPARE, len(columns))
    if not width:
        return columns, np.zeros((0, 0))
    directions = np.linalg.qr(np.random.default_rng(42).normal(size=(len(columns), width)))[0]
    names = [f"d{i}" for i in range(width)]
    before = np.zeros(k)
    for _ in range(MOST_ROUNDS):
        shared = spark.sparkContext.broadcast((columns, directions))

        def turn(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            columns, directions = shared.value
            total = np.zeros_like(directions)
            for batch in batches:
                out, row, column, value = _products(batch, columns, directions)
                if len(column):
                    order = np.argsort(column, kind="stable")
                    first = np.flatnonzero(np.diff(column[order], prepend=-1))
                    total[column[order][first]] += np.add.reduceat(out[row[order]] * value[order, None], first)
            used = np.flatnonzero(total.any(axis=1))
            yield pd.DataFrame(total[used], columns=names).assign(column=used)

        turned = rows.select("indices", "values").mapInPandas(turn, ", ".join(f"{n} double" for n in names) + ", column long")
        found = turned.groupBy("column").agg(*[F.sum(n).alias(n) for n in names]).toPandas()
        product = np.zeros_like(directions)
        product[found["column"]] = found[names]
        shared.destroy()
        lengths, mix = np.linalg.eigh(directions.T @ product)
        best = directions @ mix[:, ::-1][:, :k]
        sums = np.zeros(k)
        sums[: best.shape[1]] = lengths[::-1][:k]
        sums = sums.cumsum()
        if (sums - before <= TOLERANCE * sums).all():
            break
        before, directions = sums, np.linalg.qr(product)[0]
    return columns, best


def components(rows: DataFrame, k: int) -> DataFrame:
    """Add ``components``: the dot products of each row with the ``k`` main directions of all rows; zeros where there are fewer."""
    columns, directions = main_directions(rows, k)
    shared = rows.sparkSession.sparkContext.broadcast((columns, np.pad(directions, ((0, 0), (0, k - directions.shape[1])))))

    @F.pandas_udf("array<double>")
    def project(indices: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series(list(_products(pd.DataFrame({"indices": indices, "values": values}), *shared.value)[0]), dtype=object)

    return rows.withColumn("components", project("indices", "values"))
