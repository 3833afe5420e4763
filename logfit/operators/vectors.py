"""Vectors and matrices as columns: dense, sparse, entry lists and row matrices.

Sparse vectors are kept as plain ``(size, indices, values)`` columns where SQL must see
them, and as MLlib ``VectorUDT`` where models consume them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_array(cols: Sequence[str]) -> Column:
    """The given numeric columns, in order, as one ``array<double>``."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """MLlib ``VectorAssembler``: concatenate columns, in order, into one vector."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def to_array(vec: Column | str) -> Column:
    return vector_to_array(vec, "float64")


def to_vector(arr: Column | str) -> Column:
    return array_to_vector(arr)


def sparse_parts(arr: Column) -> tuple[Column, Column, Column]:
    """``size, indices, values`` of the non-zero entries of a double array."""
    idx = F.filter(F.sequence(F.lit(0), F.size(arr) - 1), lambda i: F.get(arr, i) != 0)
    idx = F.when(F.size(arr) > 0, idx).otherwise(F.array().cast("array<int>"))
    vals = F.filter(arr, lambda v: v != 0)
    return F.size(arr).cast("int").alias("size"), idx.cast("array<int>").alias("indices"), vals.alias("values")


def sparse_to_dense(size: Column, indices: Column, values: Column) -> Column:
    """Expand ``(size, indices, values)`` to a dense double array with zeros elsewhere."""
    lookup = F.map_from_arrays(indices, values)
    return F.transform(
        F.sequence(F.lit(0), size - 1),
        lambda i: F.coalesce(F.try_element_at(lookup, i), F.lit(0.0)),
    )


def vector_parts(vec: Column | str) -> Column:
    """The stored struct of an MLlib vector (``type, size, indices, values``), JVM-side.

    For a sparse vector ``indices``/``values`` hold only the stored entries; for a dense
    one ``indices`` is null and ``values`` holds every entry.
    """
    return F.unwrap_udt(vec)


def matrix_from_entries(entries: DataFrame, rows: DataFrame, n_cols: int) -> DataFrame:
    """Dense rows from ``(row, col, value)`` entries; rows with no entries come back zero.

    Entries are grouped per row (at most ``n_cols`` per row), then laid out in order.  The grouped rows are as
    large as the matrix, which Spark's estimate misses, so they are joined by sorting and never broadcast.
    """
    per_row = entries.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("col", "value"))).alias("m"))
    full = rows.select("row").join(per_row.hint("merge"), "row", "left")
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(n_cols - 1)),
        lambda j: F.coalesce(F.try_element_at(F.col("m"), j), F.lit(0.0)),
    )
    return full.select("row", dense.alias("values"))


def row_matrix_stats(df: DataFrame, vec: str = "features") -> DataFrame:
    """Shape, column sums and column non-zero counts of a vector column, in one pass."""
    summary = df.select(Summarizer.metrics("count", "sum", "numNonZeros").summary(F.col(vec)).alias("s"))
    s = summary.select(
        F.col("s.count").alias("num_rows"),
        to_array("s.sum").alias("sums"),
        to_array("s.numNonZeros").alias("nnz"),
    )
    return s.select(
        "num_rows",
        F.posexplode(F.arrays_zip(F.col("sums").alias("sum"), F.col("nnz").alias("nnz"))).alias("col", "z"),
        F.size("sums").alias("num_cols"),
    ).select(
        F.col("col").cast("int"),
        F.col("num_rows").cast("bigint"),
        F.col("num_cols").cast("int"),
        F.col("z.sum").alias("col_sum"),
        F.col("z.nnz").cast("bigint").alias("col_nonzeros"),
    )
