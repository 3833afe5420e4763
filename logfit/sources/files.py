"""Plain readers and writers: text, CSV (inferred, all-string, headerless and named), Parquet.

These are thin on purpose - Spark's sources do the work.  What they add is the handling the
project's inputs need: a blank first header cell becomes ``_c0``, headerless files take
their names from a side list, and every write replaces earlier output instead of adding
to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value`` (plain or gzip text)."""
    return spark.read.text(path)


def _csv(spark: SparkSession, line_sep: str | None, **options) -> DataFrameReader:
    """A reader for quoted cells that may hold commas, line breaks and doubled quotes; an empty cell is null.

    ``line_sep`` ends a record; by default it is what ends the first line.  If that is CR LF, a CR LF
    within a cell is read as LF.  A file is read by one task, since
    a line break may lie within a cell; many files are read side by side.
    """
    reader = spark.read.options(quote='"', escape='"', multiLine=True, **options)
    return reader.option("lineSep", line_sep) if line_sep else reader


def read_csv_inferred(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """CSV with a header and inferred column types (costs one extra pass over the file)."""
    return _csv(spark, line_sep, header=True, inferSchema=True).csv(path)


def read_csv_strings(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """CSV with a header; every column stays a string."""
    return _csv(spark, line_sep, header=True).csv(path)


def read_csv_named(spark: SparkSession, path: str, names: Sequence[str], line_sep: str | None = None) -> DataFrame:
    """Headerless CSV whose columns are named, in order, by ``names``; all strings."""
    schema = StructType([StructField(name, StringType()) for name in names])
    return _csv(spark, line_sep, header=False).schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Save ``df`` as Parquet at ``path``, replacing earlier output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Save ``df`` as CSV at ``path``, replacing earlier output."""
    df.write.mode("overwrite").csv(path, header=header)


def table_schema(df: DataFrame) -> DataFrame:
    """The columns of ``df`` as rows ``(position, name, type)``, 1-based."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string")


def typed_rows(spark: SparkSession, rows: Sequence[tuple], names: Sequence[str]) -> DataFrame:
    """Build a table from tuples and column names, types inferred from the values."""
    return spark.createDataFrame(list(rows), list(names))


def range_table(spark: SparkSession, n: int, partitions: int) -> DataFrame:
    """The integers 0..n-1 spread over ``partitions`` partitions, column ``id``."""
    return spark.range(0, n, 1, partitions)


def with_source_file(df: DataFrame) -> DataFrame:
    """Add the file each row came from (``_metadata.file_path``)."""
    return df.withColumn("source_file", F.col("_metadata.file_path"))
