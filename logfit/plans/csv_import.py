"""Import of the three data sets that arrive as CSV files: advertising, bike rentals and e-mail features.

The input folder holds ``ad_budgets.csv`` (with a header), ``bike_hours.csv`` (with a header), ``spam_rows.csv``
(without one) and ``spam_columns.txt`` (its column names, one a line); each may be a folder of such files.  The
output folder gets two folders that replace earlier ones:

* ``tables``: the cells as they stand in the files, under the names that the modelling jobs read, so that every job
  runs on files as on tables, for instance ``ads_models.ad_sales_regression(spark, "<output>/tables")``;
* ``typed``: the same rows with the columns that are modelled, as numbers.

Run it as a script::

    spark-submit -m logfit.plans.csv_import <input-folder> <output-folder>
"""

from __future__ import annotations

import os
import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfit.plans import ads_prep, bike_prep, spam_prep
from logfit.session import read_table
from logfit.sources.files import read_csv_inferred, read_csv_named, read_csv_strings, write_parquet
from logfit.sources.logfiles import read_log_lines


def import_csv(spark: SparkSession, in_dir: str, out_dir: str, line_sep: str | None = None) -> None:
    """Save the CSV files of ``in_dir`` as Parquet tables; ``line_sep`` ends a record (default: what ends the first line)."""
    tables = os.path.join(out_dir, "tables")
    source = lambda name: os.path.join(in_dir, name)
    save = lambda df, name: write_parquet(df, os.path.join(tables, f"{name}.parquet"))

    names = read_log_lines(spark, source("spam_columns.txt")).select(F.col("line_no").cast("int").alias("position"), "line")
    save(names, "spam_columns")
    width = read_table(spark, tables, "spam_columns").count()
    # the jobs tell an empty cell from a missing one nowhere, but row keys are made of the cells as written
    spam = read_csv_named(spark, source("spam_rows.csv"), [f"_c{k}" for k in range(width)], line_sep)
    save(spam.fillna(""), "spam_rows")
    save(read_csv_strings(spark, source("bike_hours.csv"), line_sep).fillna(""), "bike_hours")
    ads = read_csv_inferred(spark, source("ad_budgets.csv"), line_sep)
    save(ads.withColumns({c: F.col(c).cast("double") for c in ads_prep.FEATURES + [ads_prep.LABEL]}), "ad_budgets")

    for name, df in typed_tables(spark, tables).items():
        write_parquet(df, os.path.join(out_dir, "typed", name))


def typed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The modelled columns of the three data sets as numbers, in file order; repeated rows stay."""
    ads = read_table(spark, data_dir, "ad_budgets").drop("_c0")
    bikes = read_table(spark, data_dir, "bike_hours").withColumn("instant", F.nullif("instant", F.lit("")))
    return {
        "ad_budgets": ads.select(*[F.col(c).cast("double") for c in ads.columns]),
        "bike_hours": bike_prep.typed_cells(bikes),
        "spam_rows": spam_prep.typed(spam_prep.raw_rows(spark, data_dir), spam_prep.clean_names(spark, data_dir)),
    }


def saved_columns(spark: SparkSession, out_dir: str) -> DataFrame:
    """What every column of the saved typed tables holds: dataset, position, column, type, rows, nulls and total.

    The total adds up all values; it is null for text and for columns without values.
    """
    reports = []
    for name in ("ad_budgets", "bike_hours", "spam_rows"):
        df = spark.read.parquet(os.path.join(out_dir, "typed", name))
        columns = [
            F.struct(
                F.lit(name).alias("dataset"), F.lit(i).alias("position"), F.lit(field.name).alias("column"),
                F.lit(field.dataType.simpleString()).alias("type"), F.count("*").alias("rows"),
                F.count_if(F.col(field.name).isNull()).alias("nulls"),
                (F.sum(field.name) if field.dataType.simpleString() == "double" else F.lit(None).cast("double")).alias("total"),
            )
            for i, field in enumerate(df.schema, 1)
        ]
        reports.append(df.agg(F.array(*columns).alias("columns")).select(F.inline("columns")))
    return reduce(DataFrame.unionByName, reports)


def main(argv: list[str]) -> None:
    if len(argv) != 2:
        raise SystemExit("usage: csv_import <input-folder> <output-folder>")
    spark = SparkSession.builder.appName("csv-import").getOrCreate()
    import_csv(spark, *argv)
    saved_columns(spark, argv[1]).show(100, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
