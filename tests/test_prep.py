"""Preparation helpers: strict casts, key hashes, names, ids, vectors and profiles."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logfit.functions.hashing import unit_hash
from logfit.functions.names import check_distinct, clean_name
from logfit.functions.numbers import strict_double
from logfit.operators import vectors


def test_strict_double(spark):
    cells = ["1", " 2.5", "-3.", ".5", "", "?", "1e5", "abc", " ", "+7"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(strict_double(F.col("c"))).collect()]
    assert got == [1.0, 2.5, -3.0, 0.5, None, None, None, None, None, 7.0]


def test_unit_hash_known_value(spark):
    v = spark.range(1).select(unit_hash(42, F.lit(0))).first()[0]
    assert abs(v - 0.66052864654921) < 1e-12


def test_clean_names_and_collisions():
    assert clean_name("char_freq_;") == "char_freq_semicolon"
    assert clean_name("char_freq_$") == "char_freq_dollar"
    with pytest.raises(ValueError):
        check_distinct(["a_semicolon", "b", "a_semicolon"])


def test_rebuilt_matrix_rows_are_never_broadcast(spark, tmp_path):
    spark.createDataFrame([(i, [0.0, float(i % 3)]) for i in range(50)], "row long, f array<double>").write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    entries = rows.select("row", F.posexplode("f").alias("col", "value")).where("value != 0")
    built = vectors.matrix_from_entries(entries, rows, 2)
    assert {r["row"]: r["values"] for r in built.collect()} == {i: [0.0, float(i % 3)] for i in range(50)}
    assert "Broadcast" not in built._jdf.queryExecution().executedPlan().toString()
