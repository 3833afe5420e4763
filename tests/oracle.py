"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "access_lines", "tld_countries", "ad_budgets", "spam_columns", "spam_rows", "bike_hours", "text_samples",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows(records, digits: int) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 6) -> None:
    """Same column names, same row multiset (floats rounded to ``digits``)."""
    con = duck(data_dir)
    expected = con.execute(sql)
    names = [d[0] for d in expected.description]
    exp_rows = expected.fetchall()
    got = spark_df.collect()
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    got_rows = rows([tuple(r) for r in got], digits)
    want_rows = rows(exp_rows, digits)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    for g, w in zip(got_rows, want_rows):
        assert g == w, (g, w)
