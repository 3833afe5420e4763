"""CSV files give the same tables and models as the tables that they were written from."""

from __future__ import annotations

import csv
import os
import re

import duckdb
import pytest

from logfit.plans import ads_models, bike_models, bike_prep, csv_import, spam_models

NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def read(path: str, order: str) -> tuple[list[str], list[tuple]]:
    found = duckdb.sql(f"SELECT * FROM read_parquet('{path}') ORDER BY {order}")
    return found.columns, found.fetchall()


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory):
    """The three data sets as CSV files, with cells that CSV has to quote, and their import."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    files, out = tmp_path_factory.mktemp("files"), str(tmp_path_factory.mktemp("imported") / "out")
    made_up = ['1,5', 'a "quoted" word', "back\\slash", 'ends in \\"', "two\nlines", "two\r\nlines", " 7 ", "7\n", "=1+1", "#"]
    written = {}
    for name in ("ad_budgets", "bike_hours", "spam_rows"):
        columns, rows = read(f"{data_dir}/{name}.parquet", "ALL")
        rows = [list(row) for row in rows]
        if name != "ad_budgets":
            for i, cell in enumerate(made_up):
                rows[5 + i][i + 3] = cell
        written[name] = columns, rows
        with open(files / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator="\n")
            if name != "spam_rows":
                writer.writerow(["" if c == "_c0" else c for c in columns])
            writer.writerows(rows)
    (files / "spam_columns.txt").write_text("\n".join(line for _, line in read(f"{data_dir}/spam_columns.parquet", "position")[1]))
    csv_import.import_csv(spark, str(files), out)
    csv_import.import_csv(spark, str(files), out)  # a second import replaces the first
    return data_dir, out, written


def number(cell: str) -> float | None:
    return float(cell.strip(" ")) if re.fullmatch(NUMBER, cell.strip(" ")) else None


def test_tables_keep_every_cell(imported):
    _, out, written = imported
    for name, (columns, rows) in written.items():
        found, cells = read(f"{out}/tables/{name}.parquet/*.parquet", "ALL")
        assert found == columns
        key = lambda row: tuple((x is None, str(x)) for x in row)
        assert sorted(map(tuple, cells), key=key) == sorted(map(tuple, rows), key=key)


def test_saved_columns_hold_the_numbers_of_the_cells(spark, imported):
    _, out, written = imported
    report = {(r["dataset"], r["column"]): r for r in csv_import.saved_columns(spark, out).collect()}
    assert [c for d, c in report if d == "bike_hours"] == ["instant", *bike_prep.FEATURES, "cnt"]
    assert len(report) == 4 + 14 + 58
    columns, rows = written["bike_hours"]
    for c in bike_prep.FEATURES:
        values = [number(row[columns.index(c)]) for row in rows]
        r = report["bike_hours", c]
        assert (r["type"], r["rows"], r["nulls"]) == ("double", len(rows), values.count(None))
        assert r["total"] == pytest.approx(sum(v for v in values if v is not None))
    assert [report["bike_hours", "instant"][c] for c in ("position", "type", "rows", "nulls", "total")] == [1, "string", len(rows), 0, None]
    columns, rows = written["ad_budgets"]
    r = report["ad_budgets", "radio"]
    values = [row[columns.index("radio")] for row in rows]
    assert (r["position"], r["nulls"], r["total"]) == (2, values.count(None), pytest.approx(sum(filter(None, values))))


def test_models_of_files_equal_those_of_tables(spark, imported, tmp_path):
    data_dir, out, written = imported
    found = {r["reg_param"]: tuple(r) for r in ads_models.ad_sales_regression(spark, f"{out}/tables").collect()}
    for r in ads_models.ad_sales_regression(spark, data_dir).collect():
        assert found[r["reg_param"]] == pytest.approx(tuple(r), rel=1e-9)
    for name in ("bike_hours", "spam_rows"):
        columns, rows = written[name]
        spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns)).write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.read.parquet(f"{data_dir}/spam_columns.parquet").write.parquet(str(tmp_path / "spam_columns.parquet"))
    direct = {r["term"]: r["value"] for r in bike_models.bike_poisson_job(spark, str(tmp_path)).collect()}
    found = {r["term"]: r["value"] for r in bike_models.bike_poisson_job(spark, f"{out}/tables").collect()}
    assert found == pytest.approx(direct, rel=1e-6)
    spam = lambda folder: sorted(map(tuple, spam_models.spam_logistic_job(spark, folder).collect()))
    assert spam(f"{out}/tables") == spam(str(tmp_path))
