"""Active hosts from daily summaries, weekly retention, and main components against exact results."""

from __future__ import annotations
from datetime import date, timedelta

import numpy as np
import pytest

from logfit.operators import components
from logfit.plans import active_hosts, logs
from logfit.plans.logs_sql import LOG_WEEKLY_RETENTION_SQL
from tests.oracle import assert_same


def test_weekly_retention_equals_sql(spark, sf001):
    assert_same(logs.log_weekly_retention(spark, sf001), LOG_WEEKLY_RETENTION_SQL, sf001)


def test_windows_from_summaries_that_grew(spark, sf001, tmp_path):
    requests = logs.valid_log(spark, sf001).select("day", "host", "file").distinct().cache()
    store = str(tmp_path / "store")
    files = sorted(r["file"] for r in requests.select("file").distinct().collect())
    for wave in (files[::2], files[1::2], files[:5]):  # any order; some files come again
        active_hosts.add_requests(requests.where(requests["file"].isin(wave)), store)
    by_day = {}
    for r in requests.collect():
        by_day.setdefault(r["day"], set()).add(r["host"])
    exact = lambda first, last: len(set().union(*(hosts for day, hosts in by_day.items() if first <= day <= last)))
    found = {(r["day"], r["days"]): r["approx_hosts"] for r in active_hosts.active_host_windows(spark, store).collect()}
    assert set(found) == {(day, days) for day in by_day for days in (1, 7, 30)}
    for (day, days), hosts in found.items():
        assert hosts == pytest.approx(exact(day - timedelta(days - 1), day), rel=0.05)
    first, last = date(2024, 7, 5), date(2024, 8, 9)
    assert active_hosts.active_hosts(spark, store, first, last) == pytest.approx(exact(first, last), rel=0.05)
    assert active_hosts.active_hosts(spark, store, date(2030, 1, 1), date(2030, 1, 2)) == 0


def test_directions_are_at_right_angles(spark):
    rows = spark.createDataFrame([([0, 5], [1.0, 2.0]), ([5], [1.0]), ([], [])], "indices array<int>, values array<double>")
    columns, directions = components.main_directions(rows, 10)
    assert columns.tolist() == [0, 5] and directions.T @ directions == pytest.approx(np.eye(2), abs=1e-9)
    assert [len(r["components"]) for r in components.components(rows, 10).collect()] == [10, 10, 10]
    assert [r["components"] for r in components.components(rows.where("size(indices) = 0"), 3).collect()] == [[0.0] * 3]
