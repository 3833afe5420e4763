"""The demand forecast and the crawler scores: quality on held-out rows, and inputs that leave little to learn."""

from __future__ import annotations

import hashlib
import os
from datetime import date

import numpy as np
import pytest

from logfit.plans.bike_forecast import bike_demand_forecast, dated_records
from logfit.plans.crawlers import log_crawler_scores

BIKES = ["instant", "dteday", "season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit", "temp", "atemp", "hum",
         "windspeed", "casual", "registered", "cnt", "station"]


@pytest.fixture(scope="module")
def larger() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_forecast_beats_station_means(spark, larger):
    found = bike_demand_forecast(spark, larger).toPandas()
    known = dated_records(spark, larger).toPandas()
    ahead = known["day"] >= date(2024, 10, 1)
    assert sorted(found["instant"]) == sorted(known["instant"][ahead])
    assert np.isfinite(found["predicted"]).all() and (found["predicted"] >= 0).all()
    means = known[~ahead].groupby("station")["cnt"].mean()
    error = lambda predicted: ((found["cnt"] - predicted) ** 2).mean() ** 0.5
    assert error(found["predicted"]) <= 0.6 * error(found["station"].map(means))


def bike(instant: int, day: str, station: str, cnt: object, hr: int = 8) -> tuple:
    cells = [instant, day, 1, int(day[:4] == "2024"), int(day[5:7]), hr, 0, 1, 1, 1, 0.4, 0.4, 0.5, 0.1, 0, cnt, cnt, station]
    return tuple(map(str, cells))


def save(spark, rows: list[tuple], path) -> str:
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in BIKES)).write.parquet(str(path / "bike_hours.parquet"))
    return str(path)


def test_new_stations_and_odd_records(spark, tmp_path):
    rows = [bike(i, f"2024-0{1 + i % 9}-11", f"S{i % 2}", 900 if i % 2 else 300, 8 + i % 3) for i in range(200)]
    rows += [bike(1_000, "2024-11-01", "S0", 1), bike(1_001, "2024-11-01", "S1", 1), bike(1_002, "2024-11-01", "new", 1)]
    rows += [bike(1_003, "2024-11-31", "S0", 1), bike(1_004, "2024-12-01", "S0", "?"), rows[-1]]
    found = {r["instant"]: r["predicted"] for r in bike_demand_forecast(spark, save(spark, rows, tmp_path)).collect()}
    assert set(found) == {"1000", "1001", "1002"}
    assert found["1000"] == pytest.approx(300, rel=0.1) and found["1001"] == pytest.approx(900, rel=0.1)
    assert found["1000"] < found["1002"] < found["1001"]


def test_forecast_without_training_records(spark, tmp_path):
    found = bike_demand_forecast(spark, save(spark, [bike(1, "2024-10-01", "S", 5)], tmp_path)).collect()
    assert [(r["instant"], r["cnt"], r["predicted"]) for r in found] == [("1", 5.0, 0.0)]


def area(scores: list[tuple[int, float]]) -> float:
    """The share of (crawler, browser) pairs in which the crawler scores higher; ties count half."""
    ones, zeros = (np.array([s for label, s in scores if label == k]) for k in (1, 0))
    return ((ones[:, None] > zeros).mean() + (ones[:, None] >= zeros).mean()) / 2


def test_crawlers_are_told_by_behaviour(spark, larger):
    found = log_crawler_scores(spark, larger).collect()
    assert len({(r["host"], r["agent"]) for r in found}) == len(found)
    assert all(0 <= r["probability"] <= 1 for r in found)
    unit = lambda r: int(hashlib.md5(f"42:{r['host']}|{r['agent']}".encode()).hexdigest()[:8], 16) / 2**32
    held_out = [(r["declared"], r["probability"]) for r in found if r["declared"] is not None and unit(r) >= 0.7]
    assert sum(label for label, _ in held_out) >= 30
    assert area(held_out) >= 0.95


def test_one_kind_of_visitor(spark, tmp_path):
    line = '{} - - [01/Sep/2024:10:00:00 -0400] "GET /a HTTP/1.1" 200 5 "-" "{}"'
    rows = [("f", i, line.format(f"h{i}", "Browser/1" if i % 2 else "other")) for i in range(12)]
    spark.createDataFrame(rows, "file string, line_no long, line string").write.parquet(str(tmp_path / "combined_lines.parquet"))
    families = [(1, "browser/", "Browser", "browser")]
    spark.createDataFrame(families, "position long, pattern string, family string, kind string").write.parquet(str(tmp_path / "agent_families.parquet"))
    found = log_crawler_scores(spark, str(tmp_path)).collect()
    assert {(r["declared"], r["probability"]) for r in found} == {(0, 0.0), (None, 0.0)} and len(found) == 12
