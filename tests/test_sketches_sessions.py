"""Heavy hitters and visits against brute-force answers on small, skewed inputs."""

from __future__ import annotations

import datetime as dt
import random

from logfit.operators import sessions, sketches


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(7)
    # A made-up skewed key column: one key holds a third of the rows.
    keys = ["hot"] * 3000 + [f"k{rnd.randint(0, 40)}" for _ in range(3000)] + [f"t{i}" for i in range(3000)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "host string").repartition(6)
    n = len(keys)
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    got = {r["key"]: r["estimate"] for r in sketches.heavy_hitters(df, "host", share=0.01, k=2000).collect()}
    for k, c in exact.items():
        if c > 0.01 * n:
            assert k in got
            assert c - 0.001 * n <= got[k] <= c
        if c < 0.005 * n:
            assert k not in got


def test_sessions_match_brute_force(spark):
    base = dt.datetime(2024, 7, 1, 0, 0, 0)
    rnd = random.Random(3)
    rows = []
    for host in ["a", "b", "proxy"]:
        t = base
        for _ in range(300 if host == "proxy" else 40):
            t += dt.timedelta(seconds=rnd.choice([0, 10, 1799, 1800, 1801, 4000, 600]))
            rows.append((host, t, rnd.choice(["/x", "/y", None]), rnd.choice([None, 100, 5])))
    df = spark.createDataFrame(rows, "host string, ts timestamp_ntz, path string, bytes long")
    got = {(r["host"], r["start"]): r for r in sessions.sessionize(df).collect()}

    want = {}
    for host in {r[0] for r in rows}:
        evs = sorted((r for r in rows if r[0] == host), key=lambda r: r[1])
        cur = None
        for r in evs:
            if cur is None or (r[1] - cur["end"]).total_seconds() > 1800:
                cur = {"start": r[1], "end": r[1], "n": 0, "paths": set(), "bytes": 0}
                want[(host, r[1])] = cur
            cur["end"] = r[1]
            cur["n"] += 1
            if r[2] is not None:
                cur["paths"].add(r[2])
            cur["bytes"] += r[3] or 0
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert (g["end"], g["requests"], g["distinct_paths"], g["bytes"]) == (w["end"], w["n"], len(w["paths"]), w["bytes"])
