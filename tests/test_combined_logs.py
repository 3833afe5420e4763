"""Referrer, agent and outage reports against plain Python over the same lines."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

from logfit.plans import combined_logs, logs

_FIELD = r'"((?:[^"\\]|\\.)*)"'
_LINE = re.compile(rf"(\S+) \S+ \S+ \[(\d\d/[A-Z][a-z][a-z]/\d{{4}}:\d\d:\d\d:\d\d) [-+]\d{{4}}\] {_FIELD} \d{{3}} (\d+|-) {_FIELD} {_FIELD}", re.S)


def parsed(spark, data_dir):
    for row in spark.read.parquet(os.path.join(data_dir, "combined_lines.parquet")).collect():
        if match := _LINE.fullmatch(row["line"].rstrip(" \r")):
            try:
                dt.datetime.strptime(match[2], "%d/%b/%Y:%H:%M:%S")
            except ValueError:
                continue
            yield match[1].lower(), match[4], match[5], match[6]


def test_reports_equal_plain_counts(spark, sf001):
    families = sorted(spark.read.parquet(os.path.join(sf001, "agent_families.parquet")).collect(), key=lambda r: r["position"])
    sites, kinds = defaultdict(list), defaultdict(list)
    for host, size, referrer, agent in parsed(spark, sf001):
        site = None
        if match := re.match(r"https?://([^/?#]*)", referrer, re.I):
            site = re.sub(r":\d*$", "", match[1].rpartition("@")[2]).lower() or None
        sites[site].append(host)
        own = next(((f["family"], f["kind"]) for f in families if f["pattern"].lower() in agent.lower()), (None, None))
        kinds[own].append((host, int(size) if size != "-" else 0))
    found = {r["site"]: (r["requests"], r["hosts"]) for r in combined_logs.log_referrer_report(spark, sf001).collect()}
    assert found == {site: (len(hosts), len(set(hosts))) for site, hosts in sites.items()}
    found = {(r["family"], r["kind"]): (r["requests"], r["hosts"], r["bytes"]) for r in combined_logs.log_agent_breakdown(spark, sf001).collect()}
    assert found == {k: (len(v), len({h for h, _ in v}), sum(n for _, n in v)) for k, v in kinds.items()}


def test_outages_equal_plain_gaps(spark, sf001):
    times = sorted(r["ts"] for r in logs.valid_log(spark, sf001).select("ts").distinct().collect())
    gaps = {(a, b, int((b - a).total_seconds())) for a, b in zip(times, times[1:]) if (b - a).total_seconds() >= 3600}
    assert gaps and {tuple(r) for r in logs.log_outages(spark, sf001).collect()} == gaps


def test_visit_sources_equal_plain_visits(spark, sf001):
    people, visits = defaultdict(list), []
    lines = combined_logs.visitor_lines(spark, sf001)
    for r in lines.select("host", "agent", "kind", "ts", "file", "line_no", combined_logs.site(lines["referrer"]).alias("site")).collect():
        if r["kind"] != "crawler":
            people[r["host"], r["agent"]].append((r["ts"], r["file"], r["line_no"], r["site"]))
    for visitor, seen in people.items():
        last = None
        for ts, _, _, site in sorted(seen, key=lambda x: x[:3]):
            if last is None or (ts - last).total_seconds() > 1800:
                visits.append([site, visitor, 0])
            visits[-1][2] += 1
            last = ts
    want = defaultdict(lambda: [0, set(), 0, 0])
    for site, visitor, requests in visits:
        own = want[site]
        own[0] += 1
        own[1].add(visitor)
        own[2] += requests
        own[3] += requests == 1
    found = {r["source"]: tuple(r)[1:] for r in combined_logs.log_visit_sources(spark, sf001).collect()}
    assert found == {k: (a, len(b), c, d) for k, (a, b, c, d) in want.items()}


def test_page_flow_equals_plain_moves(spark, sf001):
    people, moves = defaultdict(list), defaultdict(int)
    raw = {(r["file"], r["line_no"]): r["line"].rstrip(" \r") for r in spark.read.parquet(os.path.join(sf001, "combined_lines.parquet")).collect()}
    for r in combined_logs.visitor_lines(spark, sf001).drop("line").collect():
        if r["kind"] != "crawler":
            people[r["host"], r["agent"]].append((r["ts"], r["file"], r["line_no"], r["status"], r["path"]))
    for seen in people.values():
        last, page, known = None, None, set()
        for ts, file, line_no, status, path in sorted(seen, key=lambda x: x[:3]):
            if last is not None and (ts - last).total_seconds() > 1800:
                if page is not None:
                    moves[page, None] += 1
                page, known = None, set()
            last = ts
            own = path and path.split("?")[0]
            if raw[file, line_no] in known or status not in (200, 304) or own is None or own.lower().endswith((".gif", ".jpg", ".jpeg", ".png")):
                continue
            known.add(raw[file, line_no])
            moves[page, own] += 1
            page = own
        if page is not None:
            moves[page, None] += 1
    total = defaultdict(int)
    for (page, _), n in moves.items():
        total[page] += n
    found = {(r["page"], r["next_page"]): (r["moves"], r["share"]) for r in combined_logs.log_page_flow(spark, sf001).collect()}
    assert found == {k: (n, n / total[k[0]]) for k, n in moves.items()}
    assert sum(n for (page, _), (n, _) in found.items() if page is None) == sum(n for (_, page), (n, _) in found.items() if page is None)


def test_broken_links_equal_plain_lists(spark, sf001):
    lines = combined_logs.valid_combined(spark, sf001)
    broken, answered = defaultdict(list), {}
    for r in lines.withColumn("site", combined_logs.site(lines["referrer"])).collect():
        if r["status"] == 404 and r["path"] is not None and r["site"] is not None:
            broken[r["referrer"], r["path"]].append(r)
        if 200 <= r["status"] < 400:
            answered[r["path"]] = max(r["ts"], answered.get(r["path"], r["ts"]))
    want = {}
    for (referrer, path), own in broken.items():
        last = max(r["ts"] for r in own)
        want[referrer, path] = (own[0]["site"], len(own), len({r["host"] for r in own}), last, path in answered and answered[path] > last)
    found = {(r["referrer"], r["path"]): tuple(r)[2:] for r in combined_logs.log_broken_links(spark, sf001).collect()}
    assert want and found == want and {w[-1] for w in want.values()} == {True, False}
