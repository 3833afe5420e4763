"""The log-line parser on hand-written lines, including malformed ones."""

from __future__ import annotations

import datetime as dt

from logfit.functions.logparse import valid_parsed_fields, with_parsed_fields

# Lines made up for the test, in Common Log Format and broken variants of it.
LINES = {
    "plain": 'u8.example.net - - [01/Jan/2024:00:00:07 -0400] "GET /error/69.html HTTP/1.0" 404 -',
    "upper_host": 'HOST1.Example.JP - - [02/Jul/2024:10:00:00 -0400] "GET /a.html HTTP/1.1" 200 10',
    "named_user": 'h2.example.ca - usr1010 [02/Jul/2024:12:10:21 -0400] "GET /docs/a.txt" 200 2217',
    "quoted": 'h3.example.com - - [01/Jul/2024:07:36:50 -0400] "GET /s?q=\\"a 404 b\\"&x=/y HTTP/1.1" 200 2360',
    "no_protocol": 'h4.example.com - - [03/Jul/2024:13:00:42 -0400] "GET /p.html" 404 -',
    "midnight": 'h5.example.com - - [31/Jul/2024:23:59:59 -0400] "GET /late HTTP/1.0" 200 5',
    "big": 'h6.example.nl - - [23/Jul/2024:02:12:44 -0400] "GET /iso HTTP/1.0" 200 4148999367',
    "crlf": 'h7.example.com - - [01/Jul/2024:09:46:17 -0400] "GET /img.gif HTTP/1.0" 304 0 \r',
    "jun31": 'h8.example.com - - [31/Jun/2024:01:00:00 -0400] "GET / HTTP/1.0" 200 1',
    "day00": 'h9.example.com - - [00/Aug/2024:01:00:00 -0400] "GET / HTTP/1.0" 200 1',
    "sec60": 'h10.example.com - - [01/Aug/2024:01:00:60 -0400] "GET / HTTP/1.0" 200 1',
    "lower_month": 'h11.example.com - - [01/aug/2024:01:00:00 -0400] "GET / HTTP/1.0" 200 1',
    "truncated": 'cache01.proxy.example.net - - [09/Jul/2024:01:57:15 -0400] "GET /n.html HTTP/1.0" 20',
    "empty": "",
    "junk": "éè garbage ÿ",
    "lone_host": "10.0.0.220",
}


def parsed(spark):
    df = spark.createDataFrame([(k, v) for k, v in LINES.items()], "name string, line string")
    return {r["name"]: r for r in with_parsed_fields(df, "line").collect()}


def test_valid_lines(spark):
    p = parsed(spark)
    assert p["plain"]["valid"] and p["plain"]["status"] == 404 and p["plain"]["bytes"] is None
    assert p["plain"]["ts"] == dt.datetime(2024, 1, 1, 0, 0, 7) and p["plain"]["utc_offset"] == "-0400"
    assert p["upper_host"]["host"] == "host1.example.jp"
    assert p["named_user"]["valid"] and p["named_user"]["path"] == "/docs/a.txt"
    assert p["quoted"]["request"] == 'GET /s?q=\\"a 404 b\\"&x=/y HTTP/1.1' and p["quoted"]["status"] == 200
    assert p["no_protocol"]["valid"] and p["no_protocol"]["path"] == "/p.html"
    assert p["midnight"]["day"] == dt.date(2024, 7, 31)
    assert p["big"]["bytes"] == 4148999367
    assert p["crlf"]["valid"] and p["crlf"]["bytes"] == 0


def test_invalid_lines_have_null_fields(spark):
    p = parsed(spark)
    for name in ["jun31", "day00", "sec60", "lower_month", "truncated", "empty", "junk", "lone_host"]:
        r = p[name]
        assert r["valid"] is False, name
        assert all(r[c] is None for c in ["host", "ts", "day", "request", "path", "status", "bytes"]), name


def test_parser_never_raises_under_ansi(spark):
    prev = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for mode in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", mode)
            assert len(parsed(spark)) == len(LINES)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", prev)


def test_parsing_costs_one_pattern_match_and_no_splits(spark):
    lines = spark.createDataFrame([("a",)], "line string")
    for parse in (with_parsed_fields, valid_parsed_fields):
        plan = parse(lines, "line")._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("RLIKE") == 1 and "split(" not in plan and "regexp_replace" not in plan
