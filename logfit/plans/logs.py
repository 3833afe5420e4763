"""Web-log jobs over the ``access_lines`` table (raw lines with file and line number).

Each job is a function of ``(spark, data_dir)`` that reads the tables it needs from
``data_dir`` and returns a DataFrame; nothing is collected.  Field-mode reports parse the
lines and keep valid ones (see ``functions.logparse``); hosts are lower-cased.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfit.functions.logparse import valid_parsed_fields
from logfit.operators import sessions, sketches, weblog
from logfit.plans import ingest
from logfit.session import read_table, shared_scratch, spread

# The host and day of the six-question report, and the country markers of the line counts.
QUESTION_HOST = "cache01.proxy.example.net"
QUESTION_DAY = dt.date(2024, 8, 15)
QUESTION_STATUS = 404
MARKERS = (".jp", ".uk")


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw line table, spread over the cluster when it arrives in few partitions."""
    return spread(read_table(spark, data_dir, "access_lines").select("file", "line_no", "line"))


def parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.parse_log(access_lines(spark, data_dir))


def valid_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines only, parsed (the validity regex runs once per line)."""
    return valid_parsed_fields(access_lines(spark, data_dir), "line")


def log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every line, write valid rows by day and bad lines to quarantine, read both back.

    ``out_dir`` keeps the result, with the numbers of valid and invalid lines in its folder ``totals``; a later run
    with the same folder replaces it.
    """
    out_dir = out_dir or shared_scratch(spark, "log-ingest")
    ingest.write_parsed(ingest.parse_lines(access_lines(ingest.ingest_session(spark), data_dir)), out_dir)
    return ingest.read_ingested(spark, out_dir)


def log_country_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct hosts per country suffix of the host name."""
    countries = read_table(spark, data_dir, "tld_countries")
    return weblog.country_requests(valid_log(spark, data_dir), countries)


def log_marker_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines containing '.jp' / '.uk' anywhere, and distinct valid hosts among them."""
    return weblog.marker_line_counts(parsed_log(spark, data_dir), MARKERS)


def log_question_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six traffic counts (host, day, 404 and combinations) in line and field mode, one scan."""
    return weblog.question_counts(parsed_log(spark, data_dir), QUESTION_HOST, QUESTION_DAY, QUESTION_STATUS)


def log_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.top_hosts(valid_log(spark, data_dir), 20)


def log_host_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.host_report(valid_log(spark, data_dir))


def log_daily_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.daily_unique_hosts(valid_log(spark, data_dir))


def log_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.status_codes(valid_log(spark, data_dir))


def log_mean_requests_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.mean_requests_per_day(valid_log(spark, data_dir))


def log_mean_requests_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.mean_requests_per_host(valid_log(spark, data_dir))


def log_byte_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.byte_stats(valid_log(spark, data_dir))


def log_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.top_paths(valid_log(spark, data_dir), 50)


def log_not_found_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.not_found_paths(valid_log(spark, data_dir), 20)


def log_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.hourly_profile(valid_log(spark, data_dir))


def log_day_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.day_status_counts(valid_log(spark, data_dir))


def log_daily_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily traffic table, saved as Parquet for dashboards and read back from there.

    ``out_dir`` keeps the table; a later run with the same folder replaces it.
    """
    out = out_dir or shared_scratch(spark, "daily-report")
    weblog.daily_report(valid_log(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def log_host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per host: a new visit after more than 30 minutes without a request."""
    return sessions.sessionize(valid_log(spark, data_dir), "host", "ts", gap_seconds=1800)


def log_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return weblog.file_quality(parsed_log(spark, data_dir))


def log_approx_daily_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hosts per day from one HLL sketch (16 KB) per day."""
    return sketches.approx_distinct_by(valid_log(spark, data_dir), "day", "host", lg_k=14, out="approx_hosts")


def log_approx_byte_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of reply size (rank error <= 0.01%)."""
    got = sketches.approx_quantiles(valid_log(spark, data_dir), "bytes", [0.5, 0.9, 0.99], accuracy=10_000)
    return got.select("q", F.col("bytes").cast("bigint"))


def log_approx_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts above 1% of valid lines, from one sketch that tracks 10,000 hosts."""
    hits = sketches.heavy_hitters(valid_log(spark, data_dir), "host", share=0.01)
    return hits.select(F.col("key").alias("host"), F.col("estimate").alias("approx_requests"))


def log_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time without a request for an hour or longer."""
    return weblog.outages(valid_log(spark, data_dir))


def log_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether visitors come back: hosts by the week of their first request, and how many return in each later week."""
    return weblog.weekly_retention(valid_log(spark, data_dir))
