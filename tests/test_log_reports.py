"""Every web-log report against its reference SQL, on the sf0.01 tables and the odd copy."""

from __future__ import annotations

import os

import pytest

from logfit.plans import logs, logs_sql
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = {
    "log_ingest": (logs.log_ingest, logs_sql.LOG_INGEST_SQL),
    "log_country_requests": (logs.log_country_requests, logs_sql.LOG_COUNTRY_REQUESTS_SQL),
    "log_marker_line_counts": (logs.log_marker_line_counts, logs_sql.LOG_MARKER_LINE_COUNTS_SQL),
    "log_question_counts": (logs.log_question_counts, logs_sql.LOG_QUESTION_COUNTS_SQL),
    "log_top_hosts": (logs.log_top_hosts, logs_sql.LOG_TOP_HOSTS_SQL),
    "log_host_report": (logs.log_host_report, logs_sql.LOG_HOST_REPORT_SQL),
    "log_daily_unique_hosts": (logs.log_daily_unique_hosts, logs_sql.LOG_DAILY_UNIQUE_HOSTS_SQL),
    "log_status_codes": (logs.log_status_codes, logs_sql.LOG_STATUS_CODES_SQL),
    "log_mean_requests_per_day": (logs.log_mean_requests_per_day, logs_sql.LOG_MEAN_REQUESTS_PER_DAY_SQL),
    "log_mean_requests_per_host": (logs.log_mean_requests_per_host, logs_sql.LOG_MEAN_REQUESTS_PER_HOST_SQL),
    "log_byte_stats": (logs.log_byte_stats, logs_sql.LOG_BYTE_STATS_SQL),
    "log_top_paths": (logs.log_top_paths, logs_sql.LOG_TOP_PATHS_SQL),
    "log_not_found_paths": (logs.log_not_found_paths, logs_sql.LOG_NOT_FOUND_PATHS_SQL),
    "log_hourly_profile": (logs.log_hourly_profile, logs_sql.LOG_HOURLY_PROFILE_SQL),
    "log_day_status_counts": (logs.log_day_status_counts, logs_sql.LOG_DAY_STATUS_COUNTS_SQL),
    "log_daily_report": (logs.log_daily_report, logs_sql.LOG_DAILY_REPORT_SQL),
    "log_host_sessions": (logs.log_host_sessions, logs_sql.LOG_HOST_SESSIONS_SQL),
    "log_file_quality": (logs.log_file_quality, logs_sql.LOG_FILE_QUALITY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    assert_same(job(spark, data_dir), sql, data_dir)
