"""Reference SQL for the web-log jobs, written for DuckDB over the same tables.

These restate each report from the line format alone (regular expression, strict date
parsing), independently of the Spark expressions, and serve as the tests' oracle.
Each constant is the complete query for the job of the same name in ``plans.logs``.
"""

from logfit.functions.logparse import MONTHS

_MON = "|".join(MONTHS)

# Parsed access log: one row per input line, fields null unless the line is valid.
PARSED_LOG_CTE = rf"""
lines AS (
    SELECT file, line_no, line, regexp_replace(line, '[ \r]+\z', '') AS clean FROM access_lines
),
matched AS (
    SELECT *,
        regexp_full_match(clean, '(?s)[^ ]+ [^ ]+ [^ ]+ \[[0-9]{{2}}/(?:{_MON})/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}\] ".*" [0-9]{{3}} (?:[0-9]+|-)') AS shaped,
        regexp_extract(clean, '(?s)^([^ ]+) [^ ]+ [^ ]+ \[([^\]]{{20}}) ([+-][0-9]{{4}})\] "(.*)" ([0-9]{{3}}) ([0-9]+|-)\z',
                       ['h', 'stamp', 'off', 'req', 'st', 'by']) AS g
    FROM lines
),
stamped AS (
    SELECT *, try_strptime(g.stamp, '%d/%b/%Y:%H:%M:%S') AS ts0 FROM matched
),
parsed AS (
    SELECT file, line_no, line,
        CASE WHEN ok THEN lower(g.h) END AS host,
        CASE WHEN ok THEN ts0 END AS ts,
        CASE WHEN ok THEN g.off END AS utc_offset,
        CASE WHEN ok THEN CAST(ts0 AS DATE) END AS day,
        CASE WHEN ok THEN g.req END AS request,
        CASE WHEN ok THEN string_split(g.req, ' ')[2] END AS path,
        CASE WHEN ok THEN TRY_CAST(g.st AS INTEGER) END AS status,
        CASE WHEN ok AND g.by <> '-' THEN TRY_CAST(g.by AS BIGINT) END AS bytes,
        ok AS valid
    FROM (SELECT *, coalesce(shaped AND ts0 IS NOT NULL, false) AS ok FROM stamped)
),
valid AS (SELECT * FROM parsed WHERE valid)
"""


def _with(body: str) -> str:
    return "WITH " + PARSED_LOG_CTE + body


LOG_INGEST_SQL = _with("SELECT * FROM parsed")

LOG_COUNTRY_REQUESTS_SQL = _with("""
SELECT t.suffix, t.country, t.continent, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT v.host) AS BIGINT) AS hosts
FROM valid v JOIN tld_countries t ON suffix(v.host, lower(t.suffix))
GROUP BY t.suffix, t.country, t.continent
""")

LOG_MARKER_LINE_COUNTS_SQL = _with("""
SELECT m.marker,
       CAST(count(p.line) AS BIGINT) AS lines,
       CAST(count(DISTINCT CASE WHEN p.valid THEN p.host END) AS BIGINT) AS hosts
FROM (VALUES ('.jp'), ('.uk')) m(marker)
LEFT JOIN parsed p ON contains(p.line, m.marker)
GROUP BY m.marker
""")

LOG_QUESTION_COUNTS_SQL = _with("""
SELECT 'line' AS mode, CAST(count(*) AS BIGINT) AS total,
       CAST(count_if(contains(line, 'cache01.proxy.example.net')) AS BIGINT) AS by_host,
       CAST(count_if(contains(line, '15/Aug/2024')) AS BIGINT) AS by_day,
       CAST(count_if(contains(line, ' 404 ')) AS BIGINT) AS by_status,
       CAST(count_if(contains(line, ' 404 ') AND contains(line, '15/Aug/2024')) AS BIGINT) AS status_day,
       CAST(count_if(contains(line, ' 404 ') AND contains(line, '15/Aug/2024')
                     AND contains(line, 'cache01.proxy.example.net')) AS BIGINT) AS status_day_host
FROM parsed
UNION ALL
SELECT 'field', CAST(count(*) AS BIGINT),
       CAST(count_if(valid AND host = 'cache01.proxy.example.net') AS BIGINT),
       CAST(count_if(valid AND day = DATE '2024-08-15') AS BIGINT),
       CAST(count_if(valid AND status = 404) AS BIGINT),
       CAST(count_if(valid AND status = 404 AND day = DATE '2024-08-15') AS BIGINT),
       CAST(count_if(valid AND status = 404 AND day = DATE '2024-08-15'
                     AND host = 'cache01.proxy.example.net') AS BIGINT)
FROM parsed
""")

LOG_TOP_HOSTS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, host) AS INTEGER) AS rank, host, requests
FROM (SELECT host, CAST(count(*) AS BIGINT) AS requests FROM valid GROUP BY host)
ORDER BY requests DESC, host LIMIT 20
""")

LOG_HOST_REPORT_SQL = _with("""
SELECT CAST((SELECT count(DISTINCT host) FROM valid) AS BIGINT) AS unique_hosts,
       (SELECT host FROM valid GROUP BY host ORDER BY count(*) DESC, host LIMIT 1) AS top_host,
       CAST((SELECT count(*) FROM valid GROUP BY host ORDER BY count(*) DESC, host LIMIT 1) AS BIGINT) AS top_requests
""")

LOG_DAILY_UNIQUE_HOSTS_SQL = _with("""
SELECT day, CAST(count(DISTINCT host) AS BIGINT) AS hosts FROM valid GROUP BY day
""")

LOG_STATUS_CODES_SQL = _with("""
SELECT status, CAST(count(*) AS BIGINT) AS requests,
       count(*) / sum(count(*)) OVER () AS share,
       CAST(count(*) OVER () AS BIGINT) AS distinct_codes
FROM valid GROUP BY status
""")

LOG_MEAN_REQUESTS_PER_DAY_SQL = _with("""
SELECT CAST(count(DISTINCT day) AS BIGINT) AS days, CAST(count(*) AS BIGINT) AS requests,
       count(*) / count(DISTINCT day) AS mean_per_day
FROM valid
""")

LOG_MEAN_REQUESTS_PER_HOST_SQL = _with("""
, per_host AS (SELECT host, count(*) AS n FROM valid GROUP BY host),
ranked AS (SELECT n, row_number() OVER (ORDER BY n) AS pos, count(*) OVER () AS hosts FROM per_host)
SELECT CAST(count(*) AS BIGINT) AS hosts, CAST(sum(n) AS BIGINT) AS requests,
       sum(n) / count(*) AS mean_per_host,
       CAST(max(CASE WHEN pos = CAST(ceil(hosts / 2.0) AS BIGINT) THEN n END) AS BIGINT) AS median_per_host
FROM ranked
""")

LOG_BYTE_STATS_SQL = _with("""
SELECT CAST(count(bytes) AS BIGINT) AS sized, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       avg(bytes) AS mean_bytes, stddev_samp(bytes) AS stddev_bytes, CAST(max(bytes) AS BIGINT) AS max_bytes
FROM valid
""")

LOG_TOP_PATHS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, path) AS INTEGER) AS rank, path, requests, bytes
FROM (SELECT path, CAST(count(*) AS BIGINT) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
      FROM valid WHERE path IS NOT NULL GROUP BY path)
ORDER BY requests DESC, path LIMIT 50
""")

LOG_NOT_FOUND_PATHS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY not_found DESC, path) AS INTEGER) AS rank, path, not_found, hosts
FROM (SELECT path, CAST(count(*) AS BIGINT) AS not_found, CAST(count(DISTINCT host) AS BIGINT) AS hosts
      FROM valid WHERE status = 404 AND path IS NOT NULL GROUP BY path)
ORDER BY not_found DESC, path LIMIT 20
""")

LOG_HOURLY_PROFILE_SQL = _with("""
SELECT CAST(hour(ts) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT day) AS BIGINT) AS active_days,
       count(*) / count(DISTINCT day) AS mean_per_day,
       count_if(status BETWEEN 400 AND 599) / count(*) AS error_share
FROM valid GROUP BY hour(ts)
""")

LOG_DAY_STATUS_COUNTS_SQL = _with("""
SELECT day, status, CAST(count(*) AS BIGINT) AS requests FROM valid GROUP BY day, status
""")

LOG_DAILY_REPORT_SQL = _with("""
SELECT day, CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT host) AS BIGINT) AS hosts,
       CAST(count_if(status = 404) AS BIGINT) AS not_found,
       CAST(count_if(status BETWEEN 500 AND 599) AS BIGINT) AS errors,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM valid GROUP BY day
""")

LOG_HOST_SESSIONS_SQL = _with("""
, gaps AS (
    SELECT host, ts, path, bytes,
           CASE WHEN lag(ts) OVER (PARTITION BY host ORDER BY ts) IS NULL
                  OR epoch(ts) - epoch(lag(ts) OVER (PARTITION BY host ORDER BY ts)) > 1800
                THEN 1 ELSE 0 END AS new_visit
    FROM valid
),
numbered AS (
    SELECT *, sum(new_visit) OVER (PARTITION BY host ORDER BY ts
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
    FROM gaps
)
SELECT host, min(ts) AS start, max(ts) AS "end", CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT path) AS BIGINT) AS distinct_paths, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM numbered GROUP BY host, visit
""")

LOG_FILE_QUALITY_SQL = _with(r"""
, base AS (
    SELECT *, strptime(regexp_extract(file, '([0-9]{8})[^/]*$', 1), '%Y%m%d')::DATE AS fdate FROM parsed
),
firsts AS (SELECT line AS l, min(fdate) AS first_date FROM base GROUP BY line),
flagged AS (
    SELECT b.*,
        (b.fdate > f.first_date
         OR row_number() OVER (PARTITION BY b.file, b.line ORDER BY b.line_no) > 1) AS is_repeat,
        (b.valid AND b.ts < max(CASE WHEN b.valid THEN b.ts END) OVER (
            PARTITION BY b.file ORDER BY b.line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS is_ooo
    FROM base b JOIN firsts f ON b.line = f.l
)
SELECT file, CAST(count(*) AS BIGINT) AS lines, CAST(count_if(NOT valid) AS BIGINT) AS invalid,
       CAST(count_if(regexp_replace(line, '[ \r]+\z', '') = '') AS BIGINT) AS empty,
       CAST(count_if(is_repeat) AS BIGINT) AS repeated,
       CAST(count_if(coalesce(is_ooo, false)) AS BIGINT) AS out_of_order,
       CAST(count_if(valid AND day <> fdate) AS BIGINT) AS late
FROM flagged GROUP BY file
""")

LOG_WEEKLY_RETENTION_SQL = f"""
WITH {PARSED_LOG_CTE},
seen AS (SELECT DISTINCT host, CAST(date_trunc('week', day) AS DATE) AS week FROM valid),
firsts AS (SELECT host, min(week) AS cohort FROM seen GROUP BY host),
weeks AS (SELECT DISTINCT week FROM seen)
SELECT f.cohort, w.week, count(DISTINCT f.host) AS newcomers, count(DISTINCT s.host) AS returned,
    count(DISTINCT s.host) / count(DISTINCT f.host) AS share
FROM firsts f JOIN weeks w ON w.week >= f.cohort LEFT JOIN seen s ON s.host = f.host AND s.week = w.week
GROUP BY f.cohort, w.week
"""
