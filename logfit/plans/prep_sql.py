"""Reference SQL for the table-preparation jobs, written for DuckDB over the same tables.

Each constant restates one job of ``spam_prep``, ``bike_prep``, ``ads_prep`` or
``text_prep`` from the table promises alone and serves as the tests' oracle.
"""

# A plain decimal after trimming spaces (the strict cast of functions.numbers).
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"


def _strict(cell: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({cell}), '{_DECIMAL}') THEN CAST(trim({cell}) AS DOUBLE) END"


def _unit(seed: int, key: str) -> str:
    return f"(CAST('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0)"


_SPELLED = [(";", "semicolon"), ("(", "leftp"), ("!", "bang"), ("$", "dollar"), ("%", "percent"), ("&", "amp")]


def _clean(raw: str) -> str:
    out = raw
    for char, word in _SPELLED:
        out = f"replace({out}, '{char}', '{word}')"
    return out


_RAW_NAME = "trim(split_part(line, ':', 1))"
_NAMES_CTE = f"""names AS (
    SELECT CAST(position AS INTEGER) AS position, {_RAW_NAME} AS raw_name,
        CASE WHEN strpos(line, ':') > 0
             THEN regexp_replace(trim(substr(line, strpos(line, ':') + 1)), '\\.$', '') ELSE '' END AS kind,
        CASE WHEN position = (SELECT max(position) FROM spam_columns) THEN 'labels'
             ELSE {_clean(_RAW_NAME)} END AS clean_name
    FROM spam_columns
)"""

SPAM_COLUMN_NAMES_SQL = f"WITH {_NAMES_CTE} SELECT position, raw_name, kind, clean_name FROM names"

TABLE_SCHEMA_LISTING_SQL = f"""WITH {_NAMES_CTE}
SELECT position, clean_name AS name, 'double' AS type FROM names"""

SPAM_CAST_FAILURES_SQL = f"""WITH {_NAMES_CTE},
cells AS (UNPIVOT spam_rows ON COLUMNS(*) INTO NAME col VALUE cell)
SELECT CAST(substr(c.col, 3) AS INTEGER) + 1 AS position, n.clean_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(trim(cell) = '') AS BIGINT) AS blank,
       CAST(count_if(cell = '?') AS BIGINT) AS missing_mark,
       CAST(count_if(trim(cell) <> '' AND cell <> '?'
                     AND NOT regexp_full_match(trim(cell), '{_DECIMAL}')) AS BIGINT) AS other_bad,
       CAST(count_if(NOT regexp_full_match(cell, '{_DECIMAL}')
                     AND regexp_full_match(trim(cell), '{_DECIMAL}')) AS BIGINT) AS padded
FROM cells c JOIN names n ON n.position = CAST(substr(c.col, 3) AS INTEGER) + 1
GROUP BY 1, 2"""

_SPAM_COMPLETE = f"""typed AS (SELECT {_strict('COLUMNS(*)')} FROM spam_rows),
complete AS (SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL)"""

SPAM_ROW_MATRIX_SHAPE_SQL = f"""WITH {_SPAM_COMPLETE},
features AS (SELECT * EXCLUDE (_c57) FROM complete),
cells AS (UNPIVOT features ON COLUMNS(*) INTO NAME col VALUE v)
SELECT CAST(substr(col, 3) AS INTEGER) AS col,
       CAST((SELECT count(*) FROM complete) AS BIGINT) AS num_rows,
       CAST((SELECT count(*) - 1 FROM spam_columns) AS INTEGER) AS num_cols,
       sum(v) AS col_sum, CAST(count_if(v <> 0) AS BIGINT) AS col_nonzeros
FROM cells GROUP BY col"""

_FEATURE_LIST = "[" + ", ".join(f"_c{k}" for k in range(57)) + "]"

SPAM_DENSE_VECTORS_SQL = f"""WITH {_SPAM_COMPLETE}
SELECT _c57 AS label, {_FEATURE_LIST} AS features FROM complete"""

SPAM_SPARSE_VECTORS_SQL = f"""WITH {_SPAM_COMPLETE},
dense AS (SELECT _c57 AS label, {_FEATURE_LIST} AS f FROM complete)
SELECT label, CAST(len(f) AS INTEGER) AS size,
       CAST(list_filter(range(len(f)), lambda i: f[i + 1] <> 0) AS INTEGER[]) AS indices,
       list_filter(f, lambda v: v <> 0) AS "values"
FROM dense"""

_BIKE_NUMERIC = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit",
                 "temp", "atemp", "hum", "windspeed", "cnt"]
_BIKE_SHOWN = ["season", "hr", "weathersit", "temp", "hum", "windspeed", "cnt"]
_BIKE_REST = [c for c in _BIKE_NUMERIC if c not in _BIKE_SHOWN]
_BIKE_TYPED_CTE = "typed AS (SELECT DISTINCT CAST(instant AS VARCHAR) AS instant, " + ", ".join(
    f"{_strict(c)} AS {c}" for c in _BIKE_NUMERIC) + " FROM bike_hours)"
_BIKE_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in _BIKE_NUMERIC)

BIKE_TYPED_TABLE_SQL = f"""WITH {_BIKE_TYPED_CTE}
SELECT instant, {", ".join(_BIKE_SHOWN)}, ({_BIKE_COMPLETE}) AS complete, {", ".join(_BIKE_REST)}
FROM typed"""

_BIKE_FEATURES = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit",
                  "temp", "atemp", "hum", "windspeed"]

BIKE_ASSEMBLED_FEATURES_SQL = f"""WITH {_BIKE_TYPED_CTE}
SELECT instant, [{", ".join(_BIKE_FEATURES)}] AS features, cnt AS label FROM typed WHERE {_BIKE_COMPLETE}"""

BIKE_STANDARDIZED_SQL = f"""WITH {_BIKE_TYPED_CTE},
split AS (SELECT *, CASE WHEN {_unit(42, 'instant')} < 0.7 THEN 'train' ELSE 'test' END AS split
          FROM typed WHERE {_BIKE_COMPLETE}),
stats AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in ["temp", "atemp", "hum", "windspeed"])}
          FROM split WHERE split = 'train')
SELECT instant, split, {", ".join(
    f"CASE WHEN coalesce(s_{c}, 0) = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}_z"
    for c in ["temp", "atemp", "hum", "windspeed"])}
FROM split, stats"""

_BIKE_CATEGORICAL = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit"]

BIKE_CATEGORY_LEVELS_SQL = "WITH d AS (SELECT DISTINCT * FROM bike_hours), cells AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", nullif(trim({c}), '') AS level FROM d" for c in _BIKE_CATEGORICAL
) + """)
SELECT "column", level, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) OVER (PARTITION BY "column") AS BIGINT) AS levels
FROM cells GROUP BY "column", level"""

BIKE_WEATHER_INDEX_SQL = """WITH d AS (SELECT DISTINCT * FROM bike_hours),
l AS (SELECT trim(weathersit) AS level FROM d WHERE trim(weathersit) <> '')
SELECT level, CAST(count(*) AS BIGINT) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, level) - 1 AS DOUBLE) AS index
FROM l GROUP BY level"""

AD_BUDGETS_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST(count({c}) AS BIGINT) AS count, CAST(count(*) - count({c}) AS BIGINT) AS nulls,
       avg({c}) AS mean, stddev_samp({c}) AS stddev, min({c}) AS min, max({c}) AS max FROM ad_budgets"""
    for c in ["TV", "radio", "newspaper", "sales"]
)

AD_LABELED_EXAMPLES_SQL = """SELECT DISTINCT CAST(_c0 AS BIGINT) AS _c0, sales AS label, [TV, radio, newspaper] AS features
FROM ad_budgets WHERE TV IS NOT NULL AND radio IS NOT NULL AND newspaper IS NOT NULL AND sales IS NOT NULL"""

STABLE_SPLIT_SQL = f"""SELECT doc_id, {_unit(42, 'doc_id')} AS u,
       CASE WHEN {_unit(42, 'doc_id')} < 0.7 THEN 'train' ELSE 'test' END AS split,
       CAST(floor({_unit(7, 'doc_id')} * 3) AS INTEGER) AS fold
FROM (SELECT DISTINCT doc_id FROM text_samples)"""

SPAM_SPARSE_ROUNDTRIP_SQL = f"""WITH {_SPAM_COMPLETE}
SELECT {_FEATURE_LIST} AS dense, true AS same FROM complete"""

# Lower case, split at each ASCII whitespace character; trailing empty tokens are dropped,
# and an empty text gives one empty token (the behaviour of a Java regex split).
TEXT_TOKENS_SQL = r"""WITH s AS (
    SELECT doc_id, text, regexp_split_to_array(lower(text), '[ \t\n\x0B\f\r]') AS t
    FROM text_samples WHERE text IS NOT NULL
),
k AS (
    SELECT doc_id, CASE WHEN text = '' THEN [''] ELSE
        list_slice(t, 1, coalesce(list_max(list_filter(range(1, len(t) + 1), lambda i: t[i] <> '')), 0)) END AS tokens
    FROM s
)
SELECT doc_id, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM k"""

# Levels are the sorted distinct values among complete rows; each gets an indicator except
# the largest.
_LEVELS = ", ".join(f"list_sort(list(DISTINCT {c})) AS lv_{c}" for c in _BIKE_CATEGORICAL)
_BLOCKS = ", ".join(
    f"list_transform(list_slice(lv_{c}, 1, len(lv_{c}) - 1), lambda v: CASE WHEN {c} = v THEN 1.0 ELSE 0.0 END)"
    for c in _BIKE_CATEGORICAL
)

BIKE_ONE_HOT_SQL = f"""WITH {_BIKE_TYPED_CTE},
complete AS (SELECT * FROM typed WHERE {_BIKE_COMPLETE}),
levels AS (SELECT {_LEVELS} FROM complete)
SELECT instant, list_concat({_BLOCKS}) AS onehot FROM complete, levels"""
