"""Column expressions that turn raw Common Log Format lines into typed request fields.

A line is valid when, after trailing spaces and carriage returns are stripped, it reads::

    host ident user [dd/Mon/yyyy:HH:mm:ss +zzzz] "request" status bytes

where host, ident and user are runs of non-space text, the bracket names a real calendar
time, the request is everything between the first and the last double quote, status has
three digits and bytes is digits or ``-``.  Invalid lines keep ``valid = false`` and null
fields; they never raise, whatever the session's ANSI setting.

The whole check is a single anchored regular expression; the fields are then cut out with
plain substring arithmetic, so each line is scanned by the regex engine once.  Times are
kept as written (``TIMESTAMP_NTZ`` wall-clock time plus the written offset), so results do
not depend on the session time zone and a request at 23:59 stays on its written day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, in calendar order, as they appear in log timestamps.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

LINE_PATTERN = (
    r"(?s)^[^ ]+ [^ ]+ [^ ]+ "
    r"\[[0-9]{2}/(?:" + "|".join(MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\] "
    r"\".*\" [0-9]{3} (?:[0-9]+|-)\z"
)

# Field order of a parsed line, as produced by ``parse_fields``.
PARSED_FIELDS = ["host", "ts", "utc_offset", "day", "request", "path", "status", "bytes", "valid"]


def strip_line_end(line: Column) -> Column:
    """Drop trailing spaces and carriage returns."""
    return F.rtrim(line, F.lit(" \r"))


def parse_fields(line: Column, guarded: bool = True) -> dict[str, Column]:
    """Expressions for every parsed field of a raw log line, keyed by output name.

    ``guarded=False`` drops the per-field validity guard, for rows already filtered on
    ``valid``: the line's regex then runs once (in the filter) instead of once per field.
    """
    clean = strip_line_end(line)
    shaped = clean.rlike(LINE_PATTERN)

    # Spark repeats these expressions in filters and fields, so they have to be cheap.
    rest = F.substr(clean, F.length(F.substring_index(clean, " ", 3)) + 2)  # after host, ident and user
    stamp = F.substring_index(F.substring_index(line, " ", 4), " ", -1)  # [dd/Mon/yyyy:HH:mm:ss
    offset = F.substring(rest, 23, 5)
    tail = F.substring_index(rest, '"', -1)  # ' status bytes' after the last quote
    request = F.expr("substring(rest_, 31, length(rest_) - length(tail_) - 31)")

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(stamp, 5, 3))
    # An ISO text cast: Spark's own parser rejects impossible dates and times (31 June,
    # day 00, hour 24, second 60) and is several times cheaper than make_timestamp.
    iso = F.concat(
        F.substring(stamp, 9, 4), F.lit("-"), month.cast("string"), F.lit("-"),
        F.substring(stamp, 2, 2), F.lit(" "), F.substring(stamp, 14, 8),
    )
    ts = iso.try_cast("timestamp_ntz")
    valid = shaped & ts.isNotNull()

    def keep(expr: Column) -> Column:
        return F.when(valid, expr) if guarded else expr

    bytes_text = F.substring(tail, 6, 1 << 30)
    return {
        "host": keep(_lower_host(F.substring_index(line, " ", 1))),
        "ts": keep(ts),
        "utc_offset": keep(offset),
        "day": keep(F.to_date(ts)),
        "request": keep(request),
        "path": keep(F.when(F.contains(request, F.lit(" ")), F.substring_index(F.substring_index(request, " ", 2), " ", -1))),
        "status": keep(F.substring(tail, 2, 3).try_cast("int")),
        "bytes": keep(F.when(bytes_text != "-", bytes_text.try_cast("bigint"))),
        "valid": valid,
        # helpers referenced through SQL text above
        "_rest": rest,
        "_tail": tail,
    }


def _lower_host(host: Column) -> Column:
    """Lower-case a host name; ASCII names (nearly all) skip the costly Unicode case mapping."""
    ascii_only = F.length(host) == F.octet_length(host)
    return F.when(ascii_only, F.translate(host, _UPPER, _LOWER)).otherwise(F.lower(host))


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def with_parsed_fields(df, line_col: str = "line"):
    """Append the parsed fields of ``line_col`` to ``df`` (one projection, no shuffle)."""
    fields = parse_fields(F.col(line_col), guarded=False)
    # the check is a column of its own, so that it runs once per line and not once per field
    staged = df.withColumns({"rest_": fields["_rest"], "tail_": fields["_tail"], "valid_": fields["valid"]})
    out = staged.withColumns({name: F.when(F.col("valid_"), fields[name]) for name in PARSED_FIELDS if name != "valid"})
    return out.withColumn("valid", F.col("valid_")).drop("rest_", "tail_", "valid_")


def valid_parsed_fields(df, line_col: str = "line"):
    """Only the valid lines of ``df``, with their parsed fields (``valid`` is true)."""
    checked = parse_fields(F.col(line_col))
    fields = parse_fields(F.col(line_col), guarded=False)
    kept = df.where(checked["valid"])
    staged = kept.withColumns({"rest_": fields["_rest"], "tail_": fields["_tail"]})
    out = staged.withColumns({name: fields[name] for name in PARSED_FIELDS if name != "valid"})
    return out.drop("rest_", "tail_").withColumn("valid", F.lit(True))
