"""Traffic questions over a parsed access log.

Every function takes the parsed log (``functions.logparse.with_parsed_fields`` applied to a
line table) and returns a small result table.  Field-mode questions use valid lines only;
line-mode questions test the raw text, as the classic ``grep``-style counts do.

Aggregations are grouped so that Spark's partial (map-side) aggregation absorbs heavy
hosts and paths before any shuffle: a proxy writing a third of all lines costs one row per
map task, not a third of the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logfit.functions.logparse import strip_line_end, with_parsed_fields
from logfit.session import cut_lineage


def parse_log(lines: DataFrame) -> DataFrame:
    """Line table -> parsed log: the line table's columns plus the typed request fields."""
    return with_parsed_fields(lines, "line")


def valid_requests(parsed: DataFrame) -> DataFrame:
    """Only the lines that parse as requests."""
    return parsed.where(F.col("valid"))


def _ranked(df: DataFrame, order: Sequence, k: int, rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows by ``order`` with a 1-based consecutive rank.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k plus a k-row merge
    (TakeOrderedAndProject); the rank window then runs over those k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def host_counts(valid: DataFrame) -> DataFrame:
    """Requests per host."""
    return valid.groupBy("host").agg(F.count("*").alias("requests"))


def top_hosts(valid: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hosts with most requests, ties by host ascending."""
    ranked = _ranked(host_counts(valid), [F.col("requests").desc(), F.col("host").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "host", "requests")


def host_report(valid: DataFrame) -> DataFrame:
    """Distinct hosts, and the most frequent host with its request count (ties by host)."""
    best = F.min(F.struct((-F.col("requests")).alias("neg"), F.col("host").alias("host")))
    agg = host_counts(valid).agg(F.count("*").alias("unique_hosts"), best.alias("best"))
    return agg.select(
        "unique_hosts",
        F.col("best.host").alias("top_host"),
        (-F.col("best.neg")).alias("top_requests"),
    )


def country_requests(valid: DataFrame, countries: DataFrame, broadcast_limit: int = 10_000) -> DataFrame:
    """Requests and distinct hosts per country suffix of the host name.

    Lines are first reduced to one row per host; every dotted suffix of each host name
    (``.b.example.jp``, ``.example.jp``, ``.jp``) is then looked up, so multi-label suffixes
    such as ``.co.uk`` work too.  The lookup is broadcast only when it is proven small.
    """
    per_host = host_counts(valid)
    labels = F.split(F.col("host"), r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(2), F.greatest(F.size(labels), F.lit(2))),
        lambda i: F.concat(F.lit("."), F.array_join(F.slice(labels, i, F.size(labels)), ".")),
    )
    candidates = per_host.where(F.size(labels) >= 2).select("host", "requests", F.explode(suffixes).alias("suffix"))
    lookup = countries.select(F.lower("suffix").alias("suffix"), "country", "continent")
    if countries.count() <= broadcast_limit:
        lookup = F.broadcast(lookup)
    joined = candidates.join(lookup, "suffix")
    return joined.groupBy("suffix", "country", "continent").agg(
        F.sum("requests").alias("requests"), F.count("host").alias("hosts")
    )


def marker_line_counts(parsed: DataFrame, markers: Sequence[str] = (".jp", ".uk")) -> DataFrame:
    """Lines whose raw text contains each marker, and distinct valid hosts among them.

    Every line counts (invalid, empty and repeated ones too).  One pass: each line becomes
    a row per marker it contains, reduced to (marker, host) pairs map-side.
    """
    spark = parsed.sparkSession
    hits = F.filter(F.array(*[F.lit(m) for m in markers]), lambda m: F.col("line").contains(m))
    pairs = (
        parsed.select(F.explode(hits).alias("marker"), F.when(F.col("valid"), F.col("host")).alias("host"))
        .groupBy("marker", "host")
        .agg(F.count("*").alias("n"))
    )
    counts = pairs.groupBy("marker").agg(F.sum("n").alias("lines"), F.count("host").alias("hosts"))
    wanted = spark.createDataFrame([(m,) for m in markers], "marker string")
    return wanted.join(F.broadcast(counts), "marker", "left").select(
        "marker",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("hosts", F.lit(0)).cast("bigint").alias("hosts"),
    )


def question_counts(parsed: DataFrame, host: str, day: dt.date, status: int = 404) -> DataFrame:
    """Six traffic counts in one scan, in line mode and in field mode.

    Line mode tests the raw text for the host, the written date (``15/Aug/2024``) and
    `` <status> ``; field mode compares parsed fields of valid lines.  All twelve counts
    come from a single aggregation, not one job per question.
    """
    line = F.col("line")
    by_line = {
        "host": line.contains(host),
        "day": line.contains(day.strftime("%d/%b/%Y")),
        "status": line.contains(f" {status} "),
    }
    valid = F.col("valid")
    by_field = {
        "host": valid & (F.col("host") == host.lower()),
        "day": valid & (F.col("day") == F.lit(day)),
        "status": valid & (F.col("status") == status),
    }
    aggs = [F.count("*").alias("total")]
    for mode, t in (("line", by_line), ("field", by_field)):
        aggs += [
            F.count_if(t["host"]).alias(f"{mode}_by_host"),
            F.count_if(t["day"]).alias(f"{mode}_by_day"),
            F.count_if(t["status"]).alias(f"{mode}_by_status"),
            F.count_if(t["status"] & t["day"]).alias(f"{mode}_status_day"),
            F.count_if(t["status"] & t["day"] & t["host"]).alias(f"{mode}_status_day_host"),
        ]
    one = parsed.agg(*aggs)
    names = ["by_host", "by_day", "by_status", "status_day", "status_day_host"]
    rows = [
        F.struct(F.lit(mode).alias("mode"), F.col("total"), *[F.col(f"{mode}_{n}").alias(n) for n in names])
        for mode in ("line", "field")
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def daily_unique_hosts(valid: DataFrame) -> DataFrame:
    """Distinct hosts per written day."""
    return valid.groupBy("day").agg(F.count_distinct("host").alias("hosts"))


def day_status_counts(valid: DataFrame) -> DataFrame:
    """Requests per (written day, status)."""
    return valid.groupBy("day", "status").agg(F.count("*").alias("requests"))


def status_codes(valid: DataFrame) -> DataFrame:
    """Requests per status code, its share of all valid lines and the number of codes."""
    per = valid.groupBy("status").agg(F.count("*").alias("requests"))
    everything = Window.partitionBy()  # one row per status code: at most 900 rows
    return per.select(
        "status",
        "requests",
        (F.col("requests") / F.sum("requests").over(everything)).alias("share"),
        F.count("*").over(everything).alias("distinct_codes"),
    )


def mean_requests_per_day(valid: DataFrame) -> DataFrame:
    """Mean requests per written day, over days that have requests."""
    per_day = valid.groupBy("day").agg(F.count("*").alias("n"))
    return per_day.agg(
        F.count("*").alias("days"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("requests"),
    ).withColumn("mean_per_day", F.try_divide("requests", "days"))


def mean_requests_per_host(valid: DataFrame) -> DataFrame:
    """Mean and lower median of requests per distinct host.

    The median is exact: hosts are grouped by their request count (few distinct values),
    then the count at position ceil(hosts / 2) is found on that small table.
    """
    per_host = host_counts(valid)
    # The frequency table has one row per distinct request count, at most sqrt(2 * lines).
    by_count = per_host.groupBy("requests").agg(F.count("*").alias("k"))
    upto = Window.orderBy("requests").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    cum = by_count.select(
        "requests",
        F.sum("k").over(upto).alias("cum"),
        F.sum("k").over(everything).alias("hosts"),
        F.sum(F.col("requests") * F.col("k")).over(everything).alias("total"),
    )
    at_half = F.when(F.col("cum") >= F.ceil(F.col("hosts") / 2), F.col("requests"))
    totals = cum.agg(F.max("hosts").alias("hosts"), F.max("total").alias("total"), F.min(at_half).alias("median"))
    return totals.select(
        F.coalesce("hosts", F.lit(0)).cast("bigint").alias("hosts"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("requests"),
        F.try_divide("total", "hosts").alias("mean_per_host"),
        F.col("median").cast("bigint").alias("median_per_host"),
    )


def byte_stats(valid: DataFrame) -> DataFrame:
    """Count, exact 64-bit total, mean, sample deviation and maximum of non-null sizes."""
    return valid.agg(
        F.count("bytes").alias("sized"),
        F.sum("bytes").cast("bigint").alias("total_bytes"),
        F.avg("bytes").alias("mean_bytes"),
        F.stddev_samp("bytes").alias("stddev_bytes"),
        F.max("bytes").alias("max_bytes"),
    )


def top_paths(valid: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most requested paths, with bytes served (ties by path)."""
    per = (
        valid.where(F.col("path").isNotNull())
        .groupBy("path")
        .agg(F.count("*").alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))
    )
    ranked = _ranked(per, [F.col("requests").desc(), F.col("path").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "path", "requests", "bytes")


def not_found_paths(valid: DataFrame, k: int = 20) -> DataFrame:
    """Paths most often answered with 404, with the distinct hosts asking for them."""
    per = (
        valid.where((F.col("status") == 404) & F.col("path").isNotNull())
        .groupBy("path")
        .agg(F.count("*").alias("not_found"), F.count_distinct("host").alias("hosts"))
    )
    ranked = _ranked(per, [F.col("not_found").desc(), F.col("path").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "path", "not_found", "hosts")


def hourly_profile(valid: DataFrame) -> DataFrame:
    """Per wall-clock hour: requests, active days, mean per active day, error share."""
    per_day_hour = valid.groupBy(F.hour("ts").alias("hour"), "day").agg(
        F.count("*").alias("n"), F.count_if(F.col("status").between(400, 599)).alias("err")
    )
    out = per_day_hour.groupBy("hour").agg(
        F.sum("n").alias("requests"), F.count("*").alias("active_days"), F.sum("err").alias("err")
    )
    return out.select(
        F.col("hour").cast("int"),
        F.col("requests").cast("bigint"),
        "active_days",
        (F.col("requests") / F.col("active_days")).alias("mean_per_day"),
        (F.col("err") / F.col("requests")).alias("error_share"),
    )


def daily_report(valid: DataFrame) -> DataFrame:
    """Per written day: requests, distinct hosts, 404s, 5xx errors and bytes served."""
    return valid.groupBy("day").agg(
        F.count("*").alias("requests"),
        F.count_distinct("host").alias("hosts"),
        F.count_if(F.col("status") == 404).alias("not_found"),
        F.count_if(F.col("status").between(500, 599)).alias("errors"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def file_date(file_col: F.Column) -> F.Column:
    """The date written in a log file name such as ``access-20240701.log.gz``."""
    return F.try_to_date(F.regexp_extract(file_col, r"([0-9]{8})[^/]*$", 1), "yyyyMMdd")


def file_quality(parsed: DataFrame, block_lines: int = 100_000) -> DataFrame:
    """Per file: lines, invalid, empty, repeated, out-of-order and late lines.

    * repeated: the raw line appeared earlier in the same file or in a file of an earlier
      date.  Lines are grouped by their SHA-256 digest (32 bytes instead of the full text
      in the shuffle), per (digest, file) first, then per digest.
    * out_of_order: a valid line older than the newest valid line above it in its file.
      The running maximum is computed per block of ``block_lines`` lines and stitched with
      a prefix maximum over the (small) block table, so one huge file never lands in one
      task.
    * late: a valid line whose written day differs from the file's date.
    """
    base = cut_lineage(parsed.select(
        "file",
        "line_no",
        "valid",
        "ts",
        "day",
        F.unhex(F.sha2(F.col("line"), 256)).alias("digest"),
        (strip_line_end(F.col("line")) == "").alias("is_empty"),
        file_date(F.col("file")).alias("fdate"),
        F.floor((F.col("line_no") - 1) / block_lines).alias("block"),
    ), "line-facts")  # saved once, so that the lines are parsed once

    # repeated lines
    per_file = base.groupBy("digest", "file", "fdate").agg(F.count("*").alias("n"))
    first_date = Window.partitionBy("digest")
    rep = per_file.withColumn("first_date", F.min("fdate").over(first_date)).select(
        "file",
        F.when(F.col("fdate") == F.col("first_date"), F.col("n") - 1).otherwise(F.col("n")).alias("rep"),
    )
    repeated = rep.groupBy("file").agg(F.sum("rep").alias("repeated"))

    # out-of-order lines: block maxima, prefix over blocks, then running max inside blocks
    v = base.where("valid")
    block_max = v.groupBy("file", "block").agg(F.max("ts").alias("bmax"))
    before_block = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("file", "block", F.max("bmax").over(before_block).alias("pmax"))
    above = Window.partitionBy("file", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    local = v.select("file", "block", "ts", "day", "fdate", F.max("ts").over(above).alias("lmax"))
    with_prefix = local.join(prefix, ["file", "block"], "left")
    newest_above = F.greatest("lmax", "pmax")
    ooo = with_prefix.groupBy("file").agg(
        F.count_if(newest_above.isNotNull() & (F.col("ts") < newest_above)).alias("out_of_order"),
        F.count_if(F.col("day") != F.col("fdate")).alias("late"),
    )

    counts = base.groupBy("file").agg(
        F.count("*").alias("lines"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if("is_empty").alias("empty"),
    )
    out = counts.join(repeated, "file", "left").join(ooo, "file", "left")
    return out.select(
        "file",
        "lines",
        "invalid",
        "empty",
        F.coalesce("repeated", F.lit(0)).cast("bigint").alias("repeated"),
        F.coalesce("out_of_order", F.lit(0)).cast("bigint").alias("out_of_order"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
    )


def outages(valid: DataFrame, seconds: int = 3600) -> DataFrame:
    """Successive request times that lie ``seconds`` or more apart: last_request, next_request, seconds.

    Such a gap never lies inside one piece of ``seconds``, so each piece's first and last times are enough,
    and the ordered table has one row per piece of the log's span, however many lines there are.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    piece = F.floor(F.timestamp_diff("SECOND", epoch, F.col("ts")) / seconds)
    pieces = valid.groupBy(piece.alias("piece")).agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    before = F.lag("last").over(Window.orderBy("piece"))
    gaps = pieces.select(before.alias("last_request"), F.col("first").alias("next_request"))
    gaps = gaps.withColumn("seconds", F.timestamp_diff("SECOND", F.col("last_request"), F.col("next_request")))
    return gaps.where(F.col("seconds") >= seconds)


def weekly_retention(valid: DataFrame) -> DataFrame:
    """Of the hosts that first appear in a week, how many return in each later week of the log (weeks are named by their Monday)."""
    weeks = valid.select("host", F.date_trunc("week", "day").cast("date").alias("week")).distinct()
    firsts = weeks.groupBy("host").agg(F.min("week").alias("cohort"))
    # from here on, a row per pair of weeks at most
    counted = cut_lineage(weeks.join(firsts, "host").groupBy("cohort", "week").agg(F.count("*").alias("returned")), "returns")
    last = counted.agg(F.max("week")).first()[0]
    cohorts = counted.where("cohort = week").select("cohort", F.col("returned").alias("newcomers"))
    later = cohorts.withColumn("week", F.explode(F.sequence("cohort", F.lit(last).cast("date"), F.expr("interval 7 days"))))
    later = later.join(counted.select("week").distinct(), "week", "left_semi").join(counted, ["cohort", "week"], "left").fillna(0, ["returned"])
    return later.select("cohort", "week", "newcomers", "returned", (F.col("returned") / F.col("newcomers")).alias("share"))
