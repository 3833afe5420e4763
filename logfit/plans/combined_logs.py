"""Reports over ``combined_lines``: web-server lines that also name the referrer and the user agent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfit.functions.logparse import valid_parsed_fields
from logfit.session import cut_lineage, read_table, spread

# A quoted field ends at its first quote without a backslash before it.
_FIELD = r'"((?:[^"\\]|\\.)*+)"'
_COMBINED = rf'(?s)^(\S+ \S+ \S+ \[[^\]]*\] {_FIELD} [0-9]{{3}} (?:[0-9]+|-)) {_FIELD} {_FIELD}[ \r]*$'

#: Families are matched by one expression each, which suits a lookup of this size at most.
MOST_FAMILIES = 1_000


def valid_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines with the parsed fields of the access log, and ``referrer`` and ``agent`` as written."""
    lines = spread(read_table(spark, data_dir, "combined_lines").select("file", "line_no", "line"))
    part = lambda group: F.regexp_extract("line", _COMBINED, group)
    split = lines.select("file", "line_no", part(1).alias("line"), part(3).alias("referrer"), part(4).alias("agent"))
    return valid_parsed_fields(split, "line")


def site(referrer: Column) -> Column:
    """The lower-case host name of a web address, without user name and port; null for anything else."""
    server = F.regexp_extract(referrer, r"(?is)^https?://([^/?#]*)", 1)
    name = F.regexp_replace(F.regexp_replace(server, r"(?s)^.*@", ""), r":[0-9]*\z", "")
    return F.nullif(F.lower(name), F.lit(""))


def agent_family(agent: Column, families: DataFrame) -> Column:
    """The (family, kind) of the first pattern, by position, that occurs in the agent text in any case."""
    rows = families.orderBy("position").limit(MOST_FAMILIES + 1).collect()
    if len(rows) > MOST_FAMILIES:
        raise ValueError(f"more than {MOST_FAMILIES} agent patterns")
    text = F.lower(agent)
    none = F.lit(None).cast("struct<family: string, kind: string>")
    named = lambda r: F.struct(F.lit(r["family"]).alias("family"), F.lit(r["kind"]).alias("kind"))
    return reduce(lambda rest, r: F.when(text.contains(r["pattern"].lower()), named(r)).otherwise(rest), reversed(rows), none)


def log_referrer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct hosts per referring site; null stands for no site."""
    valid = valid_combined(spark, data_dir)
    return valid.groupBy(site(F.col("referrer")).alias("site")).agg(
        F.count("*").alias("requests"), F.count_distinct("host").alias("hosts")
    )


def log_agent_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, distinct hosts and bytes per family of user agents; null stands for unknown agents."""
    valid = valid_combined(spark, data_dir)
    known = valid.withColumn("known", agent_family(F.col("agent"), read_table(spark, data_dir, "agent_families")))
    return known.groupBy(F.col("known.family").alias("family"), F.col("known.kind").alias("kind")).agg(
        F.count("*").alias("requests"),
        F.count_distinct("host").alias("hosts"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def visitor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines with the kind of their agent; a visitor is a host with its agent text."""
    families = read_table(spark, data_dir, "agent_families")
    return valid_combined(spark, data_dir).withColumn("kind", agent_family(F.col("agent"), families)["kind"])


#: A visit ends with a longer silence than this.
VISIT_GAP_SECONDS = 1800


def stretch_of(ts: Column, gap_seconds: int = VISIT_GAP_SECONDS) -> Column:
    """The number of the half gap that a time lies in; no silence that ends a visit fits into one."""
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    return F.floor(seconds / (gap_seconds / 2))


def visit_stretches(lines: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Lines added up by host, agent and stretch: the site of the first line, requests, and the visit that the stretch belongs to.

    Only these few rows are put in order for each visitor, never its lines.
    """
    stretches = lines.groupBy("host", "agent", stretch_of(F.col("ts"), gap_seconds).alias("stretch")).agg(
        F.min(F.struct("ts", "file", "line_no", site(F.col("referrer")).alias("source"))).alias("first"),
        F.max("ts").alias("last"),
        F.count("*").alias("requests"),
    )
    in_order = Window.partitionBy("host", "agent").orderBy("stretch")
    silence = F.timestamp_diff("SECOND", F.lag("last").over(in_order), F.col("first.ts"))
    starts = stretches.withColumn("starts", F.coalesce(silence > gap_seconds, F.lit(True)).cast("int"))
    return starts.withColumn("visit", F.sum("starts").over(in_order))


def log_visit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, visitors, requests and one-request visits per site that people came from; null stands for no site."""
    people = visitor_lines(spark, data_dir).where(~F.col("kind").eqNullSafe("crawler"))
    visits = visit_stretches(people).groupBy("host", "agent", "visit").agg(
        F.min("first")["source"].alias("source"), F.sum("requests").alias("requests")
    )
    return visits.groupBy("source").agg(
        F.count("*").alias("visits"),
        F.count_distinct("host", "agent").alias("visitors"),
        F.sum("requests").alias("requests"),
        F.count_if(F.col("requests") == 1).alias("single"),
    )


def log_page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often people go from each page to each other one; a null page is where visits begin, a null next page where they end.

    Pages follow each other within a stretch of a visit or from one stretch to the next, so no task holds more of a
    visitor than a stretch and the edges of the others.
    """
    people = cut_lineage(visitor_lines(spark, data_dir).where(~F.col("kind").eqNullSafe("crawler")), "people")
    page = F.substring_index("path", "?", 1)
    seen = people.where(F.col("status").isin(200, 304) & page.isNotNull() & ~F.lower(page).rlike(r"\.(gif|jpe?g|png)\z"))
    # a line that was logged twice is one view
    views = seen.groupBy("host", "agent", stretch_of(F.col("ts")).alias("stretch"), "ts", page.alias("page"), "line", "referrer").agg(
        F.min(F.struct("file", "line_no")).alias("place")
    )
    view = F.struct("ts", "place", "page")
    inside = Window.partitionBy("host", "agent", "stretch").orderBy("ts", "place")
    within = views.select(F.lag("page").over(inside).alias("page"), F.col("page").alias("next_page"), F.row_number().over(inside).alias("n"))

    edges = views.groupBy("host", "agent", "stretch").agg(F.min(view).alias("first"), F.max(view).alias("last"))
    visits = visit_stretches(people).select("host", "agent", "stretch", "visit").join(edges, ["host", "agent", "stretch"])
    visit = Window.partitionBy("host", "agent", "visit").orderBy("stretch")
    between = visits.select(F.lag("last.page").over(visit).alias("page"), F.col("first.page").alias("next_page"))
    ends = visits.groupBy("host", "agent", "visit").agg(F.max("last")["page"].alias("page"))

    moves = within.where("n > 1").drop("n").unionByName(between).unionByName(ends.select("page", F.lit(None).cast("string").alias("next_page")))
    counted = moves.groupBy("page", "next_page").agg(F.count("*").alias("moves"))
    return counted.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("page")))


def log_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose link led to a missing page: how often, for how many hosts, when last, and whether the target answers again."""
    valid = valid_combined(spark, data_dir).where(F.col("path").isNotNull())
    source = site(F.col("referrer"))
    broken = valid.where((F.col("status") == 404) & source.isNotNull()).groupBy("referrer", "path").agg(
        F.first(source).alias("site"), F.count("*").alias("requests"), F.count_distinct("host").alias("hosts"), F.max("ts").alias("last_seen")
    )
    answered = valid.where(F.col("status").between(200, 399)).groupBy("path").agg(F.max("ts").alias("answered"))
    return broken.join(answered, "path", "left").select(
        "referrer", "path", "site", "requests", "hosts", "last_seen",
        F.coalesce(F.col("answered") > F.col("last_seen"), F.lit(False)).alias("works_again"),
    )
