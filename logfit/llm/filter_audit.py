"""What quality filters remove in every order in which they can be applied.

A row is removed by the first filter that it fails, so all that matters is its mask, the set of filters that it
fails.  The rows are first counted by part and mask; the rest works on those few counts.  Orders are numbered
as in a dictionary.  The orders that begin alike stand side by side, so those in which a mask is removed at a
given step fill a few intervals of numbers: its counts are added where an interval starts and taken away where
it ends, and running sums give the removals of every order.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfit.session import cut_lineage

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
#: A document holding one of these looks like code or a table.
SYMBOLS = "[#$%&*|]"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: A null id counts as the largest one.
_LAST_ID = (1 << 63) - 1


@lru_cache
def removal_intervals(mask: int, filters: int) -> list[tuple[int, int, int]]:
    """When rows that fail the filters of ``mask`` are removed: (step from 0, first order, end) for each interval."""
    found = []

    def walk(rest: tuple[int, ...], step: int, first: int) -> None:
        for digit, own in enumerate(rest):  # the digits of an order's number in the factorial system
            size = factorial(len(rest) - 1)
            start = first + digit * size
            if mask >> own & 1:
                found.append((step, start, start + size))
            else:
                walk(rest[:digit] + rest[digit + 1 :], step + 1, start)

    walk(tuple(range(filters)), 0, 0)
    return found


def removals(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Removed rows by order, step and column of ``counts``, which has a row for each of ``masks``."""
    change = np.zeros((factorial(filters) + 1, filters, counts.shape[1]), np.int64)
    for mask, count in zip(masks.tolist(), counts, strict=True):
        for step, first, end in removal_intervals(mask, filters):
            change[first, step] += count
            change[end, step] -= count
    return change.cumsum(axis=0)[:-1]


def audit_filters(rows: DataFrame, failed: dict[str, Column], part: Column, tallies: dict[str, Column]) -> DataFrame:
    """Count what each filter does in every order of the filters, for each part of ``rows``.

    ``failed`` maps one-letter filter names, in alphabetical order, to conditions under which a row fails (null: it
    passes); ``tallies`` maps names to conditions of rows whose loss is counted.  A null part counts as the empty string.

    Returns a row per part, filter_order and step (from 1) with long counts: kept after the step; removed by it;
    redundant (failing its filter but removed earlier); unique_fails (failing no other filter); <tally>_lost
    (removed by the step); shapley (removed by this filter, summed over all orders).  No rows give no parts.  All
    orders are listed, so this suits up to about seven filters.
    """
    names = list(failed)
    lost = [f"{name}_lost" for name in tallies]
    mask = sum((F.coalesce(fails, F.lit(False)).cast("int") * (1 << i) for i, fails in enumerate(failed.values())), F.lit(0))
    counts = rows.groupBy(F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask")).agg(
        F.count("*").alias("removed"), *(F.count_if(tally).alias(name) for name, tally in zip(lost, tallies.values(), strict=True))
    )
    orders = np.array(list(permutations(range(len(names)))))
    order_names = ["".join(names[i] for i in order) for order in orders]

    def tabulate(group: pd.DataFrame) -> pd.DataFrame:
        masks, numbers = group["mask"].to_numpy(), group[["removed", *lost]].to_numpy(np.int64)
        gone = removals(masks, numbers, len(names))
        fails = np.array([numbers[masks >> i & 1 == 1, 0].sum() for i in range(len(names))])
        alone = np.array([numbers[masks == 1 << i, 0].sum() for i in range(len(names))])
        over_orders = np.array([gone[orders == i, 0].sum() for i in range(len(names))])
        columns = {
            "part": group["part"].iloc[0],
            "filter_order": np.repeat(order_names, len(names)),
            "step": np.tile(np.arange(1, len(names) + 1), len(orders)),
            "kept": (numbers[:, 0].sum() - gone[:, :, 0].cumsum(axis=1)).ravel(),
            "removed": gone[:, :, 0].ravel(),
            "redundant": (fails[orders] - gone[:, :, 0]).ravel(),
            "unique_fails": alone[orders].ravel(),
        }
        columns |= {name: gone[:, :, i].ravel() for i, name in enumerate(lost, 1)}
        return pd.DataFrame(columns | {"shapley": over_orders[orders].ravel()})

    longs = ", ".join(f"{name} long" for name in ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"])
    return counts.groupBy("part").applyInPandas(tabulate, f"part string, filter_order string, step int, {longs}")


def document_failures(docs: DataFrame, part_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which of five quality filters each document fails: doc_id, part and short, repetitive, capitals, symbols and copy.

    ``copy`` marks texts that a row with a smaller id holds too.  A null text counts as empty, a null id as the
    largest.  Rows with the same id and text are no copies of each other.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    measured = docs.select(
        docs[id_col].alias("doc_id"), docs[part_col].alias("part"), text.alias("text"), words.alias("words"),
        F.length(F.regexp_replace(text, F.lit("[^A-Z]+"), F.lit(""))).alias("capitals"),
    )
    tested = measured.select(
        "doc_id", "part", F.coalesce("doc_id", F.lit(_LAST_ID)).alias("place"), F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.size("words") < MIN_WORDS).alias("short"),
        (F.size(F.array_distinct("words")) * 100 < F.size("words") * MIN_DISTINCT_PERCENT).alias("repetitive"),
        (F.col("capitals") * 100 > F.length("text") * MAX_CAPITALS_PERCENT).alias("capitals"),
        F.col("text").rlike(SYMBOLS).alias("symbols"),
    )
    tested = cut_lineage(tested, "filter-tests")
    # joined by digest and id, so that the copies of one text are spread over all tasks
    first = tested.groupBy("digest").agg(F.min("place").alias("place")).withColumn("first", F.lit(True))
    return tested.join(first, ["digest", "place"], "left").select(
        "doc_id", "part", "short", "repetitive", "capitals", "symbols", F.col("first").isNull().alias("copy")
    )
