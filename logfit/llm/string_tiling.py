"""Benchmark passages in a corpus, found by greedy string tiling.

Where a text shares a run of words with a benchmark item, the longest common run becomes a tile,
then the next longest of what is left, and so on.  The share of the item's words under tiles
tells how much of it the text gives away, also when its parts stand in another order.
Candidate runs come from running Karp-Rabin hashes of ``MIN_MATCH`` words.  Words are runs of
letters and digits; case and punctuation don't count.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfit.llm.text import PUNCTUATION, shingle_hashes, slices, word_hashes

MIN_MATCH = 5
COVERAGE = 0.8
#: Benchmark bytes that are held in memory at once; a larger benchmark takes several passes over the texts.
BLOCK_BYTES = 32 << 20


class Seeds:
    """Where every run of ``MIN_MATCH`` words stands in the benchmark items."""

    def __init__(self, ids: list[int], texts: list[str]):
        found = []
        for at, run in slices(texts):
            words, first = word_hashes(run, PUNCTUATION)
            seeds, owner = shingle_hashes(words, first, MIN_MATCH)
            count = np.bincount(owner, minlength=len(run))
            place = np.arange(len(seeds)) - np.repeat(np.cumsum(count) - count, count)
            found.append((seeds, owner + at, place, np.diff(first)))
        seeds, item, place, words = (np.concatenate([x[i] for x in found] or [np.zeros(0, np.int64)]) for i in range(4))
        long = words[item] >= MIN_MATCH if len(item) else np.zeros(0, bool)
        order = np.argsort(seeds[long], kind="stable")
        self.seeds, self.item, self.place = seeds[long][order].astype(np.uint64), item[long][order], place[long][order]
        self.ids, self.words = ids, words
        self.maybe = np.zeros(1 << 24, bool)
        self.maybe[self.seeds >> np.uint64(40)] = True

    def matches(self, run: list[bytes]) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """For each text and item with a common run of words: where it stands in the item and in the text."""
        words, first = word_hashes(run, PUNCTUATION)
        seeds, owner = shingle_hashes(words, first, MIN_MATCH)
        at = np.flatnonzero(self.maybe[seeds >> np.uint64(40)])
        begin, end = np.searchsorted(self.seeds, seeds[at], "left"), np.searchsorted(self.seeds, seeds[at], "right")
        found = defaultdict(list)
        for text, place, a, b in zip(owner[at].tolist(), at.tolist(), begin.tolist(), end.tolist(), strict=True):
            for i in range(a, b):
                found[text, int(self.item[i])].append((int(self.place[i]), place))
        return found


def tile(matches: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in the item, place in the text, words) from common runs of ``MIN_MATCH`` words."""
    runs: list[tuple[int, int, int]] = []
    for place, at in sorted(matches, key=lambda m: (m[1] - m[0], m[0])):
        if runs and runs[-1][2] - runs[-1][1] == at - place and -runs[-1][0] + runs[-1][1] == place + MIN_MATCH - 1:
            runs[-1] = (runs[-1][0] - 1, *runs[-1][1:])
        else:
            runs.append((-MIN_MATCH, place, at))
    heapq.heapify(runs)
    in_item, in_text, tiles = set(), set(), []
    while runs:
        size, place, at = heapq.heappop(runs)
        free = [i for i in range(-size) if place + i not in in_item and at + i not in in_text]
        if len(free) == -size:
            in_item.update(range(place, place - size))
            in_text.update(range(at, at - size))
            tiles.append((place, at, -size))
            continue
        # what earlier tiles have left of the run may still hold shorter ones
        for part in np.split(np.array(free, int), np.flatnonzero(np.diff(free) > 1) + 1) if free else ():
            if len(part) >= MIN_MATCH:
                heapq.heappush(runs, (-len(part), place + int(part[0]), at + int(part[0])))
    return tiles


def benchmark_tiles(
    benchmark: DataFrame, text: Column, coverage: float = COVERAGE, id_col: str = "item_id", text_col: str = "text"
) -> Column:
    """The benchmark items that each text covers to ``coverage`` or more, as an array of structs.

    Fields: item_id, coverage (share of the item's words under tiles), tiles, longest (words in the longest
    tile).  Items without text or with fewer than ``MIN_MATCH`` words match nothing; a null or empty text
    covers nothing; repeated items are all reported.  The benchmark is read in blocks of ``BLOCK_BYTES``.
    """
    items = benchmark.select(benchmark[id_col].cast("long").alias("id"), benchmark[text_col].alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toPandas()
        seeds = benchmark.sparkSession.sparkContext.broadcast(Seeds(own["id"].tolist(), own["text"].tolist()))
        found.append(_covered(seeds, coverage)(text))
    return F.concat(*found)


def _covered(shared, coverage: float):
    @F.pandas_udf("array<struct<item_id: bigint, coverage: double, tiles: int, longest: int>>")
    def covered(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        seeds = shared.value
        for texts in batches:
            result = [[] for _ in texts]
            for start, run in slices(texts.tolist()):
                for (text, item), matches in sorted(seeds.matches(run).items()):
                    words = int(seeds.words[item])
                    if len({p for p, _ in matches}) * MIN_MATCH < words * coverage:  # too few words even without overlaps
                        continue
                    tiles = tile(matches)
                    share = sum(t[2] for t in tiles) / words
                    if share >= coverage:
                        row = {"item_id": seeds.ids[item], "coverage": share, "tiles": len(tiles), "longest": max(t[2] for t in tiles)}
                        result[start + text].append(row)
            yield pd.Series(result)

    return covered
