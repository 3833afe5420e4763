"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

Each tree halves the vectors again and again by random directions.  A query walks all trees at once:
one priority queue holds the branches not yet taken, and the branch closest to the query goes next,
whichever tree it belongs to.  The vectors in the leaves found are then compared exactly.  Neighbouring leaves
are compared in one task, so a query is sent once for all of its leaves there.

An added dimension gives all vectors the same length, which turns the largest inner product into the
smallest angle.  Equal vectors are held once, with as many of their ids as a result can show.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logfit.session import cut_lineage

#: Vectors from which the trees are built at most; every vector is then indexed.
SAMPLE = 32_768
TREES = 6
#: Vectors that a leaf should hold, and the share of all trees' leaves that a query visits.  Vectors without
#: clusters need a large share: many directions part a query from some of its neighbours.
LEAF = 400
VISITED = 0.2
#: Sampled vectors whose scores show each query which candidates can still be among its nearest.
BAR_SAMPLE = 16_384
#: Groups of neighbouring leaves at least, and vectors and queries that meet in one task at most (leaves stay whole).
LEAF_GROUPS = 64
GROUP_VECTORS = 50_000
QUERY_BLOCK = 20_000
#: Queries that walk the trees in one task, rows made of them at a time, and scores computed at a time.
WALKERS = 500
PROBE_ROWS = 20_000
SCORES = 4_000_000


class Forest:
    """Directions and offsets of all trees' nodes; ``children`` are nodes, or leaves as ~number."""

    def __init__(self, sample: np.ndarray, leaf: float, seed: int = 7):
        self.random, self.leaves = np.random.default_rng(seed), 0
        self.direction, self.offset, self.children = [], [], []
        self.roots = [self._grow(sample, max(4.0, leaf)) for _ in range(TREES)]
        width = sample.shape[1]
        self.direction = np.array(self.direction, np.float32).reshape(-1, width)
        self.offset, self.children = np.array(self.offset), np.array(self.children, np.int64).reshape(-1, 2)

    def _grow(self, own: np.ndarray, leaf: float) -> int:
        if len(own) > leaf:
            a, b = own[self.random.choice(len(own), 2, replace=False)]
            direction = a - b
            direction /= np.linalg.norm(direction) or 1.0
            along = own @ direction
            middle = float(np.median(along))
            right = along > middle
            if right.any():
                node = len(self.offset)
                self.direction.append(direction)
                self.offset.append(middle)
                self.children.append((0, 0))
                self.children[node] = self._grow(own[~right], leaf), self._grow(own[right], leaf)
                return node
        self.leaves += 1
        return ~(self.leaves - 1)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector its leaf in every tree."""
        found = np.tile(np.array(self.roots), (len(vectors), 1))
        while (inner := found >= 0).any():
            row, _ = np.nonzero(inner)
            node = found[inner]
            along = np.einsum("ij,ij->i", vectors[row], self.direction[node])
            found[inner] = self.children[node, (along > self.offset[node]).astype(int)]
        return ~found

    def search(self, query: np.ndarray, leaves: int) -> list[int]:
        """The leaves nearest to a query over all trees."""
        margin = (self.direction @ query - self.offset).tolist()
        queue, found = [(-np.inf, root) for root in self.roots], []
        while queue and len(found) < leaves:
            far, node = heapq.heappop(queue)
            if node < 0:
                found.append(~node)
                continue
            left, right = self.children[node].tolist()
            heapq.heappush(queue, (max(far, margin[node]), left))
            heapq.heappush(queue, (max(far, -margin[node]), right))
        return found


def _unit(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors over the longest one's length, with one dimension more that makes each a unit vector."""
    scaled = vectors / longest
    return np.column_stack([scaled, np.sqrt(np.clip(1 - (scaled**2).sum(1), 0, None))]).astype(np.float32)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``, but itself.

    Both tables hold ``id_col`` (a long) and ``vector_col`` (an array of numbers).  Returns query_id, rank (from 1),
    vec_id and score (in double precision); ties go to the smaller id.  Vectors that are null, zero, of another
    width than most, or hold a null or non-finite component take no part.  Other columns are not read.
    """

    def usable(table: DataFrame) -> DataFrame:
        own = table.select(table[id_col].cast("long").alias("id"), table[vector_col].cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return own.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    own = usable(vectors)
    width = own.agg(F.mode(F.size("vector"))).first()[0]
    own = own.where(F.size("vector") == F.lit(width))
    asked = cut_lineage(usable(queries).where(F.size("vector") == F.lit(width)).distinct(), "queries")
    n_asked = asked.count()
    blocks = max(1, math.ceil(n_asked / QUERY_BLOCK))

    # k + 1 ids of equal vectors are enough for any result: one may be the query's own
    first = own.distinct().withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("n") <= k + 1)
    held = cut_lineage(first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    count, longest = held.agg(F.count("*"), F.max(length)).first()
    sample = held.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").toPandas()["vector"]
    points = _unit(np.array(sample.tolist(), float).reshape(len(sample), width or 1), longest or 1.0)
    forest = Forest(points, LEAF * len(points) / max(count, 1))
    groups = max(LEAF_GROUPS, TREES * count // GROUP_VECTORS)
    together = math.ceil(forest.leaves / groups)
    shared = held.sparkSession.sparkContext.broadcast(forest)
    bar = held.sparkSession.sparkContext.broadcast(np.array(sample[:BAR_SAMPLE].tolist(), float).reshape(-1, points.shape[1] - 1))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            leaves = shared.value.leaves_of(_unit(np.array(batch["vector"].tolist()), longest))
            for tree in range(TREES):
                yield batch.assign(leaf=leaves[:, tree], near=leaves[:, tree] // together)

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest, known = shared.value, bar.value
        for batch in batches:
            step = max(1, min(WALKERS, PROBE_ROWS // groups))
            for at in range(0, len(batch), step):
                part = batch.iloc[at : at + step]
                query = np.array(part["vector"].tolist())
                # half as many again as asked for, since some of them will stand in leaves not visited
                scores, enough = query @ known.T, k + k // 2 + 1
                some = scores.shape[1] > enough
                least = np.partition(scores, -enough, axis=1)[:, -enough] - 1e-9 if some else -np.inf
                query = np.column_stack([query / np.linalg.norm(query, axis=1)[:, None], np.zeros(len(query))]).astype(np.float32)
                near, leaves = [], []
                for q in query:
                    found = np.sort(forest.search(q, -int(-forest.leaves * VISITED // 1)))
                    own, first = np.unique(found // together, return_index=True)
                    near.append(own.tolist())
                    leaves.append(np.split(found, first[1:]))
                yield part.assign(least=least, near=near, leaves=leaves).explode(["near", "leaves"])

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        held = held.sort_values("leaf")
        queries, points = np.array(asked["vector"].tolist()), np.array(held["vector"].tolist())
        bars = asked["least"].to_numpy().copy()
        visited = np.concatenate(asked["leaves"].to_numpy())
        visitor = np.repeat(np.arange(len(asked)), asked["leaves"].str.len())[np.argsort(visited, kind="stable")]
        visited.sort()
        rows, columns = [], []
        leaves, first = np.unique(held["leaf"].to_numpy(), return_index=True)
        for leaf, start, end in zip(leaves, first, [*first[1:], len(held)], strict=True):
            here = visitor[slice(*np.searchsorted(visited, [leaf, leaf + 1]))]
            step = max(1, SCORES // (end - start))
            for some in (here[at : at + step] for at in range(0, len(here), step)):
                rough = queries[some] @ points[start:end].T
                if end - start > k + 1:
                    bars[some] = np.maximum(bars[some], np.partition(rough, -k - 1, axis=1)[:, -k - 1] - 1e-9)
                row, column = np.nonzero(rough >= bars[some][:, None])
                rows.append(some[row])
                columns.append(column + start)
        row, column = np.concatenate([np.empty(0, int), *rows]), np.concatenate([np.empty(0, int), *columns])
        step = max(1, SCORES // points.shape[1])
        # summed in one order, so that equal pairs get equal scores
        parts = [(points[column[at : at + step]] * queries[row[at : at + step]]).sum(1) for at in range(0, len(row), step)]
        found = pd.DataFrame({"query_id": asked["id"].to_numpy()[row], "vec_id": held["ids"].to_numpy()[column], "score": np.concatenate([np.empty(0), *parts])})
        found = found.explode("vec_id").astype({"vec_id": "int64"})
        found = found[found["vec_id"] != found["query_id"]].drop_duplicates(["query_id", "vec_id"])
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(k)

    block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    leaves = held.mapInPandas(index, "vector array<double>, ids array<long>, leaf int, near int").select("*", block)
    walkers = asked.repartition(max(1, math.ceil(n_asked / WALKERS)), "id")
    probes = walkers.mapInPandas(probe, "id long, vector array<double>, least double, near int, leaves array<int>")
    probes = probes.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    found = probes.groupBy("near", "block").cogroup(leaves.groupBy("near", "block")).applyInPandas(
        compare, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    unique = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return unique.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
