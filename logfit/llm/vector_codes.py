"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry in that part's codebook.

Components are whole numbers, so vectors share the beginnings of their parts.  The distinct parts of a batch,
in order, form a trie: the squared distances from a beginning to all entries are added up once and carried
down to every part that continues it.  Batches bound the memory; nothing but codebooks and their sums
passes between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
#: Sorted parts that go down the trie together.
BLOCK = 4_096
#: Larger components are cut off here, so that squared distances fit into 64 bits.
LARGEST = 1 << 28


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    """The scaled components, rounded down, with a row for each vector."""
    return np.clip(np.floor(np.stack(vectors.to_numpy()).astype(float) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def leaves(parts: np.ndarray, book: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Walk the trie of ``parts``, some subtrees at a time, each down to its leaves.

    Yields for each run of leaves: the rows below them, the leaf of each row, and every leaf's nearest entry (the
    first of equals) with its squared distance.
    """
    order = np.lexsort(parts.T[::-1])
    for start in range(0, len(parts), BLOCK):
        rows = order[start : start + BLOCK]
        values = parts[rows]
        new = np.ones(values.shape, bool)  # whether a row starts another node than the row before, by depth
        new[1:] = np.logical_or.accumulate(values[1:] != values[:-1], axis=1)
        node, distances = np.zeros(len(rows), np.int64), np.zeros((1, len(book)), np.int64)
        for depth in range(parts.shape[1]):
            first = np.flatnonzero(new[:, depth])
            distances = distances[node[first]] + (values[first, depth, None] - book[:, depth]) ** 2
            node = np.cumsum(new[:, depth]) - 1
        nearest = distances.argmin(axis=1)
        yield rows, node, nearest, distances[np.arange(len(nearest)), nearest]


def usable_vectors(vectors: DataFrame, parts: int, vector_col: str = "embedding") -> DataFrame:
    """The rows whose vector has no null, NaN or infinite component and the table's usual length.

    That is the most frequent length that divides into ``parts``, the longer one of equals.
    """
    vector = vectors[vector_col]
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(vector.isNotNull() & finite & (F.size(vector) > 0) & (F.size(vector) % parts == 0))
    lengths = rows.groupBy(F.size(vector).alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size(vector) == (usual["length"] if usual else 0))


def learn_codebooks(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_col: str = "vec_id", vector_col: str = "embedding"
) -> np.ndarray:
    """Codebooks of ``usable_vectors``, as whole numbers by part, entry and position within the part.

    They start from the vectors with the smallest ids (of equal ids, the smaller vector first; null ids last).  Each
    round moves every entry to the mean, rounded down, of the parts nearest to it; entries without any stay.
    With fewer vectors than ``entries``, there are as many entries as vectors.
    """
    seeds = vectors.select(vector_col).orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries).toPandas()[vector_col]
    if seeds.empty:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.stack(np.split(whole_numbers(seeds), parts, axis=1))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)  # the last one counts the parts
        for batch in batches:
            for part, (values, book) in enumerate(zip(np.split(whole_numbers(batch.iloc[:, 0]), parts, axis=1), books, strict=True)):
                for rows, leaf, nearest, _ in leaves(values, book):
                    copies = np.bincount(leaf)
                    one_each = values[rows[np.cumsum(copies) - 1]]
                    np.add.at(sums[part], nearest, np.column_stack([one_each, np.ones_like(copies)]) * copies[:, None])
        place = np.indices(sums.shape).reshape(3, -1)
        yield pd.DataFrame({"part": place[0], "entry": place[1], "position": place[2], "total": sums.ravel()})

    for _ in range(rounds):
        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        added = vectors.select(vector_col).mapInPandas(add_up, "part int, entry int, position int, total long")
        for row in added.groupBy("part", "entry", "position").agg(F.sum("total").alias("total")).collect():
            sums[row["part"], row["entry"], row["position"]] = row["total"]
        count = sums[:, :, -1:]
        books = np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, vector_col: str = "embedding") -> DataFrame:
    """Add code (a byte for each part, so at most 256 entries) and error (the squared distance, in whole numbers, to what it stands for).

    The vectors must be those of ``usable_vectors``.  Columns of these names are replaced.
    """

    @F.pandas_udf("code binary, error long")
    def encode(column: pd.Series) -> pd.DataFrame:
        codes, errors = np.zeros((len(column), len(books)), np.uint8), np.zeros(len(column), np.int64)
        if len(column):
            for part, values in enumerate(np.split(whole_numbers(column), len(books), axis=1)):
                for rows, leaf, nearest, distance in leaves(values, books[part]):
                    codes[rows, part] = nearest[leaf]
                    errors[rows] += distance[leaf]
        return pd.DataFrame({"code": [row.tobytes() for row in codes], "error": errors})

    own = [vectors[c] for c in vectors.columns if c not in ("code", "error")]
    encoded = vectors.select(*own, encode(vectors[vector_col]).alias("code"))
    return encoded.withColumns({"code": F.col("code.code"), "error": F.col("code.error")})


def decode_vectors(codes: pd.Series, books: np.ndarray) -> np.ndarray:
    """The vectors that codes stand for, in the scale of the originals."""
    entries = np.stack([np.frombuffer(code, np.uint8) for code in codes])
    return np.concatenate([book[entries[:, part]] for part, book in enumerate(books)], axis=1) / SCALE
