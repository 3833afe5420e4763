"""Byte-pair encoding by prefix dynamic programming, and decoding.

For every prefix of a piece of text exactly one token can end the prefix's encoding.  The
encoder finds that token for each prefix from the ones before it, so the encoding of a piece
is read off backwards, bytes can be appended without encoding the piece again, and a change
in the middle only re-encodes what follows it.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from logfit.llm.tokenizers import SPLIT_PATTERN, KnownIds, encode_texts, read_ranks, unit_text

_NEVER = 1 << 60


class BytePairs:
    """A vocabulary of merge ranks, and which two tokens may stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=0)
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._edges: dict[tuple[int, int], list[tuple[int, bytes, int]]] = {}
        self.known: dict[int, bool] = {}

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; none for a single byte."""
        if token not in self._halves:
            data = self.tokens[token]
            pairs = ((self.ranks.get(data[:i]), self.ranks.get(data[i:])) for i in range(1, len(data)))
            self._halves[token] = next((p for p in pairs if None not in p and self._apart(*p, below=token)), None)
        return self._halves[token]

    def _edge(self, token: int, side: int) -> list[tuple[int, bytes, int]]:
        """Tokens that stand at one edge while ``token`` is built, each with the rank that ends it."""
        edge = self._edges.get((token, side))
        if edge is None:
            parts = self.halves(token)
            inner = [(t, d, min(ends, token)) for t, d, ends in self._edge(parts[side], side)] if parts else []
            edge = self._edges[token, side] = [(token, self.tokens[token], _NEVER), *inner]
        return edge

    def _apart(self, left: int, right: int, below: int = _NEVER) -> bool:
        """Whether no merge of a rank under ``below`` joins bytes of both tokens.

        Such a merge happens if both its parts stand at the border at that rank.  Of equal
        ranks the merge further left comes first.
        """
        merged = self.ranks.get
        for a, a_data, a_ends in self._edge(left, 1):
            for b, b_data, b_ends in self._edge(right, 0):
                rank = merged(a_data + b_data)
                if rank is not None and max(rank, a, b) < min(below, a_ends, b_ends + 1):
                    return False
        return True

    def fits(self, left: int, right: int) -> bool:
        """Whether the encoding of both tokens' joined bytes is these two tokens."""
        if len(self.known) >= 1_000_000:
            self.known.clear()
        fits = self.known[left << 32 | right] = self._apart(left, right)
        return fits


class PrefixEncoding:
    """The encoding of one piece, with the last token of every prefix."""

    def __init__(self, pairs: BytePairs, data: bytes = b""):
        self.pairs, self.data, self.last = pairs, b"", [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; the prefixes so far stay as they are."""
        self.data += data
        pairs, last, data = self.pairs, self.last, self.data
        ranks, known = pairs.ranks, pairs.known
        for end in range(len(last), len(data) + 1):
            for begin in range(end - 1, max(0, end - pairs.longest) - 1, -1):
                token = ranks.get(data[begin:end])
                if token is None or end - begin > 1 and not pairs.halves(token):
                    continue
                fits = begin == 0 or known.get(last[begin] << 32 | token)
                if fits or fits is None and pairs.fits(last[begin], token):
                    last.append(token)
                    break
            else:
                raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")

    def replace(self, begin: int, end: int, data: bytes) -> None:
        """Put ``data`` in place of bytes ``begin`` to ``end``; earlier prefixes are kept."""
        rest = data + self.data[end:]
        self.data = self.data[:begin]
        del self.last[begin + 1 :]
        self.append(rest)

    def ids(self) -> list[int]:
        if self.data in self.pairs.ranks:
            return [self.pairs.ranks[self.data]]
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.pairs.tokens[found[-1]])
        return found[::-1]


def encode_pieces(pairs: BytePairs, pieces: list[str]) -> list[bytes]:
    """The ids of sorted pieces; what a piece shares with the one before it is kept."""
    encoding, found = PrefixEncoding(pairs), []
    for piece in pieces:
        data = piece.encode("utf-8", "replace")
        same = len(os.path.commonprefix([encoding.data, data]))
        encoding.replace(same, len(encoding.data), data[same:])
        found.append(array("I", encoding.ids()).tobytes())
    return found


@lru_cache(maxsize=1)
def _encoder(content: str, pattern: str) -> tuple[KnownIds, list[bytes]]:
    """The encoder of a rank file, kept by each worker process from one task to the next."""
    pairs, split = BytePairs(read_ranks(content)), regex.compile(pattern).findall
    known = KnownIds(partial(encode_pieces, pairs))

    def units(new: list[str]) -> list[bytes]:
        parts = [split(unit_text(unit)) for unit in new]
        table = known.of(set().union(*parts))
        return [b"".join(map(table.__getitem__, own)) for own in parts]

    return KnownIds(units), [pairs.tokens.get(i, b"") for i in range(max(pairs.tokens, default=-1) + 1)]


def decode(ids: bytes, tokens: list[bytes]) -> bytes:
    """The bytes that little-endian 32-bit ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(
    docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """The token ids of every whole text: ``id_col``, ids (binary, little-endian 32-bit), decoded (binary).

    ``ranks`` is the content of a rank file.  A null text counts as empty and has no ids.
    Other columns are not read; repeated rows each give a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, tokens = _encoder(shared.value, pattern)
        for batch in batches:
            for at, ids in encode_texts(batch["text"].tolist(), known):
                decoded = [decode(x, tokens) for x in ids]
                yield pd.DataFrame({"id": batch["id"].iloc[at : at + len(ids)].array, "ids": ids, "decoded": decoded})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInPandas(encode, f"id {kind}, ids binary, decoded binary").withColumnRenamed("id", id_col)
