"""Vectorized word handling shared by the corpus operators.

The functions work on slices of a task's texts: the UTF-8 bytes of a slice stand in one
array, and words, shingles and their hashes come from array operations instead of one
Python call per word.  Slices hold a bounded number of bytes (one text at least), so memory
does not follow the size of a partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np

SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Every ASCII byte but letters and digits parts words; bytes of other characters do not.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so different values stay different)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: list[str | None], limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8 in runs of about ``limit`` bytes, with the position of each run.

    A null text counts as empty.
    """
    start, held, run = 0, 0, []
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if run and held + len(data) > limit:
            yield start, run
            start, held, run = i, 0, []
        run.append(data)
        held += len(data)
    if run:
        yield start, run


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def word_hashes(run: list[bytes], parts: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, in order, and where each text's words begin.

    ``parts`` marks the bytes between words.  A-Z count as a-z.  The second array has one
    entry more than there are texts, so text i owns ``hashes[at[i]:at[i + 1]]``.
    """
    data = _LOWER[np.frombuffer(b" ".join([*run, b""]), np.uint8)]
    size = 1 << max(20, int(len(data)).bit_length())
    up, down = _powers(size)
    inside = ~parts[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    begin, end = edges[::2], edges[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    hashes = mix((total[end] - total[begin]) * down[begin])
    ends = np.cumsum([len(x) + 1 for x in run])
    return hashes, np.concatenate([[0], np.searchsorted(begin, ends)]).astype(np.int64)


def shingle_hashes(words: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Karp-Rabin hashes of every run of ``width`` words, and the text that each belongs to.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    count = np.diff(at)
    owner = np.repeat(np.arange(len(count)), count)
    end = np.repeat(at[1:], count)
    first = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for j in range(width):
        there = first + j < end
        total *= np.uint64(_BASE)
        total[there] += words[first[there] + j]
    keep = (first + width <= end) | (first == np.repeat(at[:-1], count))
    return mix(total[keep]), owner[keep]


def per_text(at: np.ndarray) -> Iterator[slice]:
    """The slice of each text's entries."""
    return (slice(a, b) for a, b in pairwise(at.tolist()))
