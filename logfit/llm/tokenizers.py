"""Loading public tokenizer files, and the pieces in which texts are encoded.

White space always begins a new piece of a byte-level vocabulary's split pattern, so a run of
white space with the word after it is encoded alike wherever it stands.  Encoders therefore
keep the ids of such units and join them, instead of encoding every repeated word again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WHITE = "\t\n\x0b\x0c\r \x85\xa0  -     　"
#: A character that no text can hold.
_HEAD = "\udc00"
#: White space beside a space, or at either end of a text.
_MORE_SPACE = re.compile(f" [{_WHITE}]|[{_WHITE[:6]}{_WHITE[7:]}] |^ | $")
_UNITS = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
#: Latin, Greek and Cyrillic letters, which have long been letters in every version of Unicode.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0391-\u03a1\u03a3-\u03f5\u03f7-\u0481\u048a-\u052f"
#: Pieces that the byte-level split pattern never joins: a word of these letters ends before any ASCII character that is none,
#: and of a run of white space only a last space belongs to the next word.
_PIECES = re.compile(f" ?[{_LETTERS}]++(?![^\x00-\x7f])| ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]")
_WORD = re.compile(f" ?[{_LETTERS}]+")
#: How a byte-level vocabulary writes each byte: as its own character if that is visible, else as one from U+0100 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = [chr(b if b in _VISIBLE else 256 + b - sum(v < b for v in _VISIBLE)) for b in range(256)]


class KnownIds:
    """Ids (little-endian, 32 bits) of strings that were encoded before.

    ``encode`` turns a list of new strings into the ids of each.  There is a newer and an
    older half of at most ``limit`` strings each; strings still in use move to the newer half
    before the older one is dropped.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 300_000):
        self.encode, self.limit = encode, limit
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def of(self, strings: set[str]) -> dict[str, bytes]:
        """A table that holds the ids of all these strings."""
        missing = strings.difference(self.newer)  # doesn't visit the whole table, as taking its keys away would
        if len(self.newer) + len(missing) > self.limit:
            self.older, self.newer = self.newer, {}
            missing = strings
        known = missing & self.older.keys()
        self.newer.update((s, self.older[s]) for s in known)
        new = list(missing - known)
        self.newer.update(zip(new, self.encode(new), strict=True))
        return self.newer


def units_of(text: str | None) -> list[str]:
    """A text's units, each without its leading space; one that has none begins with `_HEAD`.

    Splitting at spaces is much faster than the pattern, and the same where every space
    stands alone between two words.  A null text has no units.
    """
    if not text:
        return []
    if not _MORE_SPACE.search(text):
        first, *rest = text.split(" ")
        return [_HEAD + first, *rest]
    return [unit[1:] if unit[0] == " " else _HEAD + unit for unit in _UNITS.findall(text)]


def unit_text(unit: str) -> str:
    """The part of the text that a unit stands for."""
    return unit[1:] if unit[:1] == _HEAD else " " + unit


def pieces_of(text: str | None) -> list[str]:
    """A text in pieces that a byte-level tokenizer with its usual split pattern encodes each by itself.

    They are shorter than units and recur more often, since punctuation and line ends stand apart from the words.
    """
    return _PIECES.findall(text or "")


def is_word(piece: str) -> bool:
    """Whether a piece is a single word, which the split pattern leaves whole."""
    return _WORD.fullmatch(piece) is not None


def byte_letters(piece: str) -> str:
    """A piece as a byte-level vocabulary writes it."""
    return piece.replace(" ", "\u0120") if piece.isascii() else "".join(map(_BYTE_LETTERS.__getitem__, piece.encode()))


def encode_texts(
    texts: list[str | None], known: KnownIds, limit: int = 2_000_000, split: Callable[[str | None], list[str]] = units_of
) -> Iterator[tuple[int, list[bytes]]]:
    """The ids of all texts, in runs of about ``limit`` characters with the position of each run."""
    start, held = 0, 0
    for i, text in enumerate(texts, 1):
        held += len(text or "")
        if held >= limit or i == len(texts):
            units = [split(t) for t in texts[start:i]]
            table = known.of(set().union(*units))
            yield start, [b"".join(map(table.__getitem__, own)) for own in units]
            start, held = i, 0


def tokenizer_file(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, read through Spark so that any shared store works.

    ``folder`` defaults to the environment variable TOKENIZER_DIR, a folder on the driver.
    """
    if folder is None:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            return file.read()
    return spark.read.text(os.path.join(folder, name), wholetext=True).first()[0]


def read_ranks(content: str) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, content.splitlines())}
