"""Safe column names: punctuation spelled out so every file format accepts them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation and the words that replace it in column names.
SPELLED = [(";", "semicolon"), ("(", "leftp"), ("!", "bang"), ("$", "dollar"), ("%", "percent"), ("&", "amp")]


def clean_name_expr(raw: Column) -> Column:
    """Column expression spelling out the punctuation in ``raw``."""
    out = raw
    for char, word in SPELLED:
        out = F.replace(out, F.lit(char), F.lit(word))
    return out


def clean_name(raw: str) -> str:
    out = raw
    for char, word in SPELLED:
        out = out.replace(char, word)
    return out


def check_distinct(names: Sequence[str]) -> None:
    """Raise when two cleaned names collide."""
    seen: dict[str, int] = {}
    for i, n in enumerate(names):
        if n in seen:
            raise ValueError(f"column names {seen[n] + 1} and {i + 1} both become {n!r}")
        seen[n] = i
