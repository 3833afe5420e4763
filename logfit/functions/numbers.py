"""Strict text-to-number casts that never raise, whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def strict_double(cell: Column) -> Column:
    """Trim spaces; a plain decimal becomes its double, anything else ('', '?', text) null."""
    t = F.trim(cell)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def is_padded_number(cell: Column) -> Column:
    """True when the cell reads as a decimal only after trimming spaces."""
    return (~cell.rlike(DECIMAL_PATTERN)) & F.trim(cell).rlike(DECIMAL_PATTERN)
