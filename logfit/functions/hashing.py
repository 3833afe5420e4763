"""Key-hash unit values: the same key always lands in the same split or fold.

``unit_hash(seed, key)`` is the first eight hex digits of ``md5('<seed>:<key>')`` read as an
unsigned 32-bit integer and divided by 2^32, so it lies in [0, 1).  It depends only on the
key, never on partitioning, ordering or the number of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(seed: int, key: Column) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(1 << 32)


def split_label(seed: int, key: Column, train_share: float) -> Column:
    """'train' when the key's unit hash is below ``train_share``, else 'test'."""
    return F.when(unit_hash(seed, key) < train_share, F.lit("train")).otherwise(F.lit("test"))


def fold_of(seed: int, key: Column, folds: int) -> Column:
    """Fold number 0..folds-1 from the key's unit hash."""
    return F.floor(unit_hash(seed, key) * folds).cast("int")
