"""Sharding a corpus by histogram sort, with DataFrame operations only.

Rows are ordered by a hash of their text, then by id, so equal texts stand side by side.  Each
round counts the exact bytes between candidate boundaries in all partitions at once and
draws closer candidates around each shard's ideal end, until every boundary is within the tolerance.
Only then the rows move, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logfit.session import cut_lineage

PROBES = 8
#: How far a boundary may be off, as a share of a shard's bytes.
TOLERANCE = 0.001
#: Rows that are numbered in one task.
CELL_ROWS = 10_000

_IDS = 1 << 64


def _key(number: int) -> Column:
    """The (hash, id) pair that a number stands for, in the same order."""
    high, low = divmod(number, _IDS)
    return F.struct(F.lit(high - _IDS // 2).cast("long").alias("hash"), F.lit(low - _IDS // 2).cast("long").alias("id"))


def _number(key) -> int:
    return (key["hash"] + _IDS // 2) * _IDS + key["id"] + _IDS // 2


def boundaries(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """The first key of every shard but the first, from rows of key (hash, id) and size."""
    whole = keys.agg(F.sum("size").alias("size"), F.min("key").alias("first"), F.max("key").alias("last")).first()
    if not whole["size"]:
        return []
    ends = [whole["size"] * i // shards for i in range(1, shards)]
    spare = whole["size"] / shards * tolerance
    first, last = _number(whole["first"]), _number(whole["last"]) + 1
    # for each boundary: a key and the bytes below it, too few and too many
    low, high = [(first, 0)] * len(ends), [(last, whole["size"])] * len(ends)
    while True:
        probes = set()
        for end, (a, below), (b, above) in zip(ends, low, high, strict=True):
            if min(end - below, above - end) > spare and b - a > 1:
                probes.update(a + (b - a) * i // PROBES for i in range(1, PROBES))
        probes = sorted(probes - {a for a, _ in low})
        if not probes:
            break
        passed = sum(((F.col("key") >= _key(p)).cast("int") for p in probes), F.lit(0))
        counted = keys.groupBy(passed.alias("at")).agg(
            F.sum("size").alias("size"), F.min("key").alias("first"), F.max("key").alias("last")
        )
        below, known = 0, []
        for row in sorted(counted.collect(), key=lambda r: r["at"]):  # a row for each gap between probes
            # a gap's own first and last keys bound it more closely than the probes
            known += [(_number(row["first"]), below), (_number(row["last"]) + 1, below + row["size"])]
            below += row["size"]
        low = [max([own, *(k for k in known if k[1] <= end)], key=lambda k: (k[1], k[0])) for end, own in zip(ends, low, strict=True)]
        high = [min([own, *(k for k in known if k[1] >= end)]) for end, own in zip(ends, high, strict=True)]
    return [a if end - below <= above - end else b for end, (a, below), (b, above) in zip(ends, low, high, strict=True)]


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add size (UTF-8 bytes of the text and 1), shard (from 0) and slot (gapless from 0 in each shard).

    The shards' sizes are equal up to the tolerance or one row.  Columns of these names are replaced.  A null
    text has size 1.  Ids are longs; a null id sorts as the smallest.  Rows equal in id and text stay in one
    shard.  Slots follow a hash of the id, so neighbours in a shard are not alike.
    """
    size = (F.coalesce(F.octet_length(docs[text_col]), F.lit(0)) + 1).cast("long")
    id_ = F.coalesce(docs[id_col].cast("long"), F.lit(-(1 << 63)))
    key = F.struct(F.xxhash64(docs[text_col]).alias("hash"), id_.alias("id"))
    keys = cut_lineage(docs.select(key.alias("key"), size.alias("size")), "shard-keys")
    first_keys = boundaries(keys, shards)
    cells = -(-keys.count() // (CELL_ROWS * shards)) or 1

    def place(key: Column) -> tuple[Column, Column]:
        shard = sum(((key >= _key(k)).cast("int") for k in first_keys), F.lit(0))
        return shard, F.pmod(F.xxhash64(key), F.lit(cells)).cast("int")

    shard, cell = place(F.col("key"))
    filled = keys.groupBy(shard.alias("shard"), cell.alias("cell")).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("cell")) - F.col("rows")
    starts = filled.select("shard", "cell", before.alias("before"))

    shard, cell = place(key)
    size_, shard_, cell_, order, row = ("_" * max(map(len, docs.columns)) + x for x in ("size", "shard", "cell", "order", "row"))  # no clashes
    dealt = docs.select("*", size.alias(size_), shard.alias(shard_), cell.alias(cell_), F.xxhash64(key).alias(order))
    number = F.row_number().over(Window.partitionBy(shard_, cell_).orderBy(order))
    starts = starts.withColumnsRenamed({"shard": shard_, "cell": cell_})
    slots = dealt.withColumn(row, number).join(starts.withColumnRenamed("before", order + "_before"), [shard_, cell_])
    own = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    return slots.select(
        *own, F.col(size_).alias("size"), F.col(shard_).alias("shard"),
        (F.col(order + "_before") + F.col(row) - 1).cast("long").alias("slot"),
    )
