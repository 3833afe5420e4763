"""Near-duplicate texts by ProbMinHash signatures, banding and exact verification.

A signature estimates the probability Jaccard similarity of two texts' weighted shingles.
Every shingle is a stream of exponential arrivals whose rate is its weight, and each arrival
lands on a random signature position; a position keeps the shingle that arrives first.  A
stream ends as soon as its next arrival comes later than the slowest position's first one,
so long signatures cost little more than short ones.

Texts whose signatures agree in a band are candidates for each other.  Most groups of duplicates come
together at low cost: sorted by what follows the band, the most similar texts stand side by side, and in
a large bucket each text also meets the one that most others share bands with, usually the original.  Then
every pair that shares a large bucket and is still in two classes is compared, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfit.llm.text import mix, shingle_hashes, slices, word_hashes
from logfit.session import cut_lineage

WIDTH = 5
SIMILARITY = 0.8
BANDS, ROWS = 30, 5
#: Signature positions after a band by which its texts are sorted, and how many must agree to compare two.
TAIL, TAIL_AGREES = 8, 4
NEIGHBOURS = 3
#: Shingles in a block of a large bucket; a task compares two blocks at a time.
BLOCK_SHINGLES = 1 << 18
#: Bits of the filter that picks the texts with candidates; beyond some ten million of them it lets more and more others through.
FILTER_BITS = 1 << 26

_ELEMENT = np.uint64((1 << 44) - 1)


def weighted_shingles(run: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text (44-bit hashes), their texts and how often they occur."""
    words, first = word_hashes(run)
    shingles, owner = shingle_hashes(words, first, WIDTH)
    packed, count = np.unique(owner.astype(np.uint64) << np.uint64(44) | shingles & _ELEMENT, return_counts=True)
    return packed & _ELEMENT, (packed >> np.uint64(44)).astype(np.int64), count


def signatures(run: list[bytes], size: int = BANDS * ROWS) -> np.ndarray:
    """A row of ``size`` shingle hashes for each text; a text without words has zeros.

    A repeated shingle weighs 1 + ln(count), so that a line repeated many times doesn't hide the rest.
    """
    element, owner, count = weighted_shingles(run)
    weight = 1 + np.log(count)
    first, winner = np.full(len(run) * size, np.inf), np.zeros(len(run) * size, np.uint64)
    state, arrival = mix(element), np.zeros(len(element))
    while len(element):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        arrival = arrival - np.log((state >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54) / weight
        early = arrival < first.reshape(-1, size).max(1)[owner]
        element, owner, weight, state, arrival = (x[early] for x in (element, owner, weight, state, arrival))
        position = owner * size + (mix(state ^ np.uint64(0xD6E8FEB86659FD93)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, position, arrival)
        won = first[position] == arrival
        winner[position[won]] = element[won]
    return winner.reshape(-1, size)


def band_keys(signature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text and band the band's hash and, in eight bytes, the positions after it."""
    keys, tails = [], []
    for band in range(BANDS):
        key = np.full(len(signature), band, np.uint64)
        for i in range(ROWS):
            key = mix(key + signature[:, band * ROWS + i])
        tail = np.zeros(len(signature), np.uint64)
        for i in range(TAIL):
            after = signature[:, (band * ROWS + ROWS + i) % signature.shape[1]]
            tail = tail << np.uint64(8) | mix(after) & np.uint64(255)
        keys.append(key.view(np.int64))
        tails.append(tail.view(np.int64))
    return np.stack(keys, 1), np.stack(tails, 1)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at, run in slices(batch["text"].tolist()):
            keys, tails = band_keys(signatures(run))
            own = batch.iloc[at : at + len(run)]
            yield pd.DataFrame({"id": own["id"].array, "copy": own["copy"].array, "keys": list(keys), "tails": list(tails)})


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of close rows with the same key whose tails mostly agree."""
    last = None
    for batch in batches:
        rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
        key, id_ = rows["key"].to_numpy(), rows["id"].to_numpy()
        tail = np.ascontiguousarray(rows["tail"].to_numpy()).view(np.uint8).reshape(-1, TAIL)
        for step in range(1, min(NEIGHBOURS, len(rows) - 1) + 1):
            close = (key[step:] == key[:-step]) & ((tail[step:] == tail[:-step]).sum(1) >= TAIL_AGREES)
            a, b = id_[:-step][close], id_[step:][close]
            yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})
        last = rows.iloc[-NEIGHBOURS:]


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at, run in slices(batch["text"].tolist()):
            element, owner, _ = weighted_shingles(run)
            own = np.split(element.astype("<u4"), np.searchsorted(owner, np.arange(1, len(run))))
            yield pd.DataFrame({"id": batch["id"].iloc[at : at + len(run)].array, "shingles": [np.sort(x).tobytes() for x in own]})


def _jaccard(left: Column, right: Column) -> Column:
    """The Jaccard similarity of two sorted sets of 32-bit shingle hashes."""

    @F.pandas_udf("double")
    def jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
        shares = []
        for a, b in zip(left, right, strict=True):
            both = np.sort(np.frombuffer(a + b, "<u4"), kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            shares.append(common / max(1, len(both) - common))
        return pd.Series(shares, dtype=float)

    return jaccard(left, right)


def _links_between(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links that join the classes of two blocks' texts, or of one block's, wherever two texts are similar enough.

    Texts of one class are not compared, also if a link found here has just joined them.
    """
    found: list[tuple[int, int]] = []
    id_, block, label = (rows[name].to_numpy() for name in ("id", "block", "class_id"))
    if len(np.unique(label)) > 1:
        within, label = rows["low"].iloc[0] == rows["high"].iloc[0], np.unique(label, return_inverse=True)[1]
        size = rows["shingles"].map(len).to_numpy() // 4
        first = np.cumsum(size) - size
        values, shingle = np.unique(np.frombuffer(b"".join(rows["shingles"]), "<u4"), return_inverse=True)
        # small classes first, since one of their texts meets a whole large class at once; then texts made of common shingles
        common = np.add.reduceat(np.bincount(shingle)[shingle], first) / size
        held, waiting = np.zeros(len(values), bool), np.ones(len(rows), bool)
        for i in np.lexsort((-common, np.bincount(label)[label])):
            waiting[i] = False
            other = waiting & (label != label[i]) & (np.minimum(size, size[i]) >= similarity * np.maximum(size, size[i]))
            if not within:
                other &= block != block[i]
            if not other.any():
                continue
            own = shingle[first[i] : first[i] + size[i]]
            held[own] = True
            both = np.add.reduceat(held[shingle], first, dtype=np.int64)
            held[own] = False
            near = np.flatnonzero(other & (both / (size + size[i] - both) >= similarity))
            joined, at = np.unique(label[near], return_index=True)
            found += [(id_[i], id_[j]) for j in near[at]]
            label[np.isin(label, joined)] = label[i]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": pairs.min(1), "b": pairs.max(1)})


def _remaining_links(members: DataFrame, classes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between texts that share a bucket (key, id) but no class yet."""
    own = members.select("key", "id").join(classes, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
    own = own.join(sets.select("id", F.expr("octet_length(shingles) / 4").alias("size")), "id")
    mixed = own.groupBy("key").agg(
        F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.min("class_id").alias("least"), F.max("class_id").alias("most")
    )
    rows = own.join(mixed.where("least < most").select("key", "blocks"), "key")
    rows = rows.withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    rows = rows.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    rows = rows.select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "class_id")
    compare = lambda rows: _links_between(rows, similarity)
    return rows.join(sets, "id").groupBy("key", "low", "high").applyInPandas(compare, "a long, b long")


def _may_hold(ids: DataFrame, column: Column) -> Column:
    """Whether ``column`` may be one of ``ids``: true for all of them and for few others, by a Bloom filter of fixed size."""
    slots = [F.pmod(F.xxhash64("id", F.lit(i)), F.lit(FILTER_BITS)) for i in range(2)]
    bits = ids.select(F.explode(F.array(*slots)).alias("slot")).groupBy(F.shiftright("slot", 3).cast("int").alias("byte")).agg(
        F.expr("bit_or(shiftleft(1, cast(slot % 8 as int)))").alias("bits")
    )
    held = np.zeros(FILTER_BITS // 8, np.uint8)
    found = bits.toPandas()  # a row per byte of the filter at most
    held[found["byte"]] = found["bits"]
    held = ids.sparkSession.sparkContext.broadcast(held)

    @F.pandas_udf("boolean")
    def may_hold(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(np.logical_and(*(held.value[s >> 3] >> (s & 7) & 1 == 1 for s in (first.to_numpy(), second.to_numpy()))))

    return may_hold(*(F.pmod(F.xxhash64(column, F.lit(i)), F.lit(FILTER_BITS)) for i in range(2)))


def near_duplicate_links(texts: DataFrame, sketches: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Pairs (a, b) that connect all texts (id, text) which similar candidates connect.

    Candidates share a band; they are similar if their distinct shingles have a Jaccard similarity of at least
    ``similarity``.
    """
    rows = sketches.select("id", F.explode(F.arrays_zip("keys", "tails")).alias("band"))
    rows = rows.select("id", F.col("band.keys").alias("key"), F.col("band.tails").alias("tail"))
    dealt = rows.repartitionByRange("key", "tail", "id").sortWithinPartitions("key", "tail", "id")
    # in smaller buckets all texts are neighbours
    large = rows.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > NEIGHBOURS + 1)
    members = cut_lineage(rows.select("id", "key").join(large, "key"), "buckets")
    shared = members.groupBy("id").agg(F.sum("n").alias("shared"))
    centre = members.join(shared, "id").groupBy("key").agg(F.max(F.struct("shared", "id"))["id"].alias("centre"))
    to_centre = members.join(centre, "key").where("id <> centre").select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))
    pairs = cut_lineage(dealt.mapInPandas(_neighbours, "a long, b long").union(to_centre).distinct(), "pairs")

    ids = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidates")
    # filtered first, so that the join doesn't move all texts, and saved, so that no task needs two Python workers at once
    candidates = cut_lineage(texts.where(_may_hold(ids, F.col("id"))), "candidate-texts")
    sets = cut_lineage(candidates.join(ids, "id", "left_semi").mapInPandas(_shingle_sets, "id long, shingles binary"), "shingles")
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    classes = cut_lineage(components(both.where(_jaccard("left", "right") >= similarity)), "classes")
    return classes.select(F.col("class_id").alias("a"), F.col("id").alias("b")).union(_remaining_links(members, classes, sets, similarity))


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: id, class_id.

    In turns every id hands its smallest neighbour to its larger and then to its smaller neighbours, until
    all links point at the smallest id of their component.
    """
    links = cut_lineage(links.select("a", "b"), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        far = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        far = cut_lineage(far.where("a <> b").distinct(), "links")  # each a is now linked to smaller ids only
        least = far.groupBy("a").agg(F.min("b").alias("least"))
        near = far.join(least, "a")
        near = near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
        links = cut_lineage(near.where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if now == before:
            return links.toDF("id", "class_id")
        before = now


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """The class of every document: id_col, class_id (the class's smallest id) and copy_of (smallest id with the same text).

    Documents are in one class if links between near-duplicate texts connect them.  Ids are longs.  A null
    text, or one without a word, is in a class of its own.  A repeated id appears once for each row;
    its texts are compared as if they were one document's.  Other columns are not read.
    """
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    wordy = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    hashed = texts.where(wordy).withColumn("copy", F.md5("text"))
    sketches = cut_lineage(hashed.mapInPandas(_sketch, "id long, copy string, keys array<long>, tails array<long>"), "sketches")

    # equal texts are one text from here on
    first = sketches.groupBy("copy").agg(F.min("id").alias("copy_of"))
    copies = cut_lineage(sketches.select("id", "copy").join(first, "copy").select("id", "copy_of"), "copies")
    kept = copies.where("id = copy_of").select("id").distinct()
    links = near_duplicate_links(texts.where(wordy), sketches.join(kept, "id", "left_semi"), similarity)
    classes = components(links).toDF("copy_of", "class_id")
    own = copies.join(classes, "copy_of", "left").select("id", "copy_of", F.coalesce("class_id", "copy_of").alias("class_id"))
    rest = texts.where(~wordy).select("id", F.col("id").alias("copy_of"), F.col("id").alias("class_id"))
    return own.union(rest).select(F.col("id").alias(id_col), "class_id", "copy_of")
