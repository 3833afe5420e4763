"""Language identification with bit-sliced Bloom filters over character n-grams.

Each slot of the filter is a row of bits, a bit per language.  A language sets its bit in
all slots of the n-grams that its texts are made of, so the AND of an n-gram's slots names
every language that contains it, in a single lookup.  A text's n-grams are counted per
language, the counts are corrected for the filter's false positives, and the highest decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logfit.llm.text import mix, slices

GRAM = 5
SLOT_BITS = 20
PROBES = 2
#: N-grams of a language that together make up this share of its texts; rarer ones are left out,
#: so that foreign words and names in a language's texts don't count as its own.
KEPT_SHARE = 0.9
UNDECIDED = "und"

#: A letter becomes its lower-case form, any other character a blank.
_LETTERS = np.zeros(0x110000, np.uint32)


def _letters() -> np.ndarray:
    if not _LETTERS[97]:
        _LETTERS[:] = [ord(x.lower()[0]) if (x := chr(c)).isalpha() else 32 for c in range(len(_LETTERS))]
    return _LETTERS


def gram_hashes(run: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the n-grams of letters and single blanks, the text of each, and letters per text.

    Blanks around each text keep n-grams from crossing into the next one and give even a single
    letter an n-gram.
    """
    pad = "\0" * GRAM
    texts = [data.decode("utf-8", "replace") for data in run]
    points = np.frombuffer("".join([pad + x + pad for x in texts]).encode("utf-32-le", "replace"), "<u4")
    owner = np.repeat(np.arange(len(run)), [len(x) + 2 * GRAM for x in texts])
    letters = _letters()[points]
    is_letter = letters != 32
    count = np.bincount(owner[is_letter], minlength=len(run))
    keep = is_letter | (points == 0) | np.append(True, is_letter[:-1])  # of a run of blanks the first
    letters, owner = letters[keep].astype(np.uint64), owner[keep]
    gram = np.zeros(len(letters) - GRAM + 1, np.uint64)
    for i in range(GRAM):
        gram = gram * np.uint64(0x9E3779B97F4A7C15) + letters[i : i + len(gram)]
    return mix(gram), owner[GRAM // 2 : GRAM // 2 + len(gram)], count


def gram_counts(docs: DataFrame, text: Column, lang: Column) -> DataFrame:
    """How often each language's texts hold each n-gram: lang, gram (hashed to ``SLOT_BITS`` bits), n."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                total = found.setdefault(lang, np.zeros(1 << SLOT_BITS, np.int64))
                for _, run in slices(own["text"].tolist()):
                    total += np.bincount((gram_hashes(run)[0] >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=len(total))
        for lang, total in found.items():
            gram = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "gram": gram, "n": total[gram]})

    rows = docs.select(lang.alias("lang"), text.alias("text")).where("lang is not null and text is not null")
    return rows.mapInPandas(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class LanguageFilter:
    """Slots of language bits, 64 languages to a layer, and how often each language answers for a foreign n-gram."""

    def __init__(self, langs: list[str], grams: list[np.ndarray]):
        self.langs, self.layers = langs, [np.zeros(1 << SLOT_BITS + 2, np.uint64) for _ in range(0, len(langs), 64)]
        for lang, own in enumerate(grams):
            for slot in self._probes(own.astype(np.uint64)):
                self.layers[lang // 64][slot] |= np.uint64(1 << lang % 64)
        # a foreign n-gram may have any hash, so the share of all hashes that a language claims is its rate of
        # false positives, equal hashes of different n-grams included
        every = np.arange(1 << SLOT_BITS, dtype=np.uint64)
        self.false_rate = np.array([np.count_nonzero(held) / len(every) for held in self._held(every)])

    def _probes(self, gram: np.ndarray) -> Iterator[np.ndarray]:
        spread = mix(gram + np.uint64(1))
        for i in range(PROBES):
            yield (spread >> np.uint64(i * 32) & np.uint64((1 << SLOT_BITS + 2) - 1)).astype(np.int64)

    def _held(self, gram: np.ndarray) -> Iterator[np.ndarray]:
        """For each language in turn 1 where it contains the n-gram."""
        probes = list(self._probes(gram))
        for layer, slots in enumerate(self.layers):
            held = np.bitwise_and.reduce([slots[slot] for slot in probes])
            for bit in range(min(64, len(self.langs) - 64 * layer)):
                yield held >> np.uint64(bit) & np.uint64(1)

    def shares(self, run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each text and language the share of n-grams that the language contains; letters per text."""
        gram, owner, letters = gram_hashes(run)
        size = np.bincount(owner, minlength=len(run))
        hits = [np.bincount(owner, held, len(run)) for held in self._held(gram >> np.uint64(64 - SLOT_BITS))]
        share = np.stack(hits, 1) / np.maximum(size, 1)[:, None]
        return np.clip((share - self.false_rate) / (1 - self.false_rate), 0, 1), letters


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilter:
    """Build the filter from all texts with a language.  Null texts and languages are left out.

    Only the model reaches the driver: at most ``2 ** SLOT_BITS`` n-grams for each language.
    """
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"))
    counts = gram_counts(docs, docs[text_col], docs[lang_col])
    # the counts of equal height stand together, so the window sees one row per height, not per n-gram
    heights = counts.groupBy("lang", "n").agg((F.count("*") * F.col("n")).alias("mass"))
    total = F.sum("mass").over(Window.partitionBy("lang"))
    above = F.sum("mass").over(by_count) - F.col("mass")
    kept = heights.where("n > 0").select("lang", "n", (above < KEPT_SHARE * total).alias("kept")).where("kept")
    least = kept.groupBy("lang").agg(F.min("n").alias("least"))
    rows = counts.join(F.broadcast(least), "lang").where("n >= least").select("lang", "gram").toPandas()
    own = {lang: part["gram"].to_numpy() for lang, part in rows.groupby("lang")}
    return LanguageFilter(sorted(own), [own[lang] for lang in sorted(own)])


def identify_languages(docs: DataFrame, model: LanguageFilter, text_col: str = "text", least_share: float = 0.0) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row; columns of these names are replaced.

    The score is the best language's part of all languages' corrected shares.  A null text, one
    without a letter and any text under an empty model is ``und`` with score 0, and so is a text of whose
    n-grams every language holds less than ``least_share``.  Ties go to the language that comes first in
    the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            lang, score = np.full(len(texts), UNDECIDED, object), np.zeros(len(texts))
            for at, run in slices(texts.tolist()) if model.langs else ():
                shares, letters = model.shares(run)
                best, own = shares.argmax(1), shares.max(1)
                there = np.flatnonzero((letters > 0) & (own >= least_share))
                lang[at + there] = np.array(model.langs, object)[best[there]]
                score[at + there] = (own / np.maximum(shares.sum(1), 1e-9))[there]
            yield pd.DataFrame({"lang": lang, "score": score})

    found = "_" * max(map(len, docs.columns)) + "language"  # longer than any other name, so it clashes with none
    held = docs.drop("lang_pred", "score").withColumn(found, predict(docs[text_col]))
    return held.select("*", F.col(found)["lang"].alias("lang_pred"), F.col(found)["score"].alias("score")).drop(found)

