"""Language-model scoring with a probabilistic suffix tree over the bytes of words, and whole words.

A state of the tree is a run of up to ``DEPTH`` bytes with the distribution of the byte after
it.  A longer run becomes a state only if it is frequent enough and its distribution diverges
from that of its suffix.  Every distribution is smoothed with the one of the next shorter state,
and each byte of a text is scored in the longest state that ends right before it.

Words are runs of bytes between ASCII white space, with A-Z as a-z.  The tree reads a text as its
words, a space after each, and one end mark, so the bytes of a word or end have one probability.

A text's next word is either taken whole from the training texts' vocabulary, by its smoothed frequency,
or spelled by the tree; ``SPELLED`` weighs the two.  The vocabulary grows with the corpus and stays a
table; the tree is small enough for every task and knows what follows what.  New words are one entry
of the vocabulary, so scores compare with those of word frequencies alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfit.llm.text import slices, word_hashes
from logfit.session import cut_lineage

DEPTH = 5
#: The smallest share of all training bytes that a state's transition must have.  It bounds the tree
#: to (DEPTH + 1) / SHARE transitions.
SHARE = 1e-6
#: Least divergence of a state from its suffix, in nats for each visit.
DIVERGENCE = 0.002
#: Weight of the shorter state's distribution, in observations.
SMOOTHING = 4.0
#: How likely the next word is spelled by the tree and not taken from the vocabulary.
SPELLED = 0.5

BLOCK_BYTES = 16 << 20
END_WORD = np.uint64(0x5DEECE66D)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def transitions(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts the bytes up to it, packed with the byte itself lowest; its text."""
    texts = [b" ".join([*data.translate(_LOWER).split(), b"\n"]) for data in run]
    data = b"".join(texts)
    length = np.array([len(x) for x in texts])
    # every byte with the seven before it as one number, of which DEPTH + 1 bytes are kept, and fewer where a text begins
    packed = np.ndarray(len(data), ">u8", bytes(7) + data, strides=(1,)).astype(np.int64) & (1 << 8 * DEPTH + 8) - 1
    for place in range(DEPTH):
        packed[(np.cumsum(length) - length + place)[length > place]] &= (1 << 8 * place + 8) - 1
    return packed, np.repeat(np.arange(len(run)), length)


class SuffixTree:
    """States by their length: packed transitions with their probabilities, and what their state leaves to unseen bytes."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], total: int = 0):
        """``levels``: for each length the sorted frequent transitions and their counts; ``total``: all bytes."""
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        visited = np.zeros(1, np.int64), np.array([float(total)])
        for moves, counts in levels:
            if len(moves):
                self._grow(moves, counts.astype(float), *visited)
            visited = moves, counts.astype(float)

    def _grow(self, moves: np.ndarray, counts: np.ndarray, visited: np.ndarray, visits: np.ndarray) -> None:
        """Add states of one length.  How often a state was visited is the count of its own bytes, one length shorter."""
        shorter = self.probability(moves)
        states, first = np.unique(moves >> 8, return_index=True)
        own = np.repeat(np.arange(len(states)), np.diff(np.append(first, len(moves))))
        kept = np.add.reduceat(counts, first)
        at = np.minimum(np.searchsorted(visited, states), len(visited) - 1)
        total = np.where(visited[at] == states, np.maximum(visits[at], kept), kept) + SMOOTHING
        # rare transitions are not in the tree; the shorter state shares out their part
        unseen = 1 - kept / total
        smooth = counts / total[own] + unseen[own] * shorter
        rest = np.clip(1 - np.add.reduceat(smooth, first), 1e-9, 1)
        rest_shorter = np.clip(1 - np.add.reduceat(shorter, first), 1e-9, 1)
        divergence = np.add.reduceat(smooth * np.log(smooth / shorter), first) + rest * np.log(rest / rest_shorter)
        state = (divergence >= DIVERGENCE) | (not self.levels)
        stays = state[own]
        self.levels.append((moves[stays], smooth[stays], unseen[own][stays]))

    def probability(self, packed: np.ndarray) -> np.ndarray:
        """The probability of each transition in its longest state; the shortest state stands on even odds."""
        found = np.full(len(packed), 1 / 256)
        for level, (moves, smooth, unseen) in enumerate(self.levels):
            if len(moves):
                move = packed & (1 << 8 * level + 8) - 1
                at = np.minimum(np.searchsorted(moves, move), len(moves) - 1)
                # a state's transitions stand side by side, so the place of an unseen one is right before or after some of them
                near = np.where(moves[at] >> 8 == move >> 8, at, np.maximum(at - 1, 0))
                found = np.where(moves[near] >> 8 == move >> 8, found * unseen[near], found)
                found = np.where(moves[at] == move, smooth[at], found)
        return found

    def scores(self, run: list[bytes], whole: np.ndarray) -> np.ndarray:
        """The log10 probability of each text; ``whole``: that of each word and end in turn by the vocabulary."""
        packed, owner = transitions(run)
        back, unique = pd.factorize(packed)
        order = np.argsort(unique)  # neighbours are looked up in the same places, which is several times as fast
        probability = np.empty(len(unique))
        probability[order] = self.probability(unique[order])
        byte = packed & 255
        last = np.flatnonzero((byte == 10) | (byte == 32))  # of each word or end
        spelled = np.add.reduceat(np.log(probability)[back], np.append(0, last[:-1] + 1))
        token = np.logaddexp(np.log(SPELLED) + spelled, np.log(1 - SPELLED) + whole * np.log(10))
        return np.bincount(owner[last], token / np.log(10), len(run))


class Tally:
    """Counts of keys that come in portions.

    Portions are merged as soon as they reach similar sizes, so memory follows the number of distinct keys.
    """

    def __init__(self):
        self.portions = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add sorted distinct keys with their counts."""
        self.portions.append((keys, counts))
        while len(self.portions) > 1 and len(self.portions[-2][0]) < 2 * len(self.portions[-1][0]):
            self.portions[-2:] = [self._merged(self.portions[-2:])]

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        """All distinct keys, sorted, and their counts."""
        self.portions = [self._merged(self.portions)]
        return self.portions[0]

    @staticmethod
    def _merged(portions: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(x) for x in zip(*portions, strict=True))
        order = np.argsort(keys, kind="stable")  # merges sorted runs in linear time
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        return keys[first], np.add.reduceat(counts[order], first)


def _count_block(texts: pd.DataFrame) -> pd.DataFrame:
    """Transitions of a block's training texts, and its words with their number in those texts."""
    moves, words = Tally(), Tally()
    learn = ~texts["held_out"].to_numpy()
    for at, run in slices(texts["text"].tolist()):
        trained = learn[at : at + len(run)]
        hashes, first = word_hashes(run)
        distinct, own = np.unique(hashes.view(np.int64), return_inverse=True)
        words.add(distinct, np.bincount(own, np.repeat(trained, np.diff(first)), len(distinct)).astype(np.int64))
        if trained.any():
            moves.add(*np.unique(transitions([x for x, use in zip(run, trained, strict=True) if use])[0], return_counts=True))
    words.add(np.full(1, END_WORD).view(np.int64), np.full(1, learn.sum()))
    block = texts["block"].iloc[0]
    return pd.concat([
        pd.DataFrame({"block": block, "is_word": is_word, "key": keys, "n": n})
        for is_word, (keys, n) in ((True, words.total()), (False, moves.total()))
    ])


def learn_tree(moves: DataFrame) -> SuffixTree:
    """Build the tree from transitions (key, n) of full depth; shorter ones are their sums."""
    level = F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("level")
    by_level = moves.groupBy("key").agg(F.sum("n").alias("n")).select("key", "n", level).groupBy(
        "level", F.expr("key & (shiftleft(1L, 8 * level + 8) - 1)").alias("key")
    ).agg(F.sum("n").alias("n"))
    total = moves.agg(F.sum("n")).first()[0] or 0
    kept = by_level.where(F.col("n") >= SHARE * total).toPandas().sort_values(["level", "key"])
    own = [kept[kept["level"] == i] for i in range(DEPTH + 1)]
    return SuffixTree([(x["key"].to_numpy(np.int64), x["n"].to_numpy()) for x in own], total)


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a tree learned from the rows where ``held_out`` is not true.

    Returns for each row: id_col, held_out, n_tokens (words and one end), n_known (tokens that occur in
    training), train_tokens, base_score (log10 under smoothed word frequencies) and score (log10
    under the model of tree and vocabulary).  A null text counts as empty: one end token.  Repeated rows each count and get a
    row.  Other columns are not read.

    Texts are dealt into blocks of about ``BLOCK_BYTES``.  Word counts travel as one row for each word and
    block, both ways, so neither the vocabulary nor a frequent word ever stands in one task.
    """
    size = docs.agg(F.sum(F.octet_length(docs[text_col]))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(
        docs[id_col].alias("id"), docs[text_col].alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64(docs[id_col], docs[text_col]), F.lit(blocks)).cast("int").alias("block"),
    )
    schema = "block int, is_word boolean, key long, n long"
    counted = cut_lineage(texts.groupBy("block").applyInPandas(_count_block, schema), "suffix-tree")
    tree = learn_tree(counted.where("not is_word"))

    words = counted.where("is_word")
    known = cut_lineage(words.groupBy("key").agg(F.sum("n").alias("count")), "vocabulary")
    n, v = known.where("count > 0").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    shared = docs.sparkSession.sparkContext.broadcast(tree)

    def score(texts: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        if texts.empty:
            return pd.DataFrame(columns=["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
        counts = counts.sort_values("key")
        keys, count = counts["key"].to_numpy(), counts["count"].to_numpy()
        log = np.log10((count + 0.1) / (n + 0.1 * (v + 1)))
        end = np.searchsorted(keys, np.full(1, END_WORD).view(np.int64))[0]
        parts = []
        for at, run in slices(texts["text"].tolist()):
            hashes, first = word_hashes(run)
            owner, word = np.repeat(np.arange(len(run)), np.diff(first)), np.searchsorted(keys, hashes.view(np.int64))
            parts.append(pd.DataFrame({
                "id": texts["id"].iloc[at : at + len(run)].array, "held_out": texts["held_out"].iloc[at : at + len(run)].array,
                "n_tokens": np.diff(first) + 1,
                "n_known": np.bincount(owner, count[word] > 0, len(run)).astype(np.int64) + int(count[end] > 0),
                "train_tokens": n, "base_score": np.bincount(owner, log[word], len(run)) + log[end],
                "score": shared.value.scores(run, np.insert(log[word], first[1:], log[end])),
            }))
        return pd.concat(parts)

    answers = words.join(known, "key").select("block", "key", "count")
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score,
        f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
    return scored.withColumnRenamed("id", id_col)
