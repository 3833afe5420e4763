"""Toxicity scores from a weighted grammar of clauses.

Small transducers read a clause's words in step: one follows whom it addresses, one whether it is
negated, one whether it reports what somebody said.  Composed, they weigh each insult or threat by its
surroundings, so "you are an idiot" counts more than "he never called her an idiot".  Which
word stems insult, and how a weight turns into a probability, is learned from labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfit.session import cut_lineage

#: Labelled texts from which a model is learned at most.
SAMPLE = 20_000
#: Stems that a model holds at most.
STEMS = 5_000
#: Letters of the shortest and of the longest stem.  Words that agree in the latter count as the same, however they go on.
STEM_LETTERS, LONGEST_STEM = 4, 40
#: How often a text has to use a stem: some words only insult where they are repeated.
USES = (1, 2, 3)
LEAST_TEXTS = 3
PURITY = 0.9

#: English, German, French and Spanish words that steer the grammar.
TARGET = "you your u he she they him her them du dich dir ihr euch er sie tu toi te vous il elle ils tú usted él ella ellos"
NEGATION = "not no never isn't aren't don't nicht kein keine nie pas jamais aucun nunca jamás ningún"
REPORT = "said says called wrote quoted allegedly sagte nannte schrieb angeblich dit appelé écrit dijo llamó escribió"
THREAT = "kill hurt beat destroy shoot töten umbringen schlagen tuer frapper détruire matar golpear destruir"
KINDS = {word: kind for kind, words in dict(target=TARGET, negation=NEGATION, report=REPORT, threat=THREAT).items() for word in words.split()}

#: A transducer: the word kind that switches it on, and the factor on insults and threats from then on.
TRANSDUCERS = (("target", 1.25), ("negation", 0.6), ("report", 0.7))
THREAT_WEIGHT = 2.0

_CLAUSE = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


def compose(transducers=TRANSDUCERS) -> dict[tuple[bool, ...], tuple[dict[str, tuple[bool, ...]], float]]:
    """The joint transducer: for each state where every word kind leads, and its factor."""
    table = {}
    for state in product((False, True), repeat=len(transducers)):
        moves = {kind: (*state[:i], True, *state[i + 1 :]) for i, (kind, _) in enumerate(transducers)}
        table[state] = moves, float(np.prod([factor for on, (_, factor) in zip(state, transducers, strict=True) if on]))
    return table


_GRAMMAR = compose()
_START = (False,) * len(TRANSDUCERS)


def clause_weight(words: list[str], stems: dict[str, float]) -> float:
    """The weight of all insults and threats in a clause; a threat needs a target before or after it."""
    state, total, threats = _START, 0.0, 0.0
    for word in words:
        kind = KINDS.get(word)
        moves, factor = _GRAMMAR[state]
        weight = max((stems.get(stem, 0.0) for stem in stems_of(word)), default=0.0)
        total += weight * factor
        threats += THREAT_WEIGHT * factor * (kind == "threat")
        state = moves.get(kind, state)
    return total + threats * state[0]


def stems_of(word: str) -> list[str]:
    """A word's beginnings of ``STEM_LETTERS`` to ``LONGEST_STEM`` letters; a short word is its own stem."""
    return [word[:n] for n in range(STEM_LETTERS, min(len(word), LONGEST_STEM) + 1)] or [word]


def used_stems(words: list[str]) -> dict[str, list[str]]:
    """The stems of a text's words, each with its marks: a plus for every further use that counts."""
    count = Counter(stem for word in words for stem in stems_of(word))
    return {stem: [stem + "+" * (uses - 1) for uses in USES if uses <= n] for stem, n in count.items()}


class ToxicityModel:
    """Weights of insulting stems (marked as in ``used_stems``), and the line from a text's weight to the log-odds of its being toxic."""

    def __init__(self, stems: dict[str, float], slope: float = 1.0, offset: float = -3.0):
        self.stems, self.slope, self.offset = stems, slope, offset

    def weight(self, text: str | None) -> float:
        """The weight of a text's heaviest clause."""
        text = (text or "").lower()
        if not any(True for _ in _finder(tuple(self.stems)).iter(text)):
            return 0.0
        clauses = [_WORD.findall(clause) for clause in _CLAUSE.split(text)]
        used = used_stems([word for clause in clauses for word in clause])
        stems = {stem: max(self.stems.get(mark, 0.0) for mark in marks) for stem, marks in used.items()}
        return max(clause_weight(clause, stems) for clause in clauses)


@lru_cache(maxsize=2)
def _finder(stems: tuple[str, ...]) -> ahocorasick.Automaton:
    """Finds whether a text holds any stem or threat at all, which most texts do not."""
    finder = ahocorasick.Automaton()
    for word in (*stems, *THREAT.split()):
        finder.add_word(word.rstrip("+"), True)
    finder.make_automaton()
    return finder


def _fit_line(weight: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression with a small ridge penalty, by Newton's method."""
    x, line = np.stack([weight, np.ones(len(weight))], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        ridge = np.array([0.1, 0.01])
        line -= np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(ridge), x.T @ (p - toxic) + ridge * line)
    return max(0.0, float(line[0])), float(line[1])


def _choose_stems(candidates: dict[str, float], texts: list[list[str]]) -> dict[str, float]:
    """The stems that explain the toxic texts: each in turn the one found in most texts not yet explained.

    Words that merely stand beside an insult in a few texts explain nothing new and are left out.
    """
    chosen, open_ = {}, [set(stems) for stems in texts]
    while count := Counter(stem for stems in open_ for stem in stems):
        stem = max(count, key=lambda s: (count[s], -s.count("+"), len(s), s))
        if count[stem] < LEAST_TEXTS:
            break
        chosen[stem] = candidates[stem]
        open_ = [stems for stems in open_ if stem not in stems]
    return chosen


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from labelled texts: ``labels`` holds ``id_col`` and toxic (0 or 1).

    At most ``SAMPLE`` labels are used, chosen by a hash of their ids.  Equal texts count once; null texts and
    labels are left out.  Without toxic examples the model gives every text the same low score.
    """
    known = labels.select(labels[id_col].alias("id"), labels["toxic"].cast("double").alias("toxic")).dropna()
    sample = known.orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).dropna()
    texts = cut_lineage(texts.join(F.broadcast(sample), "id").dropDuplicates(["text"]), "toxicity-sample")

    def stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [[m for marks in used_stems(_WORD.findall(text.lower())).values() for m in marks] for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "toxic": batch["toxic"], "stems": own})

    kind = texts.schema["id"].dataType.simpleString()
    found = cut_lineage(texts.mapInPandas(stems, f"id {kind}, toxic double, stems array<string>"), "toxicity-stems")
    counts = found.select("toxic", F.explode("stems").alias("stem")).groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")
    )
    pure = counts.where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") >= PURITY * F.col("n")))
    rows = pure.orderBy(F.desc("toxic"), "stem").limit(STEMS).collect()
    candidates = {r["stem"]: float(np.log((r["toxic"] + 0.5) / (r["n"] - r["toxic"] + 0.5))) for r in rows}
    toxic = found.where("toxic = 1").select(
        F.array_intersect("stems", F.lit(list(candidates)) if candidates else F.array().cast("array<string>")).alias("stems")
    )
    model = ToxicityModel(_choose_stems(candidates, [r["stems"] for r in toxic.collect()]))

    weights = texts.select("toxic", _weights(model)("text").alias("weight")).toPandas()
    if len(weights):
        model.slope, model.offset = _fit_line(weights["weight"].to_numpy(), weights["toxic"].to_numpy())
    return model


def _weights(model: ToxicityModel):
    @F.pandas_udf("double")
    def weights(texts: pd.Series) -> pd.Series:
        return pd.Series([model.weight(text) for text in texts], dtype=float)

    return weights


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to every row, from its whole text; a column of this name is replaced.

    A null or empty text scores as one without insults.
    """
    weight = _weights(model)(docs[text_col])
    odds = F.lit(model.slope) * weight + F.lit(model.offset)
    return docs.withColumn("score", 1 / (1 + F.exp(-odds)))
