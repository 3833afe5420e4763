"""Generalized linear models whose link does not keep the means valid by itself.

With an identity or inverse link a step of reweighted least squares can give some row a mean of zero or less, where
the likelihood is not defined; MLlib then ends far from the optimum.  Here only that share of a Newton step is taken
that keeps all training means positive and lowers the objective most.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfit.operators.vectors import to_array

#: For a label y and a mean m: the loss (the part of the negative log-likelihood that depends on m), its first and
#: second derivative by m, and the variance.
FAMILIES = {
    "gaussian": (lambda y, m: (y - m) ** 2 / 2, lambda y, m: m - y, lambda y, m: np.ones_like(m), np.ones_like),
    "poisson": (lambda y, m: m - y * np.log(m), lambda y, m: 1 - y / m, lambda y, m: y / m**2, lambda m: m),
    "gamma": (lambda y, m: y / m + np.log(m), lambda y, m: (m - y) / m**2, lambda y, m: (2 * y - m) / m**3, lambda m: m**2),
}
#: For a linear predictor e: the mean with its first and second derivative.
LINKS = {
    "identity": (lambda e: e, np.ones_like, np.zeros_like),
    "inverse": (lambda e: 1 / e, lambda e: -1 / e**2, lambda e: 2 / e**3),
}
#: Shares of a step that are tried in one pass.
SHARES = 0.5 ** np.arange(30)


def linear_predictor(features: Column, weights: Sequence[float], intercept: float) -> Column:
    terms = F.zip_with(features, F.array(*[F.lit(float(w)) for w in weights]), lambda x, w: x * w)
    return F.aggregate(terms, F.lit(intercept), lambda total, x: total + x)


@dataclass(frozen=True)
class DampedFit:
    """A fitted model; ``gain`` is by how much a further step would still lower the objective, about."""

    link: str
    intercept: float
    weights: tuple[float, ...]
    lowest: float
    gain: float
    steps: int

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        """Add ``prediction``.  A linear predictor below all those of training counts as the lowest of them."""
        linear = F.greatest(linear_predictor(to_array(features), self.weights, self.intercept), F.lit(self.lowest))
        return df.withColumn("prediction", 1 / linear if self.link == "inverse" else linear)


class _Rows:
    """Training rows with standardized features, and sums over them; each method is one pass."""

    def __init__(self, train: DataFrame, family: str, link: str):
        self.rows = train.select(to_array("features").alias("x"), F.col("label").cast("double"))
        self.loss, self.family, self.link = FAMILIES[family][0], FAMILIES[family][1:], LINKS[link]
        first = self.rows.first()
        if first is None:
            raise ValueError("no training rows")
        columns = [F.get("x", F.lit(i)) for i in range(len(first["x"]))]
        facts = self.rows.agg(F.count("*"), F.avg("label"), *map(F.avg, columns), *map(F.stddev_pop, columns)).first()
        self.count, self.label = facts[:2]
        self.mean, self.scale = np.array(facts[2:]).reshape(2, -1)
        self.scale[self.scale == 0] = 1.0

    def _averages(self, size: int, of_batch) -> np.ndarray:
        """The average of what ``of_batch(x, y)`` adds up; infinite where any batch gives infinity."""
        mean, scale = self.mean, self.scale

        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(size)
            for batch in batches:
                if len(batch):
                    x = (np.stack(batch["x"].to_numpy()) - mean) / scale
                    total += of_batch(np.column_stack([np.ones(len(x)), x]), batch["label"].to_numpy(float))
            yield pd.DataFrame({"place": range(size), "value": total})

        sums = self.rows.mapInPandas(add_up, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
        return sums.orderBy("place").toPandas()["value"].to_numpy() / self.count

    def losses(self, beta: np.ndarray, step: np.ndarray) -> np.ndarray:
        """The loss after each of ``SHARES`` of a step; infinite if it gives a row a mean of zero or less."""
        loss, mean_of = self.loss, self.link[0]

        def of_batch(x, y):
            linear = (x @ beta)[:, None] + np.outer(x @ step, SHARES)
            valid = (linear > 0).all(axis=0)
            return np.where(valid, loss(y[:, None], mean_of(np.where(valid, linear, 1.0))).sum(axis=0), np.inf)

        return self._averages(len(SHARES), of_batch)

    def shape(self, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The slope at ``beta``, the curvature there, and the curvature expected of such a model."""
        k, (first, second, variance), (mean_of, change, bend) = len(beta), self.family, self.link

        def of_batch(x, y):
            linear = x @ beta
            m, d = mean_of(linear), change(linear)
            curves = [d * d * second(y, m) + first(y, m) * bend(linear), d * d / variance(m)]
            return np.concatenate([x.T @ (first(y, m) * d), *(((x * c[:, None]).T @ x).ravel() for c in curves)])

        found = self._averages(k + 2 * k * k, of_batch)
        return found[:k], *found[k:].reshape(2, k, k)

    def lowest(self, weights: np.ndarray, intercept: float) -> float:
        """The smallest linear predictor, for weights of the features as they are."""
        return self.rows.agg(F.min(linear_predictor(F.col("x"), weights, intercept))).first()[0]


def fit_damped(train: DataFrame, family: str, link: str, lam: float = 0.0, max_steps: int = 100, tol: float = 1e-12) -> DampedFit:
    """Maximize mean log-likelihood - lam/2 * sum(w^2) over ``features`` and ``label``.

    Each step is two passes over the rows, which return matrices as wide as the features.
    Labels must not be negative, and for the gamma family not zero.
    """
    rows = _Rows(train, family, link)
    if not rows.label > 0:
        raise ValueError("the labels need a positive mean")
    penalty = np.concatenate([[0.0], lam / rows.scale**2])
    beta = np.zeros(len(penalty))
    beta[0] = rows.label if link == "identity" else 1 / rows.label
    steps, objective = 0, rows.losses(beta, 0 * beta)[0]
    while True:
        slope, curve, expected = rows.shape(beta)
        slope += penalty * beta
        curve = curve + np.diag(penalty)
        if np.linalg.eigvalsh(curve)[0] <= 0:  # not a valley here, so the expected curvature shows the way down
            curve = expected + np.diag(penalty)
        step = -np.linalg.lstsq(curve, slope, rcond=None)[0]
        gain = -slope @ step
        if steps == max_steps or gain <= tol * max(1.0, abs(objective)):
            break
        tried = beta + SHARES[:, None] * step
        found = rows.losses(beta, step) + (penalty * tried * tried).sum(axis=1) / 2
        lower = np.flatnonzero(found <= objective - 1e-4 * SHARES * gain)
        if not len(lower):
            break
        best = lower[found[lower].argmin()]
        beta, objective, steps = tried[best], found[best], steps + 1
    weights = beta[1:] / rows.scale
    intercept = float(beta[0] - weights @ rows.mean)
    return DampedFit(link, intercept, tuple(weights.tolist()), rows.lowest(weights, intercept), float(gain), steps)
