"""Fits with shortened steps end where the objective has no slope, also where plain reweighting leaves the valid means."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from logfit.operators.glm import fit_damped

LOSS = {
    "gaussian": lambda y, m: (y - m) ** 2 / 2,
    "poisson": lambda y, m: m - y * np.log(m),
    "gamma": lambda y, m: y / m + np.log(m),
}


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up counts that fall to almost nothing at one end, so that many steps overshoot; one feature never changes."""
    r = np.random.default_rng(1)
    x = np.column_stack([r.uniform(0, 10, 3_000), r.normal(size=3_000), np.full(3_000, 7.0)])
    y = r.poisson(0.2 + 3 * x[:, 0]).astype(float)
    df = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y, strict=True)], "x array<double>, label double")
    return x, y, df.select(array_to_vector("x").alias("features"), "label").repartition(5).cache()


@pytest.mark.parametrize(("family", "link"), [("gaussian", "inverse"), ("poisson", "identity"), ("gamma", "inverse"), ("gamma", "identity")])
def test_no_slope_is_left(rows, family, link):
    lam = 0.01
    x, y, df = rows
    if family == "gamma":
        x, y, df = x[y > 0], y[y > 0], df.where("label > 0")
    fit = fit_damped(df, family, link, lam)
    beta = np.array([fit.intercept, *fit.weights])

    def objective(b):
        linear = b[0] + x @ b[1:]
        return LOSS[family](y, 1 / linear if link == "inverse" else linear).mean() + lam / 2 * (b[1:] ** 2).sum()

    best = objective(beta)
    for i in range(3):  # the constant feature shares its effect with the intercept
        for change in (1e-3, -1e-3):
            other = beta.copy()
            other[i] *= 1 + change
            assert objective(other) >= best - 1e-12 * abs(best)
    predicted = fit.transform(df).toPandas()
    assert (predicted["prediction"] > 0).all()
    assert fit.gain < 1e-8 * max(1, abs(best))


def test_rows_beyond_training_keep_a_positive_mean(spark, rows):
    fit = fit_damped(rows[2], "poisson", "identity")
    far = spark.createDataFrame([([-1e6, 0.0, 7.0],)], "x array<double>").select(array_to_vector("x").alias("features"))
    assert fit.transform(far).first()["prediction"] == pytest.approx(fit.lowest)


def test_nothing_to_learn(rows):
    with pytest.raises(ValueError):
        fit_damped(rows[2].limit(0), "poisson", "identity")
    with pytest.raises(ValueError):
        fit_damped(rows[2].where("label = 0"), "poisson", "identity")
