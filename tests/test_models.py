"""Model fits against closed forms and NumPy optimality conditions."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector

from logfit.operators import models


def _frame(spark, X, y):
    rows = [([float(v) for v in x], float(t)) for x, t in zip(X, y)]
    df = spark.createDataFrame(rows, "f array<double>, label double")
    return df.select(array_to_vector("f").alias("features"), "label")


def _data(seed=0, n=400):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 3)) * [1.0, 5.0, 0.2] + [0.0, 10.0, 1.0]
    return rng, X


def test_ols_and_ridge_closed_forms(spark):
    rng, X = _data()
    y = 3 + X @ [0.5, -0.2, 2.0] + rng.normal(scale=0.3, size=len(X))
    df = _frame(spark, X, y)
    n = len(y)
    Xc, yc = X - X.mean(0), y - y.mean()
    sd = X.std(0, ddof=1)
    for lam in (0.0, 0.1, 0.5):
        m = models.fit_linear(df, reg=lam, alpha=0.0, solver="normal")
        # (1/2n)|r|^2 + lam/2 sum (w_j sd_j)^2, after multiplying through by sd_y^2
        w = np.linalg.solve(Xc.T @ Xc / n + lam * np.diag(sd**2), Xc.T @ yc / n)
        assert np.allclose(m.coefficients.toArray(), w, atol=1e-6), lam


def test_lasso_kkt(spark):
    rng, X = _data(1)
    y = 1 + X @ [0.5, 0.0, 2.0] + rng.normal(scale=0.5, size=len(X))
    m = models.fit_linear(_frame(spark, X, y), reg=0.1, alpha=1.0, solver="l-bfgs")
    w, b = m.coefficients.toArray(), m.intercept
    n, sd, sy = len(y), X.std(0, ddof=1), y.std(ddof=1)
    r = y - b - X @ w
    grad = -(X.T @ r) / n / sy**2  # gradient of the standardized loss in raw coefficients
    for j in range(3):
        t = 0.1 * sd[j] / sy  # derivative of lam * |w_j sd_j / sd_y|
        if abs(w[j]) > 1e-8:
            assert abs(grad[j] + t * np.sign(w[j])) < 1e-4
        else:
            assert abs(grad[j]) <= t + 1e-4


def test_lasso_from_sums_of_few_rows(spark):
    rng, X = _data(3, 12)
    y = 1 + X @ [0.5, 0.0, 2.0] + rng.normal(scale=0.5, size=len(X))
    m = models.fit_linear(_frame(spark, X, y), reg=0.1, alpha=1.0, solver="normal")
    w, sd, sy = m.coefficients.toArray(), X.std(0, ddof=1), y.std(ddof=1)
    slope = -X.T @ (y - m.intercept - X @ w) / len(y) / sy / sd
    used = np.abs(w) > 1e-8
    assert used.any() and np.abs(slope + 0.1 * np.sign(w))[used].max() < 1e-5
    assert (np.abs(slope[~used]) <= 0.1 + 1e-5).all()


def test_poisson_penalty_matches_newton(spark):
    rng, X = _data(2, 600)
    X = X / [1.0, 5.0, 1.0]
    y = rng.poisson(np.exp(0.5 + X @ [0.3, 0.1, -0.2])).astype(float)
    lam = 0.05
    m = models.fit_glm(_frame(spark, X, y), "poisson", "log", lam=lam, max_iter=100)
    Xd = np.hstack([np.ones((len(y), 1)), X])
    P = np.eye(4) * lam
    P[0, 0] = 0
    beta = np.zeros(4)
    for _ in range(100):
        mu = np.exp(Xd @ beta)
        step = np.linalg.solve(Xd.T @ (Xd * mu[:, None]) / len(y) + P, Xd.T @ (y - mu) / len(y) - P @ beta)
        beta += step
    got = np.r_[m.intercept, m.coefficients.toArray()]
    assert np.allclose(got, beta, atol=1e-6)


def test_logistic_l2_stationary(spark):
    rng, X = _data(3)
    p = 1 / (1 + np.exp(-(0.2 + X @ [1.0, -0.1, 0.5] - (-1.0))))
    y = (rng.random(len(X)) < p).astype(float)
    lam = 0.05
    m = models.fit_logistic(_frame(spark, X, y), reg=lam, alpha=0.0, max_iter=500, tol=1e-10)
    w, b = m.coefficients.toArray(), m.intercept
    mu = 1 / (1 + np.exp(-(b + X @ w)))
    sd = X.std(0, ddof=1)
    grad = X.T @ (mu - y) / len(y) + lam * sd**2 * w
    assert np.abs(grad).max() < 1e-5
    assert abs(np.mean(mu - y)) < 1e-5


def test_ridge_by_irls_matches_ridge(spark):
    rng, X = _data(4)
    y = 2 + X @ [1.0, 0.3, -2.0] + rng.normal(size=len(X))
    df = _frame(spark, X, y)
    a = models.fit_linear(df, reg=0.2, alpha=0.0, solver="normal")
    b = models.fit_ridge_irls(df, 0.2)
    assert np.allclose(a.coefficients.toArray(), b.coefficients.toArray(), atol=1e-7)
    assert abs(a.intercept - b.intercept) < 1e-6


def test_bike_poisson_job_is_the_penalized_optimum(spark):
    import os

    from logfit.operators.vectors import to_array
    from logfit.plans import bike_models
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), "sf0.01")
    got = {r["term"]: r["value"] for r in bike_models.bike_poisson_job(spark, data_dir).collect()}
    train = bike_models.raw_design(spark, data_dir).where("split = 'train'")
    pdf = train.select(to_array("features").alias("f"), "label").toPandas()
    X, y = np.vstack(pdf.f.values), pdf.label.values
    Xd = np.hstack([np.ones((len(y), 1)), X])
    P = np.eye(Xd.shape[1]) * 0.01
    P[0, 0] = 0
    beta = np.zeros(Xd.shape[1])
    beta[0] = np.log(y.mean())
    for _ in range(100):
        mu = np.exp(Xd @ beta)
        beta += np.linalg.solve(Xd.T @ (Xd * mu[:, None]) / len(y) + P, Xd.T @ (y - mu) / len(y) - P @ beta)
    names = ["intercept"] + bike_models.FEATURES
    assert np.allclose([got[n] for n in names], beta, atol=1e-7)


def test_gaussian_identity_glm_penalty_on_raw_coefficients(spark):
    rng, X = _data(5)
    y = 1 + X @ [0.7, -0.3, 1.5] + rng.normal(size=len(X))
    lam = 0.3
    m = models.fit_glm(_frame(spark, X, y), "gaussian", "identity", lam=lam)
    n = len(y)
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc / n + lam * np.eye(3), Xc.T @ yc / n)
    assert np.allclose(m.coefficients.toArray(), w, atol=1e-6)


def test_log_least_squares_is_stationary_with_zero_labels(spark):
    rng, X = _data(6)
    X = X / [1.0, 5.0, 1.0]
    y = rng.poisson(np.exp(0.2 + X @ [0.4, 0.3, -0.2])).astype(float)
    assert (y == 0).any()
    lam = 0.05
    m = models.fit_log_least_squares(_frame(spark, X, y), lam)
    w = m.coefficients.toArray()
    mu = np.exp(m.intercept + X @ w)
    assert np.abs(X.T @ (mu * (mu - y)) / len(y) + lam * w).max() < 1e-3
    assert abs(np.mean(mu * (mu - y))) < 1e-3


def test_penalty_on_raw_weights(spark):
    rng, X = _data(7)
    y = (rng.random(len(X)) < 1 / (1 + np.exp(1 - X @ [1.0, 0.1, 2.0]))).astype(float)
    df, lam = _frame(spark, X, y), 0.05
    m = models.fit_logistic(df, lam, 0.0, max_iter=500, tol=1e-12, standardization=False)
    w, e = m.coefficients.toArray(), m.intercept + X @ m.coefficients.toArray()
    assert np.abs(X.T @ (1 / (1 + np.exp(-e)) - y) / len(y) + lam * w).max() < 1e-5
    loss = np.mean(np.log1p(np.exp(e)) - y * e)
    for alpha in (0.0, 0.5):
        want = loss + lam * (alpha * np.abs(w).sum() + (1 - alpha) / 2 * (w * w).sum())
        assert abs(models.logistic_objective(m, df, lam, alpha) - want) < 1e-9


def test_casual_share_reaches_the_least_deviance(spark, sf0001):
    from logfit.operators.vectors import to_array
    from logfit.plans import bike_models

    rows = bike_models.casual_shares(spark, sf0001).select(to_array("features").alias("f"), "label", "riders", "split").toPandas()
    X = np.hstack([np.ones((len(rows), 1)), np.vstack(rows["f"])])
    s, n, train = rows["label"].to_numpy(), rows["riders"].to_numpy(), (rows["split"] == "train").to_numpy()
    beta, A, weight = np.zeros(X.shape[1]), X[train], n[train]
    for _ in range(50):
        p = 1 / (1 + np.exp(-A @ beta))
        beta += np.linalg.pinv(A.T @ (A * (weight * p * (1 - p))[:, None])) @ (A.T @ (weight * (s[train] - p)))
    p = 1 / (1 + np.exp(-X @ beta))
    part = lambda a, b: np.where(a > 0, a * np.log(np.where(a > 0, a, 1) / b), 0)
    unit = 2 * n * (part(s, p) + part(1 - s, 1 - p))
    found = {r["link"]: r for r in bike_models.bike_casual_share(spark, sf0001).collect()}
    assert set(found) == {"logit", "probit", "cloglog"}
    assert abs(found["logit"]["train_deviance"] - unit[train].sum() / n[train].sum()) < 1e-7
    assert abs(found["logit"]["test_deviance"] - unit[~train].sum() / n[~train].sum()) < 1e-6
