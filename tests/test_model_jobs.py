"""The modelling jobs over whole tables, against optimality conditions and plain counts in NumPy."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from logfit.operators.vectors import to_array
from logfit.plans import ads_models, bike_models, bike_prep, logs, spam_models, spam_prep


@pytest.fixture(scope="module")
def spam(spark, sf001):
    """Features, class and training flag of every complete row, and the feature names."""
    df, names = spam_prep.prepared(spark, sf001)
    rows = df.toPandas()
    return rows[names].to_numpy(), rows[spam_prep.LABEL].to_numpy(), (rows["split"] == "train").to_numpy(), names


@pytest.fixture(scope="module")
def spam_weights(spark, sf001, spam):
    """Intercept and weights of each model of the coefficient report."""
    found = defaultdict(dict)
    for r in spam_models.spam_coefficients(spark, sf001).collect():
        found[r["model"]][r["feature"]] = r["weight"]
    return {model: (w["intercept"], np.array([w[n] for n in spam[3]])) for model, w in found.items()}


def test_spam_penalties_are_at_their_optimum(spam, spam_weights):
    X, y, train, _ = spam
    X, y = X[train], y[train]
    sd = X.std(0, ddof=1)
    for model, alpha in {"l1": 1.0, "l2": 0.0, "elastic_net": 0.5}.items():
        b, w = spam_weights[model]
        slope = X.T @ (1 / (1 + np.exp(-(b + X @ w))) - y) / len(y) / sd + 0.01 * (1 - alpha) * w * sd
        used = np.abs(w) > 1e-8
        assert np.abs(slope + 0.01 * alpha * np.sign(w))[used].max() < 1e-3, model
        assert (np.abs(slope[~used]) < 0.01 * alpha + 1e-3).all(), model


def test_spam_reports_follow_from_the_weights(spark, sf001, spam, spam_weights):
    X, y, train, names = spam
    predicted = {model: b + X @ w >= 0 for model, (b, w) in spam_weights.items()}
    right = lambda model, rows: np.mean(predicted[model][rows] == (y[rows] == 1))
    for r in spam_models.spam_logistic_job(spark, sf001).collect():
        w = spam_weights[r["penalty"]][1]
        assert abs(r["test_accuracy"] - right(r["penalty"], ~train)) < 2e-3
        assert (r["nonzero"], r["top_feature"]) == ((np.abs(w) > 1e-8).sum(), names[np.abs(w).argmax()])
    plain = spam_models.spam_logistic_plain(spark, sf001).first()
    assert abs(plain["train_accuracy"] - right("none", train)) < 2e-3
    assert abs(plain["test_accuracy"] - right("none", ~train)) < 2e-3

    for r in spam_models.spam_l1_training_summary(spark, sf001).collect():
        is_, said = y[train] == r["label"], predicted["l1"][train] == (r["label"] == 1)
        want = (is_ & said).sum() / said.sum(), (is_ & said).sum() / is_.sum(), (~is_ & said).sum() / (~is_).sum()
        assert np.allclose((r["precision"], r["recall"], r["fpr"]), want, atol=5e-3)

    top = defaultdict(list)
    for r in spam_models.spam_top_features(spark, sf001).orderBy("model", "rank").collect():
        top[r["model"]].append(r["feature"])
    assert top == {m: [names[i] for i in np.argsort(-np.abs(w), kind="stable")[:5]] for m, (_, w) in spam_weights.items() if m != "none"}


def test_spam_components_explain_the_correlations(spark, sf001, spam):
    values = np.linalg.eigvalsh(np.corrcoef(spam[0].T))[::-1]
    rows = spam_models.spam_pca(spark, sf001).orderBy("k").collect()
    assert np.allclose([r["eigenvalue"] for r in rows], values[:5], atol=1e-6)
    loadings = np.array([r["loadings"] for r in rows])
    assert np.allclose(loadings @ np.corrcoef(spam[0].T) @ loadings.T, np.diag(values[:5]), atol=1e-6)


def test_saved_spam_split_holds_every_complete_row(spark, sf001, spam):
    saved = Counter(r["split"] for r in spam_prep.spam_split_to_parquet(spark, sf001).select("split").collect())
    assert saved == {"train": spam[2].sum(), "test": (~spam[2]).sum()}


def test_advertising_penalties_are_at_their_optimum(spark, sf001):
    train = ads_models._prepared(spark, sf001)[0].select(to_array("features").alias("f"), "label").toPandas()
    X, y = np.vstack(train["f"]), train["label"].to_numpy()
    sd, sy = X.std(0, ddof=1), y.std(ddof=1)
    for job, lam, alpha in ((ads_models.ad_lasso_fit, 0.5, 1.0), (ads_models.ad_elastic_net_fit, 0.1, 0.5)):
        found = {r["term"]: r["value"] for r in job(spark, sf001).collect()}
        w = np.array([found[n] for n in ads_models.FEATURES])
        slope = -X.T @ (y - found["intercept"] - X @ w) / len(y) / sy / sd + lam * (1 - alpha) * w * sd / sy
        used = np.abs(w) > 1e-8
        assert np.abs(slope + lam * alpha * np.sign(w))[used].max(initial=0) < 1e-3
        assert (np.abs(slope[~used]) <= lam * alpha + 1e-3).all()


def test_rental_models(spark, sf001):
    rows = bike_models.raw_design(spark, sf001).select(to_array("features").alias("f"), "label", "split").toPandas()
    X, y, train = np.vstack(rows["f"]), rows["label"].to_numpy(), (rows["split"] == "train").to_numpy()
    A = X[train] - X[train].mean(0)
    w = np.linalg.solve(A.T @ A / len(A) + 0.01 * np.diag(A.std(0, ddof=1) ** 2), A.T @ (y[train] - y[train].mean()) / len(A))
    error = y[~train] - y[train].mean() - (X[~train] - X[train].mean(0)) @ w
    solvers = {r["model"]: r["test_rmse"] for r in bike_models.bike_solver_comparison(spark, sf001).collect()}
    assert np.allclose([solvers["ridge"], solvers["ridge_irls"]], np.sqrt(np.mean(error**2)), rtol=1e-6)

    peak = bike_models.bike_peak_logistic(spark, sf001).first()
    assert peak["positives_train"] == (y[train] > np.sort(y[train])[(train.sum() - 1) // 2]).sum()
    assert peak["test_auc"] > 0.8 and peak["test_accuracy"] > 0.7

    for r in bike_models.bike_weather_multinomial(spark, sf001).collect():
        chances = [r["p1"], r["p2"], r["p3"], r["p4"]]
        assert abs(sum(chances) - 1) < 1e-9 and r["prediction"] == 1 + np.argmax(chances)


def test_rental_solvers_read_the_rows_a_few_times(spark, sf001):
    spark.sparkContext.setJobGroup("rental solvers", "")
    try:
        bike_models.bike_solver_comparison(spark, sf001)
    finally:
        spark.sparkContext.setJobGroup("", "")
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("rental solvers")) < 60


def test_rental_models_are_scored_on_saved_rows(spark, sf001):
    for part in bike_models._split(bike_models.raw_design(spark, sf001)):
        assert part.count() and not any("bike_hours" in f for f in part.inputFiles())


def test_random_split_keeps_every_row_once(spark, sf001):
    rows = bike_prep.random_split(spark, sf001).collect()
    assert Counter(r["instant"] for r in rows) == Counter(r[0] for r in bike_prep.read_table(spark, sf001, "bike_hours").select("instant").collect())
    assert abs(np.mean([r["split"] == "train" for r in rows]) - 0.7) < 0.05


def test_sketches_stay_within_their_limits(spark, sf001):
    log = logs.valid_log(spark, sf001).select("host", "day", "bytes").toPandas()
    exact = log.groupby("day")["host"].nunique()
    for r in logs.log_approx_daily_hosts(spark, sf001).collect():
        assert abs(r["approx_hosts"] - exact[r["day"]]) <= 0.03 * exact[r["day"]]
    sizes = np.sort(log["bytes"].dropna().to_numpy(float))
    for r in logs.log_approx_byte_quantiles(spark, sf001).collect():
        low, high = np.searchsorted(sizes, r["bytes"], "left"), np.searchsorted(sizes, r["bytes"], "right")
        assert low - 1 <= (r["q"] + 0.001) * len(sizes) and high + 1 >= (r["q"] - 0.001) * len(sizes)
    counts = log["host"].value_counts()
    found = {r["host"]: r["approx_requests"] for r in logs.log_approx_top_hosts(spark, sf001).collect()}
    assert set(counts[counts > 0.01 * len(log)].index) <= set(found)
    assert all(abs(n - counts[host]) <= 0.001 * len(log) and counts[host] >= 0.005 * len(log) for host, n in found.items())
