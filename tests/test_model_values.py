"""Values of the tuning, tree, network and count models, against NumPy and against each other."""

from __future__ import annotations

import json

import numpy as np
import pytest

from logfit.operators.vectors import to_array
from logfit.plans import bike_models, spam_models, spam_prep, text_models


@pytest.fixture(scope="module")
def spam(spark, sf001):
    df, names = spam_prep.prepared(spark, sf001)
    rows = df.toPandas()
    return rows[names].to_numpy(), rows[spam_prep.LABEL].to_numpy(), rows["split"].to_numpy() == "train", rows["fold"].to_numpy(), names


def ridge_logistic(X: np.ndarray, y: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Intercept and weights that minimize mean log-loss + sum(penalty * w^2) / 2, by Newton's method."""
    A, penalty, beta = np.column_stack([np.ones(len(X)), X]), np.concatenate([[0.0], penalty]), np.zeros(X.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-A @ beta))
        step = np.linalg.solve((A.T * (p * (1 - p))) @ A / len(A) + np.diag(penalty + 1e-12), A.T @ (p - y) / len(A) + penalty * beta)
        beta -= step
        if np.abs(step).max() < 1e-10:
            break
    return beta


def test_typed_table_reads_cells_as_numbers(spark, sf001):
    raw = spam_prep.raw_rows(spark, sf001).toPandas()
    typed = spam_prep.spam_typed_table(spark, sf001).select(*spam_prep.clean_names(spark, sf001)).toPandas()
    plain = raw.map(lambda cell: float(cell.strip(" ")) if cell.strip(" ").replace(".", "", 1).isdigit() else np.nan)
    assert np.allclose(np.sort(typed.to_numpy(), axis=0), np.sort(plain.to_numpy(float), axis=0), equal_nan=True)


def test_raw_weight_penalty_reaches_its_minimum(spark, sf001, spam):
    X, y, train, _, names = spam
    found = {r["penalty"]: r for r in spam_models.spam_logistic_unscaled(spark, sf001).collect()}
    beta = ridge_logistic(X[train], y[train], np.full(len(names), 0.01))
    margin = (beta[0] + X @ beta[1:]) * (2 * y - 1)
    least = np.logaddexp(0, -margin[train]).mean() + 0.005 * (beta[1:] ** 2).sum()
    assert found["l2"]["objective"] == pytest.approx(least, rel=1e-5)
    assert found["l2"]["test_accuracy"] == pytest.approx((margin[~train] >= 0).mean(), abs=2e-3)
    assert found["l2"]["top_feature"] == names[np.abs(beta[1:]).argmax()]
    assert found["l1"]["objective"] > found["elastic_net"]["objective"] > 0


def test_grid_scores_and_winner(spark, sf001, spam, monkeypatch):
    X, y, train, fold, _ = spam
    monkeypatch.setattr(spam_models, "GRID_ALPHAS", (0.0, 0.5))
    monkeypatch.setattr(spam_models, "GRID_CAPS", (100,))
    grid = {(r["alpha"], r["reg_param"]): r["cv_accuracy"] for r in spam_models.spam_grid_scores(spark, sf001).collect()}
    assert len(grid) == 6
    for strength in (0.01, 0.1):
        right = []
        for k in range(3):
            fit, held_out = train & (fold != k), train & (fold == k)
            beta = ridge_logistic(X[fit], y[fit], strength * X[fit].var(0, ddof=1))
            right.append(((beta[0] + X[held_out] @ beta[1:] >= 0) == (y[held_out] == 1)).mean())
        assert grid[0.0, strength] == pytest.approx(np.mean(right), abs=3e-3)
    best = spam_models.spam_cross_validation(spark, sf001).first()
    assert (best["alpha"], best["reg_param"]) == min(grid, key=lambda g: (-grid[g], g[1], g[0]))
    assert best["cv_accuracy"] == pytest.approx(max(grid.values())) and best["test_accuracy"] > 0.8
    assert json.loads(best["params_json"])["regParam"] == best["reg_param"]


def test_trees_and_network_learn(spark, sf001, spam):
    _, y, train, _, _ = spam
    usual = max(y[~train].mean(), 1 - y[~train].mean())
    tree = spam_models.spam_decision_tree(spark, sf001).collect()
    data = {r["row"]: r for r in spam_models._numbered(spark, sf001)[0].collect()}
    assert {r["row"] for r in tree} == {i for i, r in data.items() if r["split"] == "test"}
    assert np.mean([r["prediction"] == data[r["row"]]["label"] for r in tree]) > usual + 0.1
    boosted = {r["model"]: r["test_accuracy"] for r in spam_models.spam_boosted_trees(spark, sf001).collect()}
    network = {r["model"]: r["test_accuracy"] for r in spam_models.spam_neural_classifier(spark, sf001).collect()}
    assert set(boosted) == {"gbt", "random_forest", "logistic_l2"} and set(network) == {"neural_net", "logistic_l2"}
    assert min(*boosted.values(), *network.values()) > usual + 0.1
    assert boosted["logistic_l2"] == pytest.approx(network["logistic_l2"], abs=5e-3)


def test_poisson_one_hot_is_at_its_optimum(spark, sf001):
    design, names = bike_models.one_hot_design(spark, sf001)
    rows = design.select(to_array("features").alias("f"), "label", "split").toPandas()
    X, y, train = np.vstack(rows["f"]), rows["label"].to_numpy(), (rows["split"] == "train").to_numpy()
    found = {r["term"]: r["value"] for r in bike_models.bike_poisson_one_hot(spark, sf001).collect()}
    w = np.array([found[n] for n in names])
    mean = np.exp(found["intercept"] + X @ w)
    slope = X[train].T @ (mean - y)[train] / train.sum() + 0.01 * w
    assert np.abs(slope).max() < 1e-3 and abs((mean - y)[train].mean()) < 1e-3
    assert found["test_rmse"] == pytest.approx(np.sqrt(((mean - y)[~train] ** 2).mean()))


def test_rental_comparisons(spark, sf001):
    families = {(r["family"], r["link"]): (r["test_rmse"], r["train_deviance"]) for r in bike_models.bike_glm_families(spark, sf001).collect()}
    assert len(families) == 6 and all(np.isfinite(v).all() for v in families.values())
    poisson = {r["term"]: r["value"] for r in bike_models.bike_poisson_job(spark, sf001).collect()}
    assert families["poisson", "log"][0] == pytest.approx(poisson["test_rmse"], rel=1e-3)
    # a curved mean fits the training counts better than a straight one, by its own measure
    assert families["gaussian", "log"][1] < families["gaussian", "identity"][1]
    scaled = {r["model"]: (r["test_rmse_raw"], r["test_rmse_std"]) for r in bike_models.bike_standardized_models(spark, sf001).collect()}
    assert scaled["poisson"][0] == pytest.approx(poisson["test_rmse"], rel=1e-3)
    # the linear penalties already allow for the features' deviations
    assert all(raw == pytest.approx(std, rel=1e-3) for model, (raw, std) in scaled.items() if model != "poisson")
    forest = {r["model"]: r["test_rmse"] for r in bike_models.bike_forest_regression(spark, sf001).collect()}
    assert forest["random_forest"] < forest["poisson"] == pytest.approx(poisson["test_rmse"], rel=1e-3)


def test_text_classifier_agrees_with_held_out_labels(spark, sf001):
    train, _ = text_models.labelled_and_new(spark, sf001)
    parts = train.randomSplit([0.7, 0.3], seed=1)
    scored = text_models.score(text_models.text_pipeline().fit(parts[0]), parts[1]).join(parts[1], "doc_id").collect()
    assert np.mean([(r["probability"] >= 0.5) == (r["label"] == 1) for r in scored]) >= 0.88
    jobs = text_models.text_classifier_job(spark, sf001).collect()
    assert all(0 <= r["probability"] <= 1 and r["prediction"] == (r["probability"] >= 0.5) for r in jobs)
