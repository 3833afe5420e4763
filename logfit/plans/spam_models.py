"""Logistic models of spam on 57 e-mail features: penalties, summaries, weights and tuning.

All jobs use the prepared table of ``spam_prep`` (complete rows, repeats kept) split 70/30
by a hash of the row's raw cells, so every model sees the same split however the data is
partitioned.  Fitting caches the assembled training vectors once per job.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler
from pyspark.ml.stat import Correlation
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfit.operators import models, prep
from logfit.operators.vectors import assemble
from logfit.plans import spam_prep
from logfit.session import cut_lineage

PENALTIES = {"l1": 1.0, "l2": 0.0, "elastic_net": 0.5}
STRENGTH = 0.01
GRID_ALPHAS = (0.0, 0.2, 0.5, 0.7, 1.0)
GRID_STRENGTHS = (0.001, 0.01, 0.1)
GRID_CAPS = (25, 50, 100)


def vectors_and_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Assembled feature vectors, label, split and fold, saved once to the checkpoint folder."""
    df, feats = spam_prep.prepared(spark, data_dir)
    out = assemble(df, feats).select("features", F.col(spam_prep.LABEL).alias("label"), "split", "fold")
    return cut_lineage(out), feats


def _fits(spark: SparkSession, data_dir: str, settings: dict[str, tuple[float, float, int]]):
    """Fit one logistic model per named (strength, alpha, cap); returns models, test, names."""
    data, feats = vectors_and_split(spark, data_dir)
    train = models.training_cache(data.where("split = 'train'").select("features", "label"))
    test = data.where("split = 'test'").select("features", "label")
    try:
        fitted = {
            name: models.fit_logistic(train, reg=reg, alpha=alpha, max_iter=cap)
            for name, (reg, alpha, cap) in settings.items()
        }
    finally:
        train.unpersist()
    return fitted, train, test, feats


def _top_feature(weights: list[float], names: list[str]) -> str:
    return min(zip(names, weights), key=lambda p: (-abs(p[1]), p[0]))[0]


def spam_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1, L2 and elastic-net logistic fits (strength 0.01): test accuracy, non-zeros, top feature."""
    settings = {name: (STRENGTH, alpha, 100) for name, alpha in PENALTIES.items()}
    fitted, _, test, feats = _fits(spark, data_dir, settings)
    rows = []
    for name, m in fitted.items():
        w = [float(x) for x in m.coefficients.toArray()]
        acc = models.accuracy(models.binary_predictions(m, test))
        rows.append((name, acc, sum(1 for x in w if abs(x) > 1e-8), _top_feature(w, feats)))
    return spark.createDataFrame(rows, "penalty string, test_accuracy double, nonzero int, top_feature string")


def spam_logistic_unscaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The penalized fits with the penalty on raw weights: objective, test accuracy, strongest feature."""
    data, feats = vectors_and_split(spark, data_dir)
    train, test = models.training_cache(data.where("split = 'train'")), data.where("split = 'test'")
    rows = []
    try:
        for name, alpha in PENALTIES.items():
            m = models.fit_logistic(train, STRENGTH, alpha, max_iter=1000, tol=1e-10, standardization=False)
            accuracy = models.accuracy(models.binary_predictions(m, test))
            top = _top_feature(m.coefficients.toArray().tolist(), feats)
            rows.append((name, models.logistic_objective(m, train, STRENGTH, alpha), accuracy, top))
    finally:
        train.unpersist()
    return spark.createDataFrame(rows, "penalty string, objective double, test_accuracy double, top_feature string")


def spam_logistic_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalized logistic fit, 50 iterations: test and training accuracy, strongest feature."""
    fitted, train, test, feats = _fits(spark, data_dir, {"none": (0.0, 0.0, 50)})
    m = fitted["none"]
    w = [float(x) for x in m.coefficients.toArray()]
    row = (
        models.accuracy(models.binary_predictions(m, test)),
        models.accuracy(models.binary_predictions(m, train)),
        _top_feature(w, feats),
    )
    return spark.createDataFrame([row], "test_accuracy double, train_accuracy double, top_feature string")


def spam_l1_training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1 model on its own training rows: precision, recall and false-positive rate per label."""
    fitted, train, _, _ = _fits(spark, data_dir, {"l1": (STRENGTH, 1.0, 100)})
    return models.label_metrics(models.binary_predictions(fitted["l1"], train))


def spam_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of every feature (zeros included) and the intercept, per model, original scale."""
    settings = {"none": (0.0, 0.0, 50)} | {n: (STRENGTH, a, 100) for n, a in PENALTIES.items()}
    fitted, _, _, feats = _fits(spark, data_dir, settings)
    rows = []
    for name, m in fitted.items():
        rows += [(name, f, float(w)) for f, w in zip(feats, m.coefficients.toArray())]
        rows.append((name, "intercept", float(m.intercept)))
    return spark.createDataFrame(rows, "model string, feature string, weight double")


def spam_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest |weights| of each penalized model, ties by feature name."""
    coefs = spam_coefficients(spark, data_dir).where("model <> 'none' AND feature <> 'intercept'")
    order = Window.partitionBy("model").orderBy(F.abs("weight").desc(), F.col("feature").asc())
    ranked = coefs.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where("rank <= 5").select("model", "rank", "feature", "weight")


def _grid(lr: LogisticRegression) -> list:
    """The 45 settings ordered so that the first best one wins ties as specified:
    smaller strength, then smaller alpha, then smaller cap."""
    grid = (
        ParamGridBuilder()
        .addGrid(lr.regParam, list(GRID_STRENGTHS))
        .addGrid(lr.elasticNetParam, list(GRID_ALPHAS))
        .addGrid(lr.maxIter, list(GRID_CAPS))
        .build()
    )
    return sorted(grid, key=lambda m: (m[lr.regParam], m[lr.elasticNetParam], m[lr.maxIter]))


def cross_validation(spark: SparkSession, data_dir: str, parallelism: int = 8):
    """3-fold cross-validation of the 45-setting grid on the training rows (135 fits + refit).

    Folds come from a hash of the row key, so they do not depend on partitioning.  The
    assembled training vectors are cached once for all fits and released afterwards.
    """
    data, feats = vectors_and_split(spark, data_dir)
    train = models.training_cache(data.where("split = 'train'").select("features", "label", "fold"))
    test = data.where("split = 'test'").select("features", "label")
    lr = LogisticRegression(featuresCol="features", labelCol="label", standardization=True, fitIntercept=True)
    grid = _grid(lr)
    ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="accuracy")
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=ev, foldCol="fold",
                        numFolds=3, parallelism=parallelism)
    try:
        model = cv.fit(train)
    finally:
        train.unpersist()
    return model, grid, lr, test


def spam_grid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold held-out accuracy of each of the 45 (alpha, strength, cap) settings."""
    model, grid, lr, _ = cross_validation(spark, data_dir)
    rows = [
        (float(m[lr.elasticNetParam]), float(m[lr.regParam]), int(m[lr.maxIter]), float(acc))
        for m, acc in zip(grid, model.avgMetrics)
    ]
    return spark.createDataFrame(rows, "alpha double, reg_param double, max_iter int, cv_accuracy double")


def spam_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best grid setting by mean fold accuracy, refitted on all training rows and tested."""
    model, grid, lr, test = cross_validation(spark, data_dir)
    best = max(range(len(grid)), key=lambda i: (model.avgMetrics[i], -i))
    best_model = model.bestModel
    test_acc = models.accuracy(best_model.transform(test))
    params = {p.name: v for p, v in best_model.extractParamMap().items() if p.name in (
        "regParam", "elasticNetParam", "maxIter", "family", "standardization", "fitIntercept", "tol", "threshold")}
    row = (
        float(grid[best][lr.elasticNetParam]),
        float(grid[best][lr.regParam]),
        int(grid[best][lr.maxIter]),
        float(model.avgMetrics[best]),
        float(test_acc),
        json.dumps(params, sort_keys=True),
    )
    return spark.createDataFrame(
        [row], "alpha double, reg_param double, max_iter int, cv_accuracy double, test_accuracy double, params_json string"
    )


def _numbered(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Assembled rows numbered 0..n-1 (numbering applied to the narrow vector table)."""
    data, feats = vectors_and_split(spark, data_dir)
    return prep.dense_ids(data.select("features", "label", "split"), "row"), feats


def spam_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """A depth-5 decision tree; predictions for every test row number."""
    data, _ = _numbered(spark, data_dir)
    data = models.training_cache(data)
    # Many features are mostly zero with long tails; 512 candidate thresholds per feature
    # (instead of 32) let the five levels split where the classes actually separate.
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=5, maxBins=512, seed=42)
    model = tree.fit(data.where("split = 'train'"))
    return model.transform(data.where("split = 'test'")).select("row", F.col("prediction").cast("double"))


def spam_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees and a random forest against logistic regression, same split."""
    data, _ = vectors_and_split(spark, data_dir)
    train = models.training_cache(data.where("split = 'train'").select("features", "label"))
    test = data.where("split = 'test'").select("features", "label")
    try:
        candidates = {
            "gbt": GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=5, seed=42),
            "random_forest": RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=50,
                                                    maxDepth=8, seed=42),
            "logistic_l2": LogisticRegression(featuresCol="features", labelCol="label", regParam=STRENGTH,
                                              elasticNetParam=0.0, maxIter=100),
        }
        rows = [(name, float(models.accuracy(est.fit(train).transform(test))))
                for name, est in candidates.items()]
    finally:
        train.unpersist()
    return spark.createDataFrame(rows, "model string, test_accuracy double")


def spam_neural_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A small feed-forward network (57-16-2) on standardized features vs logistic regression."""
    data, feats = vectors_and_split(spark, data_dir)
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    mlp = MultilayerPerceptronClassifier(featuresCol="scaled", labelCol="label", layers=[len(feats), 16, 2],
                                         maxIter=200, seed=42)
    lr = LogisticRegression(featuresCol="scaled", labelCol="label", regParam=STRENGTH, maxIter=100)
    train = models.training_cache(data.where("split = 'train'").select("features", "label"))
    test = data.where("split = 'test'").select("features", "label")
    try:
        rows = []
        for name, est in (("neural_net", mlp), ("logistic_l2", lr)):
            fitted = Pipeline(stages=[scaler, est]).fit(train)
            rows.append((name, float(models.accuracy(fitted.transform(test)))))
    finally:
        train.unpersist()
    return spark.createDataFrame(rows, "model string, test_accuracy double")


def spam_pca(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """First ``k`` principal components of the standardized features.

    The 57 x 57 correlation matrix (the covariance of standardized features) is computed
    by Spark in one distributed pass; only that small matrix is decomposed locally.
    """
    import numpy as np

    df, feats = spam_prep.prepared(spark, data_dir)
    vecs = assemble(df, feats).select("features")
    corr = Correlation.corr(vecs, "features", "pearson").first()[0].toArray()
    corr = np.nan_to_num(corr, nan=0.0)
    vals, vecs_ = np.linalg.eigh(corr)
    order = np.argsort(vals)[::-1]
    vals, vecs_ = vals[order], vecs_[:, order]
    total = float(vals.sum())
    rows = []
    for i in range(min(k, len(vals))):
        v = vecs_[:, i]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        rows.append((i + 1, float(vals[i]), float(vals[i] / total), [float(x) for x in v]))
    return spark.createDataFrame(rows, "k int, eigenvalue double, explained double, loadings array<double>")
