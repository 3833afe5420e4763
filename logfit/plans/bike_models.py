"""Models of hourly rental counts: Poisson and other GLMs, penalized linear fits, classifiers.

All jobs use complete records split 70/30 by a hash of ``instant`` (``bike_prep``).
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GeneralizedLinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfit.functions.hashing import split_label
from logfit.functions.numbers import strict_double
from logfit.operators import features, models
from logfit.operators.glm import fit_damped
from logfit.operators.vectors import assemble, to_array, to_vector
from logfit.plans.bike_prep import (
    CATEGORICAL,
    CONTINUOUS,
    FEATURES,
    LABEL,
    SPLIT_SEED,
    TRAIN_SHARE,
    complete_records,
    raw_records,
)
from logfit.session import cut_lineage

GLM_STRENGTH = 0.01
LINEAR_STRENGTH = 0.01
SOLVER_MODELS = {"lasso": 1.0, "elastic_net": 0.5, "ridge": 0.0}
# (family, link, variance power, link power) pairs compared by bike_glm_families.
GLM_PAIRS = [
    ("gaussian", "identity", 0.0, 0.0),
    ("gaussian", "log", 0.0, 0.0),
    ("poisson", "log", 0.0, 0.0),
    ("poisson", "sqrt", 0.0, 0.0),
    ("gamma", "log", 0.0, 0.0),
    ("tweedie", None, 1.5, 0.0),
]
# Pairs whose link does not keep the means positive by itself.
DAMPED_PAIRS = [("gaussian", "inverse"), ("poisson", "identity"), ("gamma", "inverse"), ("gamma", "identity")]


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training and test rows, saved once so that scoring a model doesn't prepare the table again."""
    saved = cut_lineage(df, "rentals")
    return saved.where("split = 'train'"), saved.where("split = 'test'")


def raw_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete records with the twelve features as a vector, label and split."""
    features.reject_leaks(FEATURES, ["cnt", "casual", "registered"])
    df = complete_records(spark, data_dir)
    return assemble(df, FEATURES).select("instant", "features", F.col(LABEL).alias("label"), "split")


def standardized_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``raw_design`` with the continuous features replaced by training z-scores."""
    df = complete_records(spark, data_dir)
    scaler = features.fit_standardizer(df.where("split = 'train'"), CONTINUOUS)
    z = df.select("instant", *CATEGORICAL, *scaler.exprs(), F.col(LABEL).alias("label"), "split")
    return assemble(z, FEATURES).select("instant", "features", "label", "split")


def one_hot_design(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Categorical blocks with training levels, then the continuous features."""
    df = complete_records(spark, data_dir)
    enc = features.fit_one_hot(df.where("split = 'train'"), CATEGORICAL)
    arr = F.concat(enc.expr(), F.array(*[F.col(c) for c in CONTINUOUS]))
    out = df.select("instant", to_vector(arr).alias("features"), F.col(LABEL).alias("label"), "split")
    return out, enc.names() + CONTINUOUS


def _poisson_report(spark: SparkSession, df: DataFrame, names: list[str], max_iter: int) -> DataFrame:
    train, test = _split(df)
    train = models.training_cache(train)
    try:
        m = models.fit_glm(train, "poisson", "log", lam=GLM_STRENGTH, max_iter=max_iter)
    finally:
        train.unpersist()
    return models.coefficient_rows(spark, m, names, {"test_rmse": models.rmse(m.transform(test))})


def bike_poisson_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson log-link fit of counts on twelve features: coefficients and test RMSE."""
    return _poisson_report(spark, raw_design(spark, data_dir), FEATURES, 50)


def bike_poisson_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson fit with the eight categorical features one-hot encoded (training levels)."""
    df, names = one_hot_design(spark, data_dir)
    return _poisson_report(spark, df, names, 100)


def _link_name(link: str | None, link_power: float) -> str:
    """Name of a link; a Tweedie power link of 0 is the log link."""
    if link:
        return link
    return "log" if link_power == 0 else f"power{link_power:g}"


def bike_glm_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE and training deviance for six family/link pairs (L2 0.01, intercept).

    The gamma family leaves out zero counts.  A fit whose means are not finite reports nulls.
    """
    train, test = _split(raw_design(spark, data_dir))
    train = models.training_cache(train)
    rows = []
    try:
        for family, link, vp, lp in GLM_PAIRS:
            tr, te = (train.where("label > 0"), test.where("label > 0")) if family == "gamma" else (train, test)
            if (family, link) == ("gaussian", "log"):
                m = models.fit_log_least_squares(tr, GLM_STRENGTH)
                fitted, predicted = models.log_means(m, tr), models.log_means(m, te)
            else:
                m = models.fit_glm(tr, family, link, lam=GLM_STRENGTH, max_iter=100, variance_power=vp, link_power=lp)
                fitted, predicted = m.transform(tr), m.transform(te)
            found = models.rmse(predicted), models.deviance(fitted, family, vp)
            finite = all(x is not None and math.isfinite(x) for x in found)
            rows.append((family, _link_name(link, lp), *(found if finite else (None, None))))
    finally:
        train.unpersist()
    return spark.createDataFrame(rows, "family string, link string, test_rmse double, train_deviance double")


def bike_glm_other_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``bike_glm_families`` for the family/link pairs that need shortened steps; ``gain`` near 0 shows that a fit is at its optimum."""
    train, test = _split(raw_design(spark, data_dir))
    train = models.training_cache(train)
    rows = []
    try:
        for family, link in DAMPED_PAIRS:
            tr, te = (train.where("label > 0"), test.where("label > 0")) if family == "gamma" else (train, test)
            m = fit_damped(tr, family, link, lam=GLM_STRENGTH)
            rows.append((family, link, models.rmse(m.transform(te)), models.deviance(m.transform(tr), family), m.steps, m.gain))
    finally:
        train.unpersist()
    return spark.createDataFrame(rows, "family string, link string, test_rmse double, train_deviance double, steps int, gain double")


def casual_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, the share of casual riders as label, all riders as ``riders``, and the split."""
    cells = [strict_double(F.col(c)).alias(c) for c in [*FEATURES, "casual", "registered"]]
    counts = raw_records(spark, data_dir).select("instant", *cells).dropna()
    riders = F.col("casual") + F.col("registered")
    counts = counts.where((F.col("casual") >= 0) & (F.col("registered") >= 0) & (riders > 0))
    return assemble(counts, FEATURES).select(
        "features", (F.col("casual") / riders).alias("label"), riders.alias("riders"),
        split_label(SPLIT_SEED, F.col("instant"), TRAIN_SHARE).alias("split"),
    )


def bike_casual_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binomial models of the share of casual riders under three links: deviance per rider on both splits."""
    train, test = _split(casual_shares(spark, data_dir))
    train = models.training_cache(train)
    try:
        rows = []
        for link in ("logit", "probit", "cloglog"):
            m = GeneralizedLinearRegression(family="binomial", link=link, weightCol="riders", maxIter=100, tol=1e-10).fit(train)
            rows.append((link, *(models.binomial_deviance(m.transform(part), "riders") for part in (train, test))))
    finally:
        train.unpersist()
    return spark.createDataFrame(rows, "link string, train_deviance double, test_deviance double")


def _solver_fits(train: DataFrame, test: DataFrame) -> list[tuple[str, float, int]]:
    out = []
    for name, alpha in SOLVER_MODELS.items():
        m = models.fit_linear(train, reg=LINEAR_STRENGTH, alpha=alpha, solver="normal")
        w = m.coefficients.toArray()
        out.append((name, models.rmse(m.transform(test)), int(sum(1 for x in w if abs(x) > 1e-6))))
    irls = models.fit_ridge_irls(train, LINEAR_STRENGTH)
    w = irls.coefficients.toArray()
    out.append(("ridge_irls", models.rmse(irls.transform(test)), int(sum(1 for x in w if abs(x) > 1e-6))))
    return out


def bike_solver_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso, elastic net, ridge and IRLS ridge (strength 0.01) by test RMSE and non-zeros."""
    train, test = _split(raw_design(spark, data_dir))
    train = models.training_cache(train)
    try:
        rows = _solver_fits(train, test)
    finally:
        train.unpersist()
    return spark.createDataFrame(rows, "model string, test_rmse double, nonzero int")


def bike_standardized_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of each solver-comparison model and the Poisson model, raw vs standardized."""
    results = {}
    for kind, design in (("raw", raw_design), ("std", standardized_design)):
        train, test = _split(design(spark, data_dir))
        train = models.training_cache(train)
        try:
            for name, r, _ in _solver_fits(train, test):
                results.setdefault(name, {})[kind] = r
            m = models.fit_glm(train, "poisson", "log", lam=GLM_STRENGTH, max_iter=50)
            results.setdefault("poisson", {})[kind] = models.rmse(m.transform(test))
        finally:
            train.unpersist()
    rows = [(name, v.get("raw"), v.get("std")) for name, v in results.items()]
    return spark.createDataFrame(rows, "model string, test_rmse_raw double, test_rmse_std double")


def _peak(df: DataFrame, median: float) -> DataFrame:
    return df.withColumn("label", (F.col("label") > F.lit(median)).cast("double"))


def bike_peak_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak hours (cnt above the training lower median): accuracy, AUC, training positives."""
    df, _ = one_hot_design(spark, data_dir)
    train, test = _split(df)
    median = train.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY label)")).first()[0]
    train, test = models.training_cache(_peak(train, median)), _peak(test, median)
    try:
        m = models.fit_logistic(train, reg=0.01, alpha=0.0, max_iter=200)
        scored = models.binary_predictions(m, test)
        row = (models.accuracy(scored), models.area_under_roc(scored), train.where("label = 1").count())
    finally:
        train.unpersist()
    return spark.createDataFrame([row], "test_accuracy double, test_auc double, positives_train bigint")


def bike_weather_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial model of weather category: predicted class and class probabilities per test row."""
    df = complete_records(spark, data_dir)
    cols = ["temp", "atemp", "hum", "windspeed", "mnth", "hr"]
    data = assemble(df, cols).select("instant", "features", (F.col("weathersit") - 1).alias("label"), "split")
    train, test = _split(data)
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            regParam=0.01, elasticNetParam=0.0, maxIter=200)
    m = lr.fit(train)
    scored = m.transform(test).withColumn("p", to_array("probability"))
    probs = [F.coalesce(F.try_element_at(F.col("p"), F.lit(k)), F.lit(0.0)).alias(f"p{k}") for k in range(1, 5)]
    return scored.select("instant", (F.col("prediction") + 1).alias("prediction"), *probs)


def bike_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest regression of counts against the Poisson model's test RMSE."""
    train, test = _split(raw_design(spark, data_dir))
    train = models.training_cache(train)
    try:
        rf = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=50, maxDepth=10, seed=42)
        forest = rf.fit(train)
        poisson = models.fit_glm(train, "poisson", "log", lam=GLM_STRENGTH, max_iter=50)
        rows = [
            ("random_forest", models.rmse(forest.transform(test))),
            ("poisson", models.rmse(poisson.transform(test))),
        ]
    finally:
        train.unpersist()
    return spark.createDataFrame(rows, "model string, test_rmse double")

