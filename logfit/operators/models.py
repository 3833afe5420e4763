"""Linear, logistic and generalized linear models fitted with MLlib, reported as tables.

Objectives (``n`` training rows, ``sigma`` training deviations, intercept unpenalized):

* linear:   (1/2n) sum((y - b - x.w) / sigma_y)^2 + lam * (a * sum|w_j s_j / s_y| + (1-a)/2 * sum (w_j s_j / s_y)^2)
* logistic: mean log-loss + lam * (a * sum|w_j s_j| + (1-a)/2 * sum (w_j s_j)^2)
* GLM:      mean log-likelihood - lam/2 * sum w_j^2 (raw coefficients)

The first two are exactly MLlib's ``LinearRegression`` / ``LogisticRegression`` with
``standardization=True``.  MLlib's ``GeneralizedLinearRegression`` applies its L2 term to
each IRLS step's weighted least squares, whose weights are normalised to sum to one; at
the fixed point that equals the raw-coefficient objective above with strength
``lam * n / sum(IRLS weights)``; ``fit_glm`` makes that conversion.

Only model-sized data (coefficients, a handful of statistics) reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfit.operators.vectors import to_array


def _label_scale(train: DataFrame, label: str, least_squares: bool) -> float:
    """Factor turning the standardized-objective strength into MLlib's ``regParam``.

    MLlib divides its strength by the label's deviation (glmnet's convention), so the
    factor starts at sd(y).  The direct least-squares solver standardizes with population
    deviations where the objective uses sample ones; sqrt(n / (n - 1)) makes up for it.
    """
    row = train.agg(F.stddev_samp(label).alias("sd"), F.count("*").alias("n")).first()
    sd, n = row["sd"] or 1.0, row["n"]
    return float(sd) * (math.sqrt(n / (n - 1)) if least_squares and n > 1 else 1.0)


def fit_linear(train: DataFrame, reg: float = 0.0, alpha: float = 0.0, features: str = "features",
               label: str = "label", max_iter: int = 1000, tol: float = 1e-10, solver: str = "auto"):
    """Linear fit minimizing the fully standardized objective of the module docstring.

    With ``solver="normal"`` the rows are summed up once and every iteration works on those sums, also for
    penalties with an L1 part; ``"l-bfgs"`` reads all rows again in each iteration.
    """
    direct = solver == "normal" or (alpha == 0.0 and solver == "auto")
    strength = reg * _label_scale(train, label, direct) if reg else 0.0
    est = LinearRegression(featuresCol=features, labelCol=label, regParam=strength, elasticNetParam=alpha,
                           standardization=True, fitIntercept=True, maxIter=max_iter, tol=tol, solver=solver)
    return est.fit(train)


def fit_ridge_irls(train: DataFrame, reg: float, features: str = "features", label: str = "label"):
    """The same ridge optimum as ``fit_linear(alpha=0)``, reached as a gaussian/identity GLM."""
    est = GeneralizedLinearRegression(featuresCol=features, labelCol=label, family="gaussian", link="identity",
                                      regParam=reg * _label_scale(train, label, True), maxIter=100, tol=1e-10)
    return est.fit(train)


def fit_logistic(train: DataFrame, reg: float = 0.0, alpha: float = 0.0, max_iter: int = 100,
                 features: str = "features", label: str = "label", family: str = "binomial",
                 tol: float = 1e-6, standardization: bool = True) -> LogisticRegressionModel:
    """Logistic fit; without ``standardization`` the penalty falls on the weights themselves (all s_j = 1)."""
    est = LogisticRegression(featuresCol=features, labelCol=label, regParam=reg, elasticNetParam=alpha, maxIter=max_iter,
                             family=family, standardization=standardization, fitIntercept=True, tol=tol)
    return est.fit(train)


def irls_weight_expr(family: str, link: str, mu: F.Column, link_power: float = 0.0,
                     variance_power: float = 0.0) -> F.Column:
    """IRLS weight 1 / (V(mu) g'(mu)^2) of a family and link at the fitted mean."""
    var = {
        "gaussian": F.lit(1.0),
        "poisson": mu,
        "gamma": mu * mu,
        "tweedie": F.pow(mu, F.lit(variance_power)),
    }[family]
    if family == "tweedie":
        deriv = F.lit(1.0) / mu if link_power == 0 else F.lit(link_power) * F.pow(mu, F.lit(link_power - 1))
    else:
        deriv = {
            "identity": F.lit(1.0),
            "log": F.lit(1.0) / mu,
            "sqrt": F.lit(0.5) / F.sqrt(mu),
            "inverse": F.lit(-1.0) / (mu * mu),
        }[link]
    return F.lit(1.0) / (var * deriv * deriv)


def _glm(family: str, link: str | None, reg: float, max_iter: int, features: str, label: str,
         variance_power: float, link_power: float, tol: float) -> GeneralizedLinearRegression:
    params = dict(featuresCol=features, labelCol=label, family=family, regParam=reg, maxIter=max_iter,
                  fitIntercept=True, tol=tol)
    if family == "tweedie":
        params.update(variancePower=variance_power, linkPower=link_power)
    else:
        params["link"] = link
    return GeneralizedLinearRegression(**params)


def fit_glm(train: DataFrame, family: str, link: str | None, lam: float = 0.0, max_iter: int = 50,
            features: str = "features", label: str = "label", variance_power: float = 0.0,
            link_power: float = 0.0, tol: float = 1e-8):
    """Fit a GLM maximizing mean log-likelihood - lam/2 * sum(w^2) (raw coefficients).

    Without a penalty this is plain IRLS.  With one, MLlib's strength is rescaled by
    ``n / sum(IRLS weights)``; the weight sum is exact in advance where it is fixed by the
    family (Poisson-log: sum of labels; unit weights; Poisson-sqrt: 4 per row), and is
    otherwise taken from a first fit and refined once.
    """
    if lam == 0.0:
        return _glm(family, link, 0.0, max_iter, features, label, variance_power, link_power, tol).fit(train)
    stats = train.agg(F.count("*").alias("n"), F.sum(label).alias("sy"), F.stddev_pop(label).alias("sd")).first()
    n = stats["n"]
    if family == "gaussian" and link == "identity":
        # MLlib solves this pair by one standardized least-squares step; use the unscaled
        # form directly: (1/2n) sum r^2 + lam/2 sum w^2 equals WLS with reg lam * sd_y.
        est = LinearRegression(featuresCol=features, labelCol=label, regParam=lam * (stats["sd"] or 1.0),
                               elasticNetParam=0.0, standardization=False, solver="normal")
        return est.fit(train)
    fixed = {
        ("poisson", "log"): stats["sy"],
        ("gamma", "log"): float(n),
        ("poisson", "sqrt"): 4.0 * n,
    }
    key = (family, "log" if family == "tweedie" and link_power == 0 else link)
    weight_sum = fixed.get(key) if family != "tweedie" else None
    if weight_sum is None:
        first = _glm(family, link, lam, max_iter, features, label, variance_power, link_power, tol).fit(train)
        mu = F.col("prediction")
        w = irls_weight_expr(family, link or "", mu, link_power, variance_power)
        weight_sum = first.transform(train).agg(F.sum(w)).first()[0]
    reg = lam * n / weight_sum
    return _glm(family, link, reg, max_iter, features, label, variance_power, link_power, tol).fit(train)


def fit_log_least_squares(train: DataFrame, lam: float = 0.0, max_iter: int = 100, tol: float = 1e-10):
    """Least squares with a log link: a gaussian GLM, whose labels may be zero.

    MLlib starts this pair from log(label).  Here reweighting starts from the Poisson fit, and each step is
    MLlib's weighted least squares.  Minimizes (1/2n) sum((y - mu)^2) + lam/2 * sum(w^2).  The returned linear
    model predicts log(mu); ``log_means`` turns that into means.
    """
    model, before = fit_glm(train, "poisson", "log", lam), None
    mean = F.col("prediction")
    for _ in range(max_iter):
        scored = model.transform(train) if before is None else log_means(model, train)
        step = scored.select(
            "features", (mean * mean).alias("weight"), (F.log(mean) + F.col("label") / mean - 1).alias("target"),
            F.pow(F.col("label") - mean, 2).alias("error"),
        )
        w, t = F.col("weight"), F.col("target")
        n, total, first, second, error = step.agg(F.count("*"), F.sum(w), F.sum(w * t), F.sum(w * t * t), F.sum("error")).first()
        loss = error / n + lam * float(sum(x * x for x in model.coefficients.toArray()))
        if before is not None and abs(before - loss) <= tol * abs(loss):
            return model
        # MLlib divides the strength by the target's weighted deviation
        deviation = math.sqrt(max(second / total - (first / total) ** 2, 0.0)) or 1.0
        model, before = LinearRegression(
            labelCol="target", weightCol="weight", regParam=lam * n / total * deviation, standardization=False, solver="normal"
        ).fit(step), loss
    return model


def log_means(model, df: DataFrame) -> DataFrame:
    """Rows with the means that a model of their logarithms predicts."""
    return model.transform(df).withColumn("prediction", F.exp("prediction"))


def coefficient_rows(spark: SparkSession, model, names: Sequence[str], extra: dict[str, float] | None = None,
                     model_name: str | None = None) -> DataFrame:
    """(term, value) rows: one per feature, 'intercept', then any extra named values."""
    weights = [float(x) for x in model.coefficients.toArray()]
    rows = list(zip(names, weights)) + [("intercept", float(model.intercept))]
    rows += list((extra or {}).items())
    if model_name is None:
        return spark.createDataFrame([(t, v) for t, v in rows], "term string, value double")
    return spark.createDataFrame([(model_name, t, v) for t, v in rows], "model string, feature string, weight double")


def rmse(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    """Root mean squared error (one aggregation)."""
    v = predictions.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))).first()[0]
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def accuracy(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    return predictions.agg(F.avg((F.col(label) == F.col(prediction)).cast("double"))).first()[0]


def binary_predictions(model, df: DataFrame) -> DataFrame:
    """Scored rows with p1 = probability of class 1 and prediction = p1 >= 0.5."""
    scored = model.transform(df)
    p1 = to_array("probability")[1]
    return scored.withColumn("p1", p1).withColumn("prediction", (F.col("p1") >= 0.5).cast("double"))


def area_under_roc(scored: DataFrame, label: str = "label", score: str = "p1") -> float:
    """Exact area under the ROC curve (no binning; tied scores count half)."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return ev.evaluate(scored)


def label_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per label: precision, recall, false-positive rate, plus overall accuracy.

    Built from the (label, prediction) confusion counts - a handful of rows - so it is
    one aggregation however large the input.
    """
    conf = scored.groupBy(F.col(label).alias("y"), F.col(prediction).alias("p")).agg(F.count("*").alias("n"))
    rows = conf.collect()
    counts = {(float(r["y"]), float(r["p"])): r["n"] for r in rows}
    labels = sorted({k[0] for k in counts} | {k[1] for k in counts})
    total = sum(counts.values())
    correct = sum(v for (y, p), v in counts.items() if y == p)
    out = []
    for lab in labels:
        tp = counts.get((lab, lab), 0)
        predicted = sum(v for (y, p), v in counts.items() if p == lab)
        actual = sum(v for (y, p), v in counts.items() if y == lab)
        other = total - actual
        fp = predicted - tp
        out.append((lab, tp / predicted if predicted else 0.0, tp / actual if actual else 0.0,
                    fp / other if other else 0.0, correct / total if total else 0.0))
    spark = scored.sparkSession
    return spark.createDataFrame(out, "label double, precision double, recall double, fpr double, accuracy double")


def r2(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    """1 - residual / total sum of squares, in one aggregation."""
    y, p = F.col(label), F.col(prediction)
    row = predictions.agg(
        F.sum(F.pow(y - p, 2)).alias("res"), F.count("*").alias("n"), F.var_pop(y).alias("var")
    ).first()
    return 1.0 - row["res"] / (row["var"] * row["n"])


def deviance(predictions: DataFrame, family: str, variance_power: float = 0.0,
             label: str = "label", prediction: str = "prediction") -> float:
    """Sum of unit deviances of a family at the fitted means."""
    y, mu = F.col(label), F.col(prediction)
    if family == "gaussian":
        unit = F.pow(y - mu, 2)
    elif family == "poisson":
        unit = 2 * (F.when(y > 0, y * F.log(y / mu)).otherwise(F.lit(0.0)) - (y - mu))
    elif family == "gamma":
        unit = 2 * (-F.log(y / mu) + (y - mu) / mu)
    else:
        p = variance_power
        unit = 2 * (F.pow(F.greatest(y, F.lit(0.0)), 2 - p) / ((1 - p) * (2 - p))
                    - y * F.pow(mu, 1 - p) / (1 - p) + F.pow(mu, 2 - p) / (2 - p))
    return float(predictions.agg(F.sum(unit)).first()[0])


def binomial_deviance(predictions: DataFrame, trials: str, label: str = "label", prediction: str = "prediction") -> float | None:
    """Deviance per trial of fitted shares; ``label`` is the observed share of ``trials``."""
    s, p, n = F.col(label), F.col(prediction), F.col(trials)
    part = lambda seen, fitted: F.when(seen > 0, seen * F.log(seen / fitted)).otherwise(0.0)
    return predictions.agg(2 * F.sum(n * (part(s, p) + part(1 - s, 1 - p))) / F.sum(n)).first()[0]


def logistic_objective(model: LogisticRegressionModel, df: DataFrame, reg: float, alpha: float, label: str = "label") -> float:
    """Mean log-loss plus the elastic-net penalty on the weights as they are."""
    margin = to_array("rawPrediction")[1] * (2 * F.col(label) - 1)
    loss = F.greatest(-margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
    w = model.coefficients.toArray()
    penalty = reg * (alpha * abs(w).sum() + (1 - alpha) / 2 * (w * w).sum())
    return float(model.transform(df).agg(F.avg(loss)).first()[0] + penalty)


def training_cache(df: DataFrame, rows_per_partition: int = 100_000) -> DataFrame:
    """Cache a training set for an iterative solver, with partitions sized to the data.

    Solvers scan the training rows once per iteration and pay a fixed cost per task, so a
    small set is fastest in one partition (measured: 0.3 s per iteration on eight tiny
    partitions).  The set is cached, counted, and narrowed (without a shuffle) to about
    one partition per ``rows_per_partition`` rows; large sets keep their partitioning.
    """
    cached = df.cache()
    rows = cached.count()
    current = cached.rdd.getNumPartitions()
    wanted = max(1, -(-rows // rows_per_partition))
    if wanted >= current:
        return cached
    narrow = cached.coalesce(wanted).cache()
    narrow.count()
    cached.unpersist()
    return narrow
