"""Linear models of sales on advertising spend (TV, radio, newspaper), 60/40 key-hash split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfit.operators import models
from logfit.operators.vectors import assemble
from logfit.plans.ads_prep import FEATURES, LABEL, clean_rows, with_split

RIDGE_STRENGTHS = (0.0, 0.1, 0.2, 0.5)


def _prepared(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    df = with_split(clean_rows(spark, data_dir))
    df = assemble(df, FEATURES).select("features", F.col(LABEL).alias("label"), "split")
    return df.where("split = 'train'"), df.where("split = 'test'")


def _fit_report(spark: SparkSession, data_dir: str, reg: float, alpha: float, r2: bool = False) -> DataFrame:
    train, test = _prepared(spark, data_dir)
    model = models.fit_linear(train, reg=reg, alpha=alpha, solver="normal" if alpha == 0 else "l-bfgs")
    extra = {"test_rmse": models.rmse(model.transform(test))}
    if r2:
        extra["r2_train"] = models.r2(model.transform(train))
    return models.coefficient_rows(spark, model, FEATURES, extra)


def ad_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares with intercept: coefficients, test RMSE and training R^2."""
    return _fit_report(spark, data_dir, 0.0, 0.0, r2=True)


def ad_lasso_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1 fit (strength 0.5) by OWL-QN: which spend channels keep a weight."""
    return _fit_report(spark, data_dir, 0.5, 1.0)


def ad_elastic_net_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixed L1/L2 fit, alpha 0.5 and strength 0.1."""
    return _fit_report(spark, data_dir, 0.1, 0.5)


def ad_sales_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of ridge fits for strengths 0, 0.1, 0.2 and 0.5 on one split.

    The training rows are cached once and released after the four fits.
    """
    train, test = _prepared(spark, data_dir)
    train = models.training_cache(train)
    try:
        rows = []
        for reg in RIDGE_STRENGTHS:
            m = models.fit_linear(train, reg=reg, alpha=0.0, solver="normal")
            w = [float(x) for x in m.coefficients.toArray()]
            rows.append((reg, float(m.intercept), w[0], w[1], w[2], models.rmse(m.transform(test))))
    finally:
        train.unpersist()
    return spark.createDataFrame(
        rows, "reg_param double, intercept double, w_tv double, w_radio double, w_newspaper double, test_rmse double"
    )
