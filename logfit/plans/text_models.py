"""Text classification: tokens -> hashed term counts -> logistic regression, as one pipeline.

The fitted ``PipelineModel`` holds every stage, so new text is scored by exactly the
stages fitted on the training texts, and the model can be saved and reloaded unchanged.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfit.operators import models
from logfit.operators.vectors import to_array
from logfit.plans.text_prep import NUM_FEATURES, distinct_samples
from logfit.session import shared_scratch
from logfit.sources.model_store import load_model, save_model

STRENGTH = 0.001
ITERATIONS = 10


def text_pipeline() -> Pipeline:
    return Pipeline(stages=[
        Tokenizer(inputCol="text", outputCol="tokens"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES),
        LogisticRegression(featuresCol="tf", labelCol="label", regParam=STRENGTH, maxIter=ITERATIONS),
    ])


def labelled_and_new(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    docs = distinct_samples(spark, data_dir).where(F.col("text").isNotNull())
    return docs.where(F.col("label").isNotNull()), docs.where(F.col("label").isNull()).select("doc_id", "text")


def score(model: PipelineModel, new: DataFrame, out: str = "probability") -> DataFrame:
    scored = model.transform(new)
    return scored.select("doc_id", to_array("probability")[1].alias(out))


def fit_text_classifier(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    train, new = labelled_and_new(spark, data_dir)
    train = models.training_cache(train)
    try:
        model = text_pipeline().fit(train)
    finally:
        train.unpersist()
    return model, new


def text_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled texts, score every unlabelled text once per doc_id."""
    model, new = fit_text_classifier(spark, data_dir)
    s = score(model, new)
    return s.withColumn("prediction", (F.col("probability") >= 0.5).cast("double"))


def save_text_classifier(spark: SparkSession, data_dir: str, model_dir: str) -> tuple[PipelineModel, DataFrame]:
    """Fit the classifier and save it as the latest one of ``model_dir``; returns it with the texts to score."""
    model, new = fit_text_classifier(spark, data_dir)
    save_model(model, spark, model_dir)
    return model, new


def text_model_persist(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Save the fitted pipeline, reload it without refitting, and score with both copies.

    ``model_dir`` keeps the model for later jobs; a later run with the same folder replaces it.
    """
    model_dir = model_dir or shared_scratch(spark, "text-model")
    model, new = save_text_classifier(spark, data_dir, model_dir)
    before = score(model, new, "probability_saved")
    after = score(load_model(spark, model_dir), new, "probability_loaded")
    return before.join(after, "doc_id")
