"""Texts scored as a stream get the scores of the batch job, through restarts, by a model that another process saved."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from logfit.plans.text_models import score, text_classifier_job, text_model_persist
from logfit.sources.model_store import latest_model, load_model, save_model
from logfit.streaming.texts import read_scores, start_scoring, text_stream


def test_restarted_stream_equals_batch_scores(spark, sf0001, tmp_path):
    model, landing, out, checkpoint = (str(tmp_path / name) for name in ("model", "landing", "scores", "checkpoint"))
    persisted = text_model_persist(spark, sf0001, model).collect()
    assert all(r["probability_saved"] == r["probability_loaded"] for r in persisted)
    rows = spark.read.parquet(os.path.join(sf0001, "text_samples.parquet"))
    rows = rows.unionByName(rows.where("doc_id % 3 = 0"))  # arrive again
    for wave in range(3):
        rows.where(F.pmod(F.hash("doc_id", F.rand(1)), F.lit(3)) == wave).repartition(3).write.mode("append").parquet(landing)
        query = start_scoring(spark, text_stream(spark, landing, files_per_batch=1), model, out, checkpoint, until_caught_up=wave == 2)
        if wave == 2:
            query.awaitTermination()
        query.stop()  # the first runs are cut off wherever they are
    found = {r["doc_id"]: r["probability"] for r in read_scores(spark, out).collect()}
    batch = {r["doc_id"]: r["probability"] for r in text_classifier_job(spark, sf0001).collect()}
    assert found == pytest.approx(batch, abs=1e-6)
    assert {r["doc_id"]: r["probability_saved"] for r in persisted} == pytest.approx(batch, abs=1e-6)


def test_unfinished_saves_are_never_loaded(spark, sf0001, tmp_path):
    folder = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        load_model(spark, folder)
    text_model_persist(spark, sf0001, folder)
    first = latest_model(spark, folder)
    os.makedirs(os.path.join(folder, "model-broken-off", "metadata"))
    assert latest_model(spark, folder) == first
    save_model(load_model(spark, folder), spark, folder)
    assert latest_model(spark, folder)[0] == first[0] + 1

    script = (
        "import sys; from pyspark.sql import SparkSession; from logfit.sources.model_store import load_model\n"
        "from logfit.plans.text_models import score\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "texts = spark.createDataFrame([(1, 'spark shuffle partition'), (2, '')], 'doc_id long, text string')\n"
        "print([r['probability'] for r in score(load_model(spark, sys.argv[1]), texts).orderBy('doc_id').collect()])\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    there = subprocess.run([sys.executable, "-c", script, folder], cwd=root, capture_output=True, text=True, check=True).stdout
    texts = spark.createDataFrame([(1, "spark shuffle partition"), (2, "")], "doc_id long, text string")
    assert json.loads(there.strip().splitlines()[-1]) == [r["probability"] for r in score(load_model(spark, folder), texts).orderBy("doc_id").collect()]
