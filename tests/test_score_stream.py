"""Request scoring as a stream: re-deliveries across batches, restarts, batch equality."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from screenlab.ml.boosting import BoostParams, fit_boosted_trees
from screenlab.operators.impute import FillValues
from screenlab.plans import serving
from screenlab.plans.prepare import feature_rows
from screenlab.session import write_text
from screenlab.streaming import jobs


def _small_served_model(spark, folder):
    rows = feature_rows(spark, folder)
    model = fit_boosted_trees(rows, ["glucose", "insulin", "bmi", "age"], "outcome", BoostParams(rounds=3))
    path = tempfile.mkdtemp(prefix="served-")
    model.save(spark, path)
    FillValues({"glucose": 120.0, "insulin": 100.0, "bmi": 30.0, "age": 30.0}).save(spark, path)
    write_text(spark, path + "/spec.json", "{}")
    return path


def test_score_stream_restart_and_dedup(spark, sf_small):
    model_dir = _small_served_model(spark, sf_small)
    tables = tempfile.mkdtemp(prefix="tables-")
    src = spark.read.parquet(f"{sf_small}/score_requests.parquet")
    folder = os.path.join(tables, "score_requests.parquet")
    first = src.where(F.pmod(F.col("request_id"), F.lit(2)) == 0)
    first.coalesce(1).write.parquet(folder)
    work = tempfile.mkdtemp(prefix="stream-")
    jobs.score_requests_stream(spark, tables, work_dir=work, model_dir=model_dir)
    src.coalesce(1).write.mode("append").parquet(folder)          # everything again, re-deliveries included
    out = jobs.score_requests_stream(spark, tables, work_dir=work, model_dir=model_dir)
    assert out.count() == out.select("request_id").distinct().count()
    batch = serving.score_requests_batch(spark, sf_small, model_dir=model_dir)
    assert out.exceptAll(batch).count() == 0 and batch.exceptAll(out).count() == 0
