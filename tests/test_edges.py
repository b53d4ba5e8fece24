"""Values at the edge of what the jobs accept, and laws of the request and CSV jobs."""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import functions as F

from screenlab.functions.requests import coerced_columns, parse_body
from screenlab.ml.boosting import BoostParams, fit_boosted_trees, first_split
from screenlab.operators.association import right_closed_bin
from screenlab.plans.curation import curate_screenings
from screenlab.plans.requests import coerce_inputs, score_latency_summary


def test_no_request_body_stops_the_job(spark):
    # Made-up bodies: half a surrogate pair, deep nesting, a no-break space.
    deep = "[" * 900 + "1.50" + "]" * 900
    bodies = [r'{"glucose": "\ud800", "insulin": 1, "bmi": 2, "age": 3}',
              '{"glucose": %s, "insulin": {"a": [1.0, "x"], "b": null}, "bmi": 2, "age": 3}' % deep,
              json.dumps({"glucose": " 88 ", "insulin": "1", "bmi": 2, "age": "3"}), "[" * 100_000]
    frame = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    rows = frame.withColumn("_body", parse_body("body")).select(
        "i", "_body", F.struct(*[c.alias(n) for n, c in coerced_columns().items()]).alias("values")).orderBy("i").collect()
    assert rows[0]._body.glucose.text == "�" and rows[0]["values"].error == "glucose"
    assert rows[1]._body.glucose.text == deep and rows[1]._body.insulin.text == '{"a":[1.0,"x"],"b":null}'
    assert rows[2]["values"].glucose == 88.0 and rows[2]["values"].error is None
    assert not rows[3]._body.ok


def test_the_maximum_lies_in_the_last_bin(spark):
    frame = spark.createDataFrame([(0.0,), (58.941,)], "x double")
    assert max(r[0] for r in frame.select(right_closed_bin("x", 0.0, 58.941)).collect()) == 10


def test_boosting_with_an_unmeasured_feature(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=600)
    rows = [(float(v) if i % 5 else None, None, int(v > 0.2)) for i, v in enumerate(x)]
    frame = spark.createDataFrame(rows, "x double, empty double, y int")
    model = fit_boosted_trees(frame, ["x", "empty"], "y", BoostParams(rounds=3, max_depth=3))
    assert all(f != 1 for tree in model.trees for f in tree.feature)
    scored = model.transform(frame, ["x", "y"]).where("x is not null").collect()
    assert sum(r.prediction == r.y for r in scored) / len(scored) > 0.95


def test_unsplit_leaf_keeps_the_best_gain(spark):
    frame = spark.createDataFrame([(1.0, 0), (2.0, 1), (3.0, 0), (4.0, 1)] * 5, "x double, y int")
    row = first_split(frame, ["x"], "y", BoostParams(gamma=1e9)).first()
    assert row.feature is None and row.gain is not None and math.isfinite(row.gain)


def test_two_feeds_in_one_store(spark, sf_small, tmp_path):
    source = spark.read.parquet(f"{sf_small}/screenings.parquet")
    for part in (0, 1):
        source.where(F.col("screening_id") % 2 == part).write.parquet(f"{tmp_path}/{part}/screenings.parquet")
        rows = curate_screenings(spark, f"{tmp_path}/{part}", f"{tmp_path}/store")
    assert rows.count() == source.select("screening_id").distinct().count()


def test_latency_equals_a_plain_search(spark, sf_small):
    patients = {r.request_id: r.patient_id for r in spark.read.parquet(f"{sf_small}/request_patients.parquet").collect()}
    visits: dict[int, list] = {}
    for r in curate_screenings(spark, sf_small).collect():
        visits.setdefault(r.patient_id, []).append(r.recorded_at)
    good = {r.request_id for r in coerce_inputs(spark, sf_small).where("error is null").collect()}
    want: dict[tuple, list] = {}
    for r in spark.read.parquet(f"{sf_small}/score_requests.parquet").dropDuplicates(["request_id"]).collect():
        if r.request_id in good:
            before = [v for v in visits.get(patients.get(r.request_id), []) if v <= r.received_at]
            delay = (r.received_at - max(before)).total_seconds() if before else None
            want.setdefault((r.channel, r.received_at.date()), []).append(delay)
    got = {(r.channel, r.day): r for r in score_latency_summary(spark, sf_small).collect()}
    assert got.keys() == want.keys()
    for key, delays in want.items():
        known = [d for d in delays if d is not None]
        assert (got[key].n_scores, got[key].n_matched) == (len(delays), len(known))
        if known:
            assert np.allclose([got[key].mean_delay, got[key].median_delay, got[key].p95_delay, got[key].max_delay],
                               [np.mean(known), np.median(known), np.quantile(known, 0.95), max(known)])
