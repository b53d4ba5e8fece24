"""Drift, cut-offs, merged sources and patient lists against plain computations."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from screenlab.operators.drift import distribution_shift
from screenlab.operators.split import latest_rows_flag
from screenlab.plans import monitoring, serving
from screenlab.plans.training_sources import merge_training_sources
from tests.compare import assert_same, run_sql

UTC = timezone.utc


def test_drift_equals_sql(spark, sf_small):
    assert_same(monitoring.drift_by_site(spark, sf_small), run_sql(sf_small, "drift_by_site"), ["site_code", "month_start", "column_name"])


def test_drift_of_ties_and_unequal_sites(spark):
    draw = random.Random(1)
    rows = [("alone", 1, float(draw.randint(1, 9))) for _ in range(20)]
    rows += [(draw.choice("aaaaaaaab"), 2, float(draw.randint(1, 4))) for _ in range(300)] + [("c", 2, 9.0), ("d", 2, None)]
    got = {(r.site, r.month): r for r in distribution_shift(spark.createDataFrame(rows, "site string, month int, x double"), "site", "month", ["x"]).collect()}
    assert set(got) == {("alone", 1), ("a", 2), ("b", 2), ("c", 2)} and got["alone", 1].ks_distance == 0
    for (site, month), row in got.items():
        own = [v for s, m, v in rows if (s, m) == (site, month)]
        every = [v for _, m, v in rows if m == month and v is not None]
        distance = max(abs(sum(v <= x for v in own) / len(own) - sum(v <= x for v in every) / len(every)) for x in every)
        assert math.isclose(row.ks_distance, distance, abs_tol=1e-12) and (row.n_values, row.n_pooled) == (len(own), len(every))
        assert row.shifted == (distance * math.sqrt(len(own)) > 1.63)


@pytest.mark.parametrize("days", [1, 30_000])
def test_latest_rows_are_an_exact_fifth(spark, days):
    draw = random.Random(days)
    start = datetime(2020, 1, 1, tzinfo=UTC)
    rows = [(i, start + timedelta(days=draw.randrange(days), microseconds=draw.randrange(2))) for i in draw.sample(range(10**12), 503)]
    flagged = latest_rows_flag(spark.createDataFrame(rows, "id long, at timestamp"), ["at", "id"], 0.2)
    got = {r.id for r in flagged.where("is_test").collect()}
    assert got == {i for i, _ in sorted(rows, key=lambda r: (r[1], r[0]))[-101:]}
    assert latest_rows_flag(flagged.drop("is_test").limit(0), ["at", "id"], 0.2).count() == 0


def test_thresholds_at_exact_boundaries(spark):
    values = [k / 100 for k in range(101)]
    values += [math.nextafter(v, d) for v in values for d in (0, 1)] + [0.123, 0.999]
    rows = [(p, i % 2) for i, p in enumerate(values)]
    got = {r.threshold_pct: r for r in monitoring.threshold_counts(spark.createDataFrame(rows, "p double, y int"), "p", "y").collect()}
    assert sorted(got) == list(range(101))
    for pct, row in got.items():
        tp, fp = (sum(p > pct / 100 and y == label for p, y in rows) for label in (1, 0))
        ones = sum(y for _, y in rows)
        assert (row.tp, row.fp, row.fn, row.tn) == (tp, fp, ones - tp, len(rows) - ones - fp)
        assert math.isclose(row.sensitivity, tp / ones) and math.isclose(row.specificity, row.tn / (len(rows) - ones))


def test_thresholds_agree_with_the_served_model(spark, sf_small):
    counts = {r.threshold_pct: r for r in monitoring.decision_thresholds(spark, sf_small).collect()}
    model, _ = serving.load_served(spark, sf_small)
    spec = serving.served_spec(spark, sf_small)
    test = monitoring.split_flag(monitoring.feature_rows(spark, sf_small), "screening_id", int(spec.split_seed)).where("is_test")
    pairs = [(r.outcome, r.prediction) for r in model.transform(test, ["outcome"]).collect()]
    half = counts[50]
    assert [half.tp, half.fp, half.fn, half.tn] == [pairs.count(p) for p in ((1, 1), (0, 1), (1, 0), (0, 0))]
    assert (counts[100].tp, counts[100].fp) == (0, 0)


def test_patient_register(spark, sf_small):
    got = serving.patient_risk_register(spark, sf_small).toPandas().set_index("patient_id")
    current = monitoring.current_screenings(spark, sf_small)
    rules = monitoring.load_rules(spark, sf_small)
    rows = monitoring.zero_to_null(current, rules).toPandas().sort_values(["recorded_at", "screening_id"])
    assert got.n_screenings.sum() == len(rows) and set(got.prediction) <= {0, 1}
    want = rows.groupby("patient_id")[["glucose", "insulin", "bmi", "age", "outcome"]].last()
    pd.testing.assert_frame_equal(got[want.columns].sort_index().astype(float), want.sort_index().astype(float), check_names=False)
    single = serving.predict_batch(spark, sf_small).toPandas().merge(rows[["screening_id", "patient_id"]]).set_index("patient_id")
    once = got.index[got.n_screenings == 1]
    assert len(once) and (got.prediction[once] == single.prediction[once]).all()


def test_latest_known_value_at_equal_times(spark):
    at = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(1, 5, at, 10), (1, 7, at, 20), (1, 9, at, None), (2, 1, at, None)]
    frame = spark.createDataFrame(rows, "patient_id long, screening_id long, recorded_at timestamp, glucose int")
    assert {r.patient_id: (r.n_screenings, r.glucose) for r in serving.latest_known(frame, ["glucose"]).collect()} == {1: (3, 20), 2: (1, None)}


def test_serving_skew(spark, sf_small):
    from screenlab.plans.requests import coerce_inputs
    typed = coerce_inputs(spark, sf_small).where("error is null").toPandas()
    replaced = typed[["glucose", "insulin", "bmi", "age"]].isin([0]) | typed[["glucose", "insulin", "bmi", "age"]].isna()
    got = monitoring.serving_skew(spark, sf_small).toPandas().set_index("channel")
    assert got.n_requests.to_dict() == typed.groupby("channel").size().to_dict()
    assert got.n_incomplete.to_dict() == replaced.any(axis=1).groupby(typed.channel).sum().to_dict()
    assert (got.n_to_positive + got.n_to_negative <= got.n_incomplete).all()
    model, fills = serving.load_served(spark, sf_small)
    cleaned = typed.assign(**{f: typed[f].astype(float).mask(replaced[f], fills.values[f]) for f in replaced})
    changes = [model.transform(spark.createDataFrame(t[["request_id", "channel", *replaced]]), ["request_id", "channel"]).toPandas()
               for t in (typed, cleaned)]
    both = changes[0].merge(changes[1], on=["request_id", "channel"])
    assert got.n_to_positive.sum() == (both.prediction_x < both.prediction_y).sum()
    assert got.n_to_negative.sum() == (both.prediction_x > both.prediction_y).sum()


def test_backtest(spark, sf_small):
    got = monitoring.backtest_served_model(spark, sf_small).toPandas()
    rows = monitoring.current_screenings(spark, sf_small).where("outcome is not null").toPandas().sort_values(["recorded_at", "screening_id"])
    newest = rows.tail(math.ceil(len(rows) / 5))
    months = newest.groupby(newest.recorded_at.dt.strftime("%Y-%m-01")).outcome.agg(["size", "sum"])
    assert {str(r.month_start): (r.n_rows, r.n_positive) for r in got.itertuples()} == {m: tuple(v) for m, v in zip(months.index, months.values)}
    assert (got.n_hits <= got[["n_positive", "n_predicted"]].min(axis=1)).all() and got.accuracy.between(0, 1).all()
    assert (got.accuracy * got.n_rows).sum() / len(newest) > 0.5


def test_next_outcomes_equal_a_plain_search(spark):
    draw = random.Random(4)
    at = lambda: datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=draw.randrange(60))
    visits = [(i, draw.choice([1, 2, 3, None]), at(), draw.choice([0, 1, None])) for i in range(120)]
    scores = [(i, draw.choice([1, 2, 3, 4, None]), at()) for i in range(200)]
    got = monitoring.next_outcomes(spark.createDataFrame(scores, "request_id long, patient_id long, received_at timestamp"),
                                   spark.createDataFrame(visits, "screening_id long, patient_id long, recorded_at timestamp, y int"), "y")
    want = {}
    for request, patient, received in scores:
        after = [(when, i, y) for i, p, when, y in visits if p == patient is not None and y is not None and when > received]
        want[request] = min(after)[2] if after else None
    assert {r.request_id: r.followed for r in got.collect()} == want
