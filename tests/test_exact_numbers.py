"""Numbers that rounding or cancellation would spoil."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenlab.functions.dates import utc_date
from screenlab.functions.requests import normalize_float_text
from screenlab.operators.association import phik_from_chi2
from screenlab.operators.profile import describe
from screenlab.operators.quantiles import exact_quantiles, quantile_col


def test_equal_values_have_no_deviation(spark):
    frame = spark.createDataFrame([(25.9, 1e9), (25.9, 1e9 + 1), (25.9, 1e9 + 2)], "x double, y double")
    assert {r.column_name: r.std for r in describe(frame, ["x", "y"]).collect()} == {"x": 0.0, "y": 1.0}


def test_association_reaches_one_at_the_maximum_only():
    for r, c in ((10, 10), (9, 10), (2, 9), (3, 3)):
        n, top = 10_000, 10_000 * (min(r, c) - 1)
        values = [phik_from_chi2(top * share, n, r, c) for share in (0.0, 0.05, 0.3, 0.6, 0.9, 0.99)]
        assert values == sorted(values) and values[0] == 0 and values[-1] < 1 and len(set(values)) == len(values)
        assert phik_from_chi2(top, n, r, c) == 1.0


def test_large_numbers_keep_all_digits(spark):
    texts = ["123456789012345680000", "1e21", "-9007199254740993", "33.65", "1e400", "abc", "1e300"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(normalize_float_text(F.col("t"))).collect()]
    assert got == ["123456789012345683968.0", f"{10**21}.0", "-9007199254740992.0", "33.6", "Infinity", "NaN", f"{int(1e300)}.0"]


def test_dates_do_not_depend_on_the_session(spark):
    frame = spark.sql("select timestamp_seconds(1704067199) as at")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert str(frame.select(utc_date("at")).first()[0]) == "2023-12-31"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("accuracy", [20, 1000])
def test_bracketed_quantiles_are_exact(spark, accuracy):
    """Groups of 1 to 9,000 values: distinct ones, long ties, and a null group."""
    rng = np.random.default_rng(8)
    groups = {"one": rng.random(1), "two": rng.random(2), "ties": rng.integers(0, 3, 4000).astype(float), "tail": rng.lognormal(0, 3, 9000),
              None: rng.random(500), "alike": np.full(3000, 25.9)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("none", None), ("two", None)]
    probs = [0.0, 0.05, 0.5, 0.95, 1.0]
    got = {r.g: r for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", probs, accuracy).collect()}
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        assert got[g].n == len(values)
        assert np.allclose([got[g][quantile_col(p)] for p in probs], np.quantile(values, probs), rtol=1e-12)
