"""Model-input tables, naive Bayes and hold-out metrics against DuckDB SQL."""

from __future__ import annotations

import pytest
from tests.compare import assert_same, run_sql


def test_boosting_first_split_matches_sql(spark, sf_small):
    from screenlab.plans import modeling as m
    assert_same(m.boosting_first_split(spark, sf_small), run_sql(sf_small, "boosting_first_split"), ["feature"],
                rtol=1e-7, atol=1e-9)


def test_first_split_hand_sized(spark):
    from screenlab.ml.boosting import BoostParams, first_split
    # x = 1..20, label x > 10: split between 10 and 11, gain 9.841429, leaves -/+0.355714.
    df = spark.createDataFrame([(float(x), int(x > 10)) for x in range(1, 21)], "x double, y int")
    row = first_split(df, ["x"], "y", BoostParams(gamma=5.0, alpha=0.85)).first()
    assert row.feature == "x" and row.threshold == 10.5
    assert abs(row.gain - 9.841429) < 1e-6
    assert abs(row.left_leaf + 0.355714) < 1e-6 and abs(row.right_leaf - 0.355714) < 1e-6
    # x = 1..10, label x > 5: best gain 2.42 < gamma, so no split.
    df2 = spark.createDataFrame([(float(x), int(x > 5)) for x in range(1, 11)], "x double, y int")
    row2 = first_split(df2, ["x"], "y", BoostParams(gamma=5.0, alpha=0.85)).first()
    assert row2.feature is None and row2.threshold is None and row2.right_leaf is None
