"""Small hand-computed cases for quantiles, fills, histograms, reports and CSV."""

from __future__ import annotations

import os
import tempfile
from screenlab.operators.impute import FillValues
from screenlab.operators.profile import describe_table, histogram


def test_quartiles_and_median_fill(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    row = describe_table(df, ["x"]).first()
    assert row["count"] == 4 and (row.q25, row.q50, row.q75) == (1.75, 2.5, 4.75)
    fills = FillValues.fit(df, ["x"], {"x": "median"})
    assert fills.values == {"x": 2.5}
    assert sorted(r.x for r in fills.transform(df).collect()) == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_all_missing_and_constant_columns(spark):
    df = spark.createDataFrame([(None, 4.0), (None, 4.0)], "a double, b double")
    d = {r.column_name: r for r in describe_table(df, ["a", "b"]).collect()}
    assert d["a"]["count"] == 0 and d["a"].mean is None and d["a"].q50 is None
    assert d["b"].std == 0.0 and d["b"].q25 == 4.0
    h = histogram(df, ["a", "b"]).collect()
    assert {r.column_name for r in h} == {"b"} and sum(r.n for r in h) == 2
    assert [r.n for r in sorted(h, key=lambda r: r.bin)][5] == 2        # centred in [3.5, 4.5]


def test_histogram_of_zero_to_ten(spark):
    df = spark.createDataFrame([(x,) for x in range(11)], "x int")
    counts = [r.n for r in sorted(histogram(df, ["x"]).collect(), key=lambda r: r.bin)]
    assert counts == [1] * 9 + [2]
