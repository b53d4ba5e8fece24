"""Sketch quantiles and sketch median fills stay within the stated rank error."""

from __future__ import annotations

from pyspark.sql import functions as F

from screenlab.operators.clean import nan_to_null
from screenlab.plans import profiling
from screenlab.plans.prepare import current_screenings, load_rules

ERR = 0.001


def _rank_ok(values, v, p):
    n = len(values)
    below = sum(1 for x in values if x < v)
    above = sum(1 for x in values if x > v)
    return below <= p * n + ERR * n and above <= (1 - p) * n + ERR * n and v in set(values)


def test_approx_describe_rank_error(spark, sf_mid):
    rules = load_rules(spark, sf_mid)
    cur = nan_to_null(current_screenings(spark, sf_mid, rules.measures).select(*rules.measures), rules.measures)
    data = cur.toPandas()
    for row in profiling.approx_describe(spark, sf_mid).collect():
        vals = [float(x) for x in data[row.column_name].dropna()]
        assert row["count"] == len(vals)
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert _rank_ok(vals, q, p), (row.column_name, p, q)
