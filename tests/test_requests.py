"""Request parsing, coercion and form normalisation against plain Python."""

from __future__ import annotations

import decimal
import json
import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from screenlab.functions import requests as rq
from screenlab.ml.boosting import BoostedTreesModel, BoostParams
from screenlab.plans import requests as jobs
from screenlab.plans.serving import score_requests

FIELDS = ["glucose", "insulin", "bmi", "age"]


class _Lit(str):
    pass


def _reject(name):
    raise ValueError(name)


def _parse(body):
    try:
        obj = json.loads(body, parse_float=_Lit, parse_int=_Lit, parse_constant=_reject)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _compact(v):
    if isinstance(v, _Lit):
        return str(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, bool):
        return "true" if v else "false"
    if v is None:
        return "null"
    if isinstance(v, list):
        return "[" + ",".join(_compact(x) for x in v) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(x) for k, x in v.items()) + "}"


def _text(obj, f):
    if obj is None or f not in obj or obj[f] is None:
        return None
    v = obj[f]
    if isinstance(v, (str, _Lit)):
        return str(v)
    return _compact(v)


def _coerce_float(v):
    if isinstance(v, _Lit):
        return float(v)
    if isinstance(v, str) and not isinstance(v, _Lit):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def _coerce_int(v):
    try:
        if isinstance(v, _Lit):
            out = int(v) if re.fullmatch(r"-?[0-9]+", v) else int(float(v))
        elif isinstance(v, str):
            out = int(v)
        else:
            return None
    except (ValueError, OverflowError):
        return None
    return out if -2**31 <= out < 2**31 else None


def _expected_coercion(body):
    obj = _parse(body)
    if obj is None:
        return {"glucose": None, "insulin": None, "bmi": None, "age": None, "error": "body"}
    vals = {f: _coerce_float(obj.get(f)) for f in FIELDS[:3]}
    vals["age"] = _coerce_int(obj.get("age"))
    for f in FIELDS:
        if vals[f] is None:
            return {"glucose": None, "insulin": None, "bmi": None, "age": None, "error": f}
    return {**vals, "error": None}


def _js_float_text(text):
    m = re.match(r"^[\s ﻿]*([+-]?(?:Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))", text)
    if not m:
        return "NaN"
    x = float(m.group(1))
    if math.isinf(x):
        return "-Infinity" if x < 0 else "Infinity"
    q = decimal.Decimal(abs(x)).quantize(decimal.Decimal("0.1"), rounding=decimal.ROUND_HALF_UP)
    return ("-" if x < 0 else "") + f"{q:.1f}"


def _js_int(text):
    m = re.match(r"^[\s ﻿]*([+-]?[0-9]+)", text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


@pytest.fixture(scope="module")
def raw_requests(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/score_requests.parquet")
    return df.dropDuplicates(["request_id"]).toPandas().set_index("request_id")


def test_request_fields_match_python(spark, sf_small, raw_requests):
    got = jobs.request_fields(spark, sf_small).toPandas().set_index("request_id")
    assert len(got) == len(raw_requests)
    for rid, row in got.iterrows():
        obj = _parse(raw_requests.loc[rid, "body"])
        assert row["body_ok"] == (obj is not None)
        for f in FIELDS:
            exp = _text(obj, f)
            val = row[f"{f}_text"]
            assert (None if pd.isna(val) else val) == exp, (rid, f)


def test_coerce_inputs_match_python(spark, sf_small, raw_requests):
    got = jobs.coerce_inputs(spark, sf_small).toPandas().set_index("request_id")
    assert len(got) == len(raw_requests)
    for rid, row in got.iterrows():
        exp = _expected_coercion(raw_requests.loc[rid, "body"])
        assert (None if pd.isna(row["error"]) else row["error"]) == exp["error"], rid
        for f in FIELDS:
            a, b = row[f], exp[f]
            if b is None:
                assert pd.isna(a), (rid, f)
            elif isinstance(b, float) and math.isnan(b):
                assert math.isnan(a), (rid, f)
            else:
                assert a == b, (rid, f, a, b)


def test_normalize_form_matches_python(spark, sf_small, raw_requests):
    got = jobs.normalize_form(spark, sf_small).toPandas().set_index("request_id")
    forms = raw_requests[raw_requests["channel"] == "text_form"]
    assert len(got) == len(forms)
    for rid, row in got.iterrows():
        obj = _parse(forms.loc[rid, "body"])
        for f in FIELDS[:3]:
            assert row[f] == _js_float_text(_text(obj, f) or ""), (rid, f)
        exp_age = _js_int(_text(obj, "age") or "")
        assert (None if pd.isna(row["age"]) else int(row["age"])) == exp_age, rid


@pytest.mark.parametrize("text,expected", [("1.45", "1.4"), ("0.25", "0.3"), ("33.6kg", "33.6"),
                                           ("abc", "NaN"), (" 88 ", "88.0"), ("-1.45", "-1.4"),
                                           ("2.675", "2.7"), ("Infinity", "Infinity"), ("", "NaN")])
def test_one_decimal_examples(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(rq.normalize_float_text(F.col("t"))).first()[0] == expected


def test_odd_bodies(spark):
    # Made-up request bodies for the test: numbers as written, nesting, bad JSON.
    bodies = ['{"glucose": 1.50, "insulin": "1_0", "bmi": " nan ", "age": 50.7}',
              '{"glucose": 1, "insulin": 2, "bmi": 3, "age": "4.5"}',
              '{"glucose": [1, 2], "insulin": {"a": 1}}', '{"glucose": 1', '', '[1]',
              '{"Glucose": 5, "glucose": "\\u00e9 "}']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id long, body string")
    out = {r.request_id: r for r in jobs.coerce(df, ["request_id"]).collect()}
    assert out[0].glucose == 1.5 and out[0].insulin == 10.0 and math.isnan(out[0].bmi) and out[0].age == 50
    assert out[1].error == "age"
    assert out[2].error == "glucose"
    assert out[3].error == "body" and out[4].error == "body" and out[5].error == "body"
    assert out[6].error == "glucose"
    p = {r.request_id: r for r in jobs.parsed_requests(df).select("request_id", "_body").collect()}
    assert p[0]._body.glucose.text == "1.50"
    assert p[2]._body.glucose.text == "[1,2]" and p[2]._body.insulin.text == '{"a":1}'
    assert p[6]._body.glucose.text == "é "


def test_plans_mention_each_step_once(spark, sf_small):
    """Spark writes out an expression wherever its column is used; nested ones grow past what it can compile."""
    model = BoostedTreesModel(FIELDS, [[1.0]] * 4, 0.1, [], BoostParams())
    requests = jobs.read_table(spark, sf_small, "score_requests")
    for frame in (score_requests(model, requests), jobs.normalize_form(spark, sf_small)):
        assert len(frame._jdf.queryExecution().optimizedPlan().toString()) < 10_000
    assert score_requests(model, requests).count() == requests.count()


def test_each_distinct_body_is_parsed_once(spark):
    # Made-up requests, one of them delivered twice.
    rows = [(1, "api", '{"glucose": 90, "insulin": 80, "bmi": 30.5, "age": 41}')] * 2 + [(2, "api", "{}")]
    distinct = jobs.distinct_requests(spark.createDataFrame(rows, "request_id long, channel string, body string"))
    coerced = jobs.coerce(distinct, ["request_id"])
    calls = re.findall(r"parse_body\(", coerced._jdf.queryExecution().executedPlan().toString())
    assert len(calls) == 1
    assert sorted(tuple(r) for r in coerced.collect()) == [(1, 90.0, 80.0, 30.5, 41, None), (2, None, None, None, None, "glucose")]
