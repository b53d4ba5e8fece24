"""Scoring-request bodies: field extraction, coercion and form normalisation.

A body is a JSON object carrying ``glucose``, ``insulin``, ``bmi`` and
``age``.  :func:`parse_body` reads each field's JSON kind and its text (a
string's content, a number's literal exactly as written, compact JSON for an
array or object), and the number that it stands for.  Spark's own JSON functions
re-serialise numbers (``1.50`` becomes ``1.5``), so this one step is a vectorised
pandas UDF over Arrow batches.  What follows are short column expressions.
"""

from __future__ import annotations

import json
import math
import re
from decimal import ROUND_HALF_UP, Context, Decimal

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

FIELDS = ["glucose", "insulin", "bmi", "age"]

_FIELD_TYPE = T.StructType([T.StructField(name, T.StringType()) for name in ("kind", "text", "number")])
BODY_TYPE = T.StructType([T.StructField("ok", T.BooleanType()), T.StructField("error", T.StringType())]
                         + [T.StructField(f, _FIELD_TYPE) for f in FIELDS])

# Numeric text: optional sign, digits with single underscores between them,
# optional fraction, optional exponent.
_DIGITS = r"[0-9](?:_?[0-9])*"
DECIMAL_PATTERN = re.compile(rf"[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?")
SPECIAL_PATTERN = re.compile(r"[+-]?(?:nan|inf|infinity)", re.IGNORECASE | re.ASCII)
INTEGER_PATTERN = re.compile(rf"[+-]?{_DIGITS}")
JSON_INTEGER_PATTERN = re.compile(r"-?[0-9]+")
INT_MIN, INT_MAX = -2147483648, 2147483647


_SURROGATE = re.compile("[\ud800-\udfff]")


class _Number(str):
    """A JSON number kept as the literal text it was written with."""


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


_DECODER = json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)


def _compact(value) -> str:
    """Compact JSON; numbers keep their literals, and depth costs no recursion."""
    out, waiting = [], [value]
    while waiting:
        v = waiting.pop()
        if isinstance(v, _Markup):
            out.append(v.text)
        elif isinstance(v, _Number):
            out.append(str(v))
        elif isinstance(v, list):
            parts = [x for item in v for x in (_Markup(","), item)][1:]
            waiting += [_Markup("]"), *reversed(parts), _Markup("[")]
        elif isinstance(v, dict):
            parts = [x for k, item in v.items() for x in (_Markup(","), k, _Markup(":"), item)][1:]
            waiting += [_Markup("}"), *reversed(parts), _Markup("{")]
        else:
            out.append(json.dumps(v, ensure_ascii=False))
    return "".join(out)


class _Markup:
    """A bracket, comma or colon between values."""

    def __init__(self, text: str):
        self.text = text


def _valid(text: str) -> str:
    """Half of a surrogate pair is no character; it becomes U+FFFD."""
    return _SURROGATE.sub("\ufffd", text)


def _field(obj: dict, name: str):
    if name not in obj:
        return {"kind": "missing", "text": None}
    v = obj[name]
    if v is None:
        return {"kind": "null", "text": None}
    if isinstance(v, _Number):
        return {"kind": "number", "text": str(v)}
    if isinstance(v, str):
        return {"kind": "string", "text": _valid(v)}
    if isinstance(v, bool):
        return {"kind": "boolean", "text": "true" if v else "false"}
    return {"kind": "array" if isinstance(v, list) else "object", "text": _valid(_compact(v))}


def _decimal_text(kind: str, text: str | None) -> str | None:
    """A JSON number, or a string holding a decimal, nan or inf(inity), as text that
    casts to DOUBLE; None when the value is not acceptable."""
    if kind == "number":
        return text
    bare = text.strip() if kind == "string" else ""
    if DECIMAL_PATTERN.fullmatch(bare):
        return bare.replace("_", "")
    if SPECIAL_PATTERN.fullmatch(bare):
        return "NaN" if bare.lower().endswith("nan") else "-Infinity" if bare.startswith("-") else "Infinity"
    return None


def _whole_text(kind: str, text: str | None) -> str | None:
    """A JSON integer, a JSON number truncated toward zero, or a string of digits,
    as text that casts to INT; None when not acceptable or outside INT."""
    bare = text.strip() if kind == "string" else text
    if kind == "number" and not JSON_INTEGER_PATTERN.fullmatch(text):
        value = float(text)
    elif kind == "number" or (kind == "string" and INTEGER_PATTERN.fullmatch(bare)):
        value = Decimal(bare)
    else:
        return None
    return str(int(value)) if INT_MIN - 1 < value < INT_MAX + 1 else None


def parse_body_text(body: str | None) -> dict:
    """Parse one body; ``ok`` is false unless it is a JSON object.  ``error`` names the
    first field without an acceptable number."""
    empty = {"ok": False, "error": "body", **{f: {"kind": "missing", "text": None, "number": None} for f in FIELDS}}
    if body is None:
        return empty
    try:
        obj = _DECODER.decode(body)
    except (ValueError, RecursionError):
        return empty
    if not isinstance(obj, dict):
        return empty
    fields = {f: _field(obj, f) for f in FIELDS}
    for f, field in fields.items():
        field["number"] = (_whole_text if f == "age" else _decimal_text)(field["kind"], field["text"])
    return {"ok": True, "error": next((f for f in FIELDS if fields[f]["number"] is None), None), **fields}


@pandas_udf(BODY_TYPE)
def parse_body(bodies: pd.Series) -> pd.DataFrame:
    parsed = [parse_body_text(b) for b in bodies]
    out = {"ok": [p["ok"] for p in parsed], "error": pd.Series([p["error"] for p in parsed], dtype=object)}
    for f in FIELDS:
        out[f] = [p[f] for p in parsed]
    return pd.DataFrame(out)


def coerced_columns(parsed: str = "_body") -> dict[str, F.Column]:
    """Coerced values and the first failing field, from a parsed body struct."""
    p = F.col(parsed)
    out = {f: F.when(p["error"].isNull(), p[f]["number"].try_cast("int" if f == "age" else "double")) for f in FIELDS}
    return out | {"error": p["error"]}


# Leading white space as the browser's number parsing skips it.
_JS_SPACE = r"[\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]*"
_JS_FLOAT_PREFIX = rf"^{_JS_SPACE}([+-]?(?:Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?))"
_JS_INT_PREFIX = rf"^{_JS_SPACE}([+-]?[0-9]+)"


_ONE_DECIMAL, _ALL_DIGITS = Decimal("0.1"), Context(prec=400)


@pandas_udf(T.StringType())
def _one_decimal(values: pd.Series) -> pd.Series:
    """Each number's exact binary value rounded to one decimal, halves away from
    zero, with all its digits and exactly one decimal."""
    def written(v: float) -> str | None:
        if math.isnan(v):
            return None
        sign = "-" if v < 0 else ""
        if math.isinf(v):
            return f"{sign}Infinity"
        return f"{sign}{Decimal(abs(v)).quantize(_ONE_DECIMAL, ROUND_HALF_UP, _ALL_DIGITS):f}"

    return pd.Series([written(v) for v in values.astype(float).tolist()], dtype=object)


def normalize_float_text(text: F.Column) -> F.Column:
    """Browser-style lenient parse of a decimal prefix, written with one decimal."""
    t = F.coalesce(text, F.lit(""))
    prefix = F.regexp_extract(t, _JS_FLOAT_PREFIX, 1)
    return F.when(prefix == "", F.lit("NaN")).otherwise(_one_decimal(prefix.try_cast("double")))


def normalize_int_text(text: F.Column) -> F.Column:
    """Browser-style lenient parse of an integer prefix; NULL without digits
    or outside INT."""
    t = F.coalesce(text, F.lit(""))
    prefix = F.regexp_extract(t, _JS_INT_PREFIX, 1)
    return F.when(prefix != "", prefix.try_cast("int"))
