"""Comparing a Spark result with a DuckDB result, row by row."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import numpy as np
import pandas as pd

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "screenlab", "plans", "sql")
TABLES = ["screenings", "upload_lines", "score_requests", "model_specs", "column_rules", "sites"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_text(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()


def run_sql(folder: str, name: str) -> pd.DataFrame:
    return duck(folder).execute(sql_text(name)).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, date) and not isinstance(v, datetime):
        return datetime(v.year, v.month, v.day)
    return v


def _close(a, b, rtol: float, atol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and \
            all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    return a == b


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) or isinstance(v, bool)
                 else (1, v) for v in row)


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], rtol: float = 1e-9,
                atol: float = 1e-9) -> None:
    """Same columns, same rows (matched by ``key``), values within tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a = rows_of(got, cols)
    b = rows_of(expected, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    idx = [cols.index(k) for k in key]
    ka = sorted(a, key=lambda r: _sort_key([r[i] for i in idx]))
    kb = sorted(b, key=lambda r: _sort_key([r[i] for i in idx]))
    bad = []
    for ra, rb in zip(ka, kb):
        if not all(_close(x, y, rtol, atol) for x, y in zip(ra, rb)):
            bad.append((ra, rb))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
