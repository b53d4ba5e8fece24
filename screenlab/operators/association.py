"""Binned association between columns: chi-square statistics and phi-K.

Each column is cut into equal-width, right-closed bins over its own range
(a constant column has one bin).  For every column pair, rows missing either
value are dropped and the occupied bins form an r x c table.  All pairs are
counted in one pass: each row emits one (pair, bin_x, bin_y) entry per pair
and a partial aggregate reduces them map-side, so the shuffled table has at
most pairs x bins^2 rows whatever the data size.

Pearson's chi-square uses ``n * (sum O^2 / (R_i C_j) - 1)`` over the occupied
cells, which equals the full-table statistic with empty cells included.

phi-K (Baak et al., 2020) maps chi-square to a correlation in [0, 1]: 0 at or
below the noise pedestal ``(r-1)(c-1)``, 1 at the maximum ``n (min(r,c)-1)``,
and in between the correlation ``rho`` of a standard bivariate normal whose
r x c binned chi-square, rescaled to that span, equals the observed one.
Only the per-pair summary (one row per pair) reaches that step, which runs
as a grouped pandas function.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINS = 10


def bin_ranges(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
                 *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def right_closed_bin(col: str, lo: float | None, hi: float | None, bins: int = BINS) -> F.Column:
    x = F.col(col).cast("double")
    if lo is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(1))
    b = F.ceil(F.lit(float(bins)) * (x - F.lit(lo)) / F.lit(hi - lo))
    return F.when(x.isNotNull(), F.least(F.lit(bins), F.greatest(F.lit(1), b)).cast("int"))


def chi2_pairs(df: DataFrame, cols: list[str], bins: int = BINS) -> DataFrame:
    """One row per ordered pair (col_x before col_y): n, r, c, chi2, pedestal, chi2_max."""
    ranges = bin_ranges(df, cols)
    binned = df.select(*[right_closed_bin(c, *ranges[c], bins).alias(c) for c in cols])
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    entries = F.array(*[F.struct(F.lit(p).alias("pair"), F.col(cols[i]).alias("bx"), F.col(cols[j]).alias("by"))
                        for p, (i, j) in enumerate(pairs)])
    cells = (binned.select(F.explode(entries).alias("e")).select("e.*")
             .where(F.col("bx").isNotNull() & F.col("by").isNotNull())
             .groupBy("pair", "bx", "by").agg(F.count(F.lit(1)).cast("double").alias("o")))
    per_pair = Window.partitionBy("pair")
    stats = (cells
             .withColumn("rt", F.sum("o").over(Window.partitionBy("pair", "bx")))
             .withColumn("ct", F.sum("o").over(Window.partitionBy("pair", "by")))
             .groupBy("pair").agg(F.sum("o").alias("n"),
                                  F.sum(F.col("o") * F.col("o") / (F.col("rt") * F.col("ct"))).alias("s"),
                                  F.countDistinct("bx").alias("r"), F.countDistinct("by").alias("c")))
    spark = df.sparkSession
    names = spark.createDataFrame([(p, cols[i], cols[j]) for p, (i, j) in enumerate(pairs)],
                                  "pair int, col_x string, col_y string")
    j = names.join(stats, "pair", "left")
    has = F.col("n").isNotNull() & (F.col("n") > 0)
    r = F.when(has, F.col("r")).otherwise(F.lit(0)).cast("int")
    c = F.when(has, F.col("c")).otherwise(F.lit(0)).cast("int")
    return j.select(
        "col_x", "col_y", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), r.alias("r"), c.alias("c"),
        F.when(has, F.col("n") * (F.col("s") - 1)).alias("chi2"),
        F.when(has, (r - 1) * (c - 1)).cast("bigint").alias("pedestal"),
        F.when(has, F.col("n") * (F.least(r, c) - 1)).cast("double").alias("chi2_max")).orderBy("pair")


# -- phi-K from a chi-square summary -----------------------------------------

_GL_NODES, _GL_WEIGHTS = np.polynomial.legendre.leggauss(48)
_erf = np.frompyfunc(math.erf, 1, 1)


def _phi(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + _erf(np.asarray(x, dtype=float) / math.sqrt(2.0)).astype(float))


def _bvn_cdf(h: np.ndarray, k: np.ndarray, rho: float) -> np.ndarray:
    """P(X <= h, Y <= k) for a standard bivariate normal: the density integrated over the
    correlation sin(t), for t from 0 on, which stays smooth up to a correlation of 1."""
    if rho >= 1.0:
        return _phi(np.minimum(h, k))
    top = math.asin(rho)
    t, w = 0.5 * top * (_GL_NODES + 1.0), 0.5 * top * _GL_WEIGHTS
    hh, kk = h[..., None], k[..., None]
    density = np.exp(-(hh * hh - 2.0 * np.sin(t) * hh * kk + kk * kk) / (2.0 * np.cos(t) ** 2)) / (2.0 * math.pi)
    return _phi(h) * _phi(k) + (density * w).sum(axis=-1)


def _binned_chi2(rho: float, r: int, c: int, n: float) -> float:
    ex = np.linspace(-5.0, 5.0, r + 1)
    ey = np.linspace(-5.0, 5.0, c + 1)
    ex[0], ex[-1], ey[0], ey[-1] = -8.0, 8.0, -8.0, 8.0
    hx, ky = np.meshgrid(ex, ey, indexing="ij")
    cdf = _bvn_cdf(hx, ky, rho)
    p = cdf[1:, 1:] - cdf[:-1, 1:] - cdf[1:, :-1] + cdf[:-1, :-1]
    p = np.clip(p, 0.0, None)
    a, b = p.sum(axis=1), p.sum(axis=0)
    e = np.outer(a, b)
    ok = e > 0
    return float(n * (((p - e) ** 2)[ok] / e[ok]).sum())


def phik_from_chi2(chi2: float | None, n: float, r: int, c: int) -> float | None:
    if chi2 is None or n is None or n <= 0 or r < 2 or c < 2:
        return None
    pedestal = (r - 1) * (c - 1)
    chi2_max = n * (min(r, c) - 1)
    if chi2 <= pedestal:
        return 0.0
    if chi2 >= chi2_max:
        return 1.0

    # With unequal bins even a correlation of 1 stays below the theoretical maximum.
    highest = _binned_chi2(1.0, r, c, n)

    def scaled(rho: float) -> float:
        return pedestal + (chi2_max - pedestal) * _binned_chi2(rho, r, c, n) / highest

    lo, hi = 0.0, 1.0
    for _ in range(60):
        mid = 0.5 * (lo + hi)
        if scaled(mid) < chi2:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


PHIK_SCHEMA = T.StructType([T.StructField("col_x", T.StringType()), T.StructField("col_y", T.StringType()),
                            T.StructField("phik", T.DoubleType())])


def _phik_group(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for row in pdf.itertuples(index=False):
        out.append((row.col_x, row.col_y,
                    phik_from_chi2(None if pd.isna(row.chi2) else float(row.chi2), float(row.n), int(row.r), int(row.c))))
    return pd.DataFrame(out, columns=["col_x", "col_y", "phik"])


def phik_matrix(chi2: DataFrame, cols: list[str]) -> DataFrame:
    """phi-K for every ordered pair of ``cols`` (both orders, diagonal 1)."""
    upper = chi2.groupBy("col_x", "col_y").applyInPandas(_phik_group, PHIK_SCHEMA)
    lower = upper.select(F.col("col_y").alias("col_x"), F.col("col_x").alias("col_y"), "phik")
    spark = chi2.sparkSession
    diag = spark.createDataFrame([(c, c, 1.0) for c in cols], PHIK_SCHEMA)
    return upper.unionByName(lower).unionByName(diag)
