"""Exact, reproducible train/test splits and dense positions in hash order.

Rows are ordered by ``(xxhash64(seed, key), key)``, a pseudo-random order
that depends only on the seed and the key, never on partitioning.  The test
side is the first ``ceil(fraction * n)`` rows in that order.

To find the cut without a global sort, the hash range is divided into
``2^bits`` buckets (the hash's top bits, so bucket order is hash order).  One
aggregate counts rows per bucket; the driver sees only those counts, finds
the bucket holding the cut, and one bounded top-k inside that bucket gives
the key of the last test row.  Membership is then a comparison against that
key: a narrow projection with no join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TARGET_BUCKET_ROWS = 50_000
MAX_BITS = 16
RANGES = 4096


def order_hash(key: str, seed: int) -> F.Column:
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def _bits_for(n: int) -> int:
    if n <= TARGET_BUCKET_ROWS:
        return 0
    return min(MAX_BITS, int(math.ceil(math.log2(n / TARGET_BUCKET_ROWS))))


def _bucket(h: F.Column, bits: int) -> F.Column:
    if bits == 0:
        return F.lit(0)
    return F.shiftright(h, 64 - bits).cast("int")


def _bucket_counts(hashed: DataFrame, bits: int) -> list[tuple[int, int]]:
    rows = hashed.groupBy(_bucket(F.col("_h"), bits).alias("_b")).agg(F.count(F.lit(1)).alias("_n")).collect()
    return sorted((int(r["_b"]), int(r["_n"])) for r in rows)


def split_flag(df: DataFrame, key: str, seed: int, test_fraction: float = 0.2,
               flag: str = "is_test") -> DataFrame:
    """Add ``flag``: true for exactly ``ceil(test_fraction * n)`` rows.

    Keys must be unique and non-null.
    """
    hashed = df.withColumn("_h", order_hash(key, seed))
    n = hashed.count()
    n_test = int(math.ceil(test_fraction * n - 1e-9))
    if n_test <= 0:
        return hashed.withColumn(flag, F.lit(False)).drop("_h")
    if n_test >= n:
        return hashed.withColumn(flag, F.lit(True)).drop("_h")
    bits = _bits_for(n)
    before = 0
    cut_bucket = None
    for b, cnt in _bucket_counts(hashed, bits):
        if before + cnt >= n_test:
            cut_bucket = b
            break
        before += cnt
    need = n_test - before
    last = (hashed.where(_bucket(F.col("_h"), bits) == F.lit(cut_bucket))
            .orderBy("_h", key).limit(need).orderBy(F.desc("_h"), F.desc(key)).limit(1).collect()[0])
    cut = F.struct(F.lit(last["_h"]).cast("long").alias("h"), F.lit(last[key]).alias("k"))
    mine = F.struct(F.col("_h").alias("h"), F.col(key).alias("k"))
    return hashed.withColumn(flag, mine <= cut).drop("_h")


def row_at(rows: DataFrame, order: list[str], position: int) -> tuple[int, ...]:
    """The ``order`` columns (integers) of the row at a 1-based position in their order.

    Nothing is sorted: rows are counted in ``RANGES`` ranges of a column's values, and
    the range with the position is divided again until a single value is left.
    """
    found = []
    for column in order:
        low, high = rows.agg(F.min(column), F.max(column)).first()
        while low < high:
            width = (high - low) // RANGES + 1
            part = F.expr(f"(`{column}` - {low}) div {width}")
            for r in sorted(rows.groupBy(part.alias("part")).count().collect()):
                if position <= r["count"]:
                    low, high = low + r.part * width, min(high, low + (r.part + 1) * width - 1)
                    break
                position -= r["count"]
            rows = rows.where(F.col(column).between(low, high))
        found.append(low)
    return tuple(found)


def latest_rows_flag(df: DataFrame, order: list[str], test_fraction: float, flag: str = "is_test") -> DataFrame:
    """Add ``flag``: true for exactly the last ``ceil(test_fraction * n)`` rows by ``order``,
    an instant or integers, which are unique together and not null."""
    numbers = [(F.unix_micros(c) if kind == "timestamp" else F.col(c).cast("long")).alias(f"o{i}")
               for i, (c, kind) in enumerate(df.select(*order).dtypes)]
    keys = df.select(*numbers)
    n = keys.count()
    n_old = n - math.ceil(test_fraction * n - 1e-9)
    if n_old <= 0:
        return df.withColumn(flag, F.lit(True))
    last_old = row_at(keys, keys.columns, n_old)
    return df.withColumn(flag, F.struct(*numbers) > F.struct(*[F.lit(v).cast("long").alias(f"o{i}") for i, v in enumerate(last_old)]))


def dense_positions(df: DataFrame, key: str, seed: int, pos_col: str = "_pos") -> tuple[DataFrame, int]:
    """Number rows 0..n-1 in hash order; returns the frame and ``n``.

    Each window partition is one hash bucket (about ``TARGET_BUCKET_ROWS``
    rows); bucket offsets come from the bucket counts, a table with at most
    ``2^MAX_BITS`` rows that is broadcast.
    """
    hashed = df.withColumn("_h", order_hash(key, seed))
    n = hashed.count()
    bits = _bits_for(n)
    counts = _bucket_counts(hashed, bits)
    offsets, acc = [], 0
    for b, cnt in counts:
        offsets.append((b, acc))
        acc += cnt
    spark = df.sparkSession
    off_df = spark.createDataFrame(offsets, "_b int, _off long")
    w = Window.partitionBy("_b").orderBy("_h", key)
    out = (hashed.withColumn("_b", _bucket(F.col("_h"), bits))
           .join(F.broadcast(off_df), "_b")
           .withColumn(pos_col, F.col("_off") + F.row_number().over(w) - 1)
           .drop("_h", "_b", "_off"))
    return out, n
