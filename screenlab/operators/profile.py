"""Profiling: per-column summaries, missing-value counts, histograms and
class balance.

Simple statistics are computed in one wide aggregate per group (a single scan
with map-side partial aggregation) and unpivoted afterwards, so the data is
never multiplied by the number of columns before it is reduced.  Quantiles
come from :mod:`screenlab.operators.quantiles`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import math

from .quantiles import quantile_col

QUARTILES = [0.25, 0.5, 0.75]


def to_long(df: DataFrame, cols: list[str], id_cols: list[str] | None = None,
            name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """Unpivot ``cols`` into ``(id_cols..., column_name, value DOUBLE)``."""
    id_cols = id_cols or []
    casted = df.select(*id_cols, *[F.col(c).cast("double").alias(c) for c in cols])
    return casted.unpivot(id_cols, cols, name_col, value_col)


def _wide_to_long(wide: DataFrame, group_cols: list[str], cols: list[str],
                  stats: list[str]) -> DataFrame:
    """Turn ``<stat>__<col>`` columns into one row per ``column_name``."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("_pos"),
                        *[F.col(f"{s}__{c}").alias(s) for s in stats])
               for i, c in enumerate(cols)]
    return (wide.select(*group_cols, F.explode(F.array(*entries)).alias("_e"))
            .select(*group_cols, "_e.*"))


def describe(df: DataFrame, cols: list[str], group_cols: list[str] | None = None,
             probs: list[float] = QUARTILES, exact: bool = True,
             rank_error: float = 0.001) -> DataFrame:
    """Summary per (group, column): rows, missing, count, mean, std, min,
    quantiles and max, from a single aggregation pipeline.

    With ``exact`` everything comes from value counts: one partial aggregate
    turns rows into ``(group, column, value, count)``, a window over each
    group's distinct values accumulates ranks, and a last aggregate yields
    the moments and the values at the wanted ranks (quantiles interpolate
    linearly).  Otherwise one aggregate computes the moments and sketch
    quantiles within ``rank_error``.  ``std`` is the sample standard
    deviation, NULL below two values; NULL values count as missing.
    """
    group_cols = group_cols or []
    keys = [*group_cols, "column_name"]
    position = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    long = to_long(df, cols, group_cols)
    v = F.col("value")
    if not exact:
        accuracy = int(math.ceil(1.0 / rank_error)) * 2
        out = long.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count(v).alias("count"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"),
            F.percentile_approx(v, list(map(float, probs)), accuracy).alias("_qs"))
        out = out.select(*keys, "n_rows", (F.col("n_rows") - F.col("count")).alias("n_missing"), "count",
                         "mean", "std", "min", "max",
                         *[F.col("_qs")[i].alias(quantile_col(p)) for i, p in enumerate(probs)])
        return out.withColumn("_pos", position[F.col("column_name")]).orderBy(*group_cols, "_pos").drop("_pos")
    counts = long.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_cnt"))
    observed = F.when(v.isNotNull(), F.col("_cnt")).otherwise(F.lit(0))
    ordered = Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    ranked = (counts.withColumn("_obs", observed)
              .withColumn("_end", F.sum("_obs").over(ordered))
              .withColumn("_n", F.sum("_obs").over(whole))
              .withColumn("_above", v - F.min("value").over(whole))
              .withColumn("_start", F.col("_end") - F.col("_obs")))
    # Squares of distances from the minimum do not cancel when all values are alike.
    above = F.col("_above")
    aggs = [F.sum("_cnt").alias("n_rows"), F.first("_n").alias("count"),
            F.sum(v * F.col("_obs")).alias("_sum"),
            F.sum(above * F.col("_obs")).alias("_s1"), F.sum(above * above * F.col("_obs")).alias("_s2"),
            F.min(v).alias("min"), F.max(v).alias("max")]
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1) * F.lit(float(p))
        lo, hi = F.floor(pos), F.ceil(pos)
        real = F.col("_obs") > 0
        aggs.append(F.max(F.when(real & (F.col("_start") <= lo) & (lo < F.col("_end")), v)).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(real & (F.col("_start") <= hi) & (hi < F.col("_end")), v)).alias(f"_hi{i}"))
        aggs.append(F.max(F.when(F.col("_n") > 0, pos - lo)).alias(f"_fr{i}"))
    picked = ranked.groupBy(*keys).agg(*aggs)
    n = F.col("count")
    mean = F.when(n > 0, F.col("_sum") / n)
    var = F.when(n > 1, F.greatest(F.lit(0.0), (F.col("_s2") - F.col("_s1") * F.col("_s1") / n) / (n - 1)))
    quantiles = [(F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_fr{i}")).alias(quantile_col(p))
                 for i, p in enumerate(probs)]
    out = picked.select(*keys, F.col("n_rows").cast("bigint").alias("n_rows"),
                        (F.col("n_rows") - n).cast("bigint").alias("n_missing"), n.cast("bigint").alias("count"),
                        mean.alias("mean"), F.sqrt(var).alias("std"), "min", "max", *quantiles)
    return out.withColumn("_pos", position[F.col("column_name")]).orderBy(*group_cols, "_pos").drop("_pos")


def describe_table(df: DataFrame, cols: list[str], exact: bool = True) -> DataFrame:
    """The column summary in the shape of a pandas ``describe()``, transposed."""
    d = describe(df, cols, exact=exact)
    return d.select("column_name", F.col("count").cast("bigint").alias("count"), "mean", "std", "min",
                    F.col(quantile_col(0.25)).alias("q25"), F.col(quantile_col(0.5)).alias("q50"),
                    F.col(quantile_col(0.75)).alias("q75"), "max")


def null_counts(df: DataFrame, cols: list[str], zero_missing: list[str]) -> DataFrame:
    """Per column: rows, null-or-NaN cells, zero cells, and missing cells once
    sentinel zeros in ``zero_missing`` count as missing."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    types = dict(df.dtypes)
    for c in cols:
        x = F.col(c)
        isnull = x.isNull()
        if types[c] in ("double", "float"):
            isnull = isnull | F.isnan(x)
        aggs += [F.count_if(isnull).alias(f"null__{c}"),
                 F.count_if(x == 0).alias(f"zero__{c}")]
    wide = df.agg(*aggs).withColumns({f"rows__{c}": F.col("_rows") for c in cols})
    long = _wide_to_long(wide, [], cols, ["rows", "null", "zero"])
    zm = F.col("column_name").isin(zero_missing) if zero_missing else F.lit(False)
    return (long.orderBy("_pos").select(
        "column_name",
        F.col("rows").alias("n_rows"),
        F.col("null").alias("n_null"),
        F.col("zero").alias("n_zero"),
        (F.col("null") + F.when(zm, F.col("zero")).otherwise(F.lit(0))).cast("bigint").alias("n_missing")))


def histogram(df: DataFrame, cols: list[str], bins: int = 10,
              group_cols: list[str] | None = None) -> DataFrame:
    """Equal-width bin counts per column over the column's own range.

    Bin ``b`` (1..bins) spans ``lo + (b-1)w`` to ``lo + bw``; the maximum falls
    in the last bin; a constant column spans value ± 0.5.  Every bin is
    returned, empty ones with ``n = 0``; a column without values has no rows.
    """
    group_cols = group_cols or []
    keys = [*group_cols, "column_name"]
    long = to_long(df, cols, group_cols).where(F.col("value").isNotNull())
    ranges = long.groupBy(*keys).agg(F.min("value").alias("_lo0"), F.max("value").alias("_hi0"))
    const = F.col("_lo0") == F.col("_hi0")
    ranges = ranges.select(
        *keys,
        F.when(const, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(const, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    ranges = ranges.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    # One row per (group, column): bounded by the number of groups times columns.
    binned = long.join(F.broadcast(ranges), on=keys)
    b = F.least(F.lit(bins), (F.lit(1) + F.floor((F.col("value") - F.col("_lo")) / F.col("_w"))).cast("int"))
    counts = binned.groupBy(*keys, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select(*keys, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, on=[*keys, "bin"], how="left")
    return out.select(
        *keys, F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def _with_share(counts: DataFrame, n_col: str = "n", share_col: str = "share") -> DataFrame:
    """Add ``share = n / total``; the input is an aggregate with few rows."""
    total = Window.partitionBy()
    return counts.withColumn(share_col, F.col(n_col) / F.sum(n_col).over(total))


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value (NULL its own group) and their share."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return _with_share(counts).orderBy(label)


def missing_by_class(zeroed: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Per label value: rows, rows with a missing feature, and the rate."""
    any_null = F.lit(False)
    for c in features:
        any_null = any_null | F.col(c).isNull()
    agg = zeroed.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.count_if(any_null).alias("n_incomplete"))
    return agg.withColumn("incomplete_rate", F.col("n_incomplete") / F.col("n_rows")).orderBy(label)


def missing_patterns(zeroed: DataFrame, features: list[str]) -> DataFrame:
    """Rows per combination of missing features ('glucose+insulin', 'none')."""
    pattern = F.concat_ws("+", *[F.when(F.col(c).isNull(), F.lit(c)) for c in features])
    pattern = F.when(pattern == "", F.lit("none")).otherwise(pattern)
    counts = zeroed.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("n_rows"))
    return _with_share(counts, "n_rows").orderBy(F.desc("n_rows"), "pattern")


def screening_versions(raw: DataFrame, measures: list[str], key: str = "screening_id",
                       version: str = "ingested_at") -> DataFrame:
    """Keys delivered on more than one row, with version counts and the
    measures that differ between the earliest and the latest version.

    Exact repeats are collapsed by a first aggregate on (key, version); the
    second aggregate works on versions only.
    """
    per_version = raw.groupBy(key, version).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first(F.struct(*[F.col(c) for c in measures])).alias("_vals"))
    per_key = per_version.groupBy(key).agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min(version).alias("first_ingested_at"),
        F.max(version).alias("last_ingested_at"),
        F.min_by("_vals", F.col(version)).alias("_first"),
        F.max_by("_vals", F.col(version)).alias("_last"))
    changed = F.filter(
        F.array(*[F.when(~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}")), F.lit(c))
                  for c in measures]),
        lambda x: x.isNotNull())
    return per_key.where(F.col("n_rows") > 1).select(
        key, F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_versions").cast("bigint").alias("n_versions"),
        "first_ingested_at", "last_ingested_at", changed.alias("changed_columns"))
