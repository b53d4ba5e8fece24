"""Exact and approximate grouped quantiles.

Exact quantiles interpolate linearly between the two closest ranks (position
``(n - 1) * p``).  A sketch first brackets each wanted rank between two values.
One aggregate then counts what lies below the bracket, and only the values
inside it are ranked, about one in a hundred.  No task holds a group's rows or
all of its distinct values.

Approximate quantiles use Spark's ``percentile_approx`` sketch and return an
observed value whose rank error is bounded by ``1 / accuracy`` of the count.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 1000


def _prob_name(p: float) -> str:
    return f"q{str(p).replace('.', '_')}"


def exact_quantiles(long_df: DataFrame, group_cols: list[str], value_col: str,
                    probs: list[float], accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per group: ``n`` (non-null values) and one column per probability.

    ``long_df`` holds one row per observation and is read twice; null values are
    ignored.  Output columns are named ``q0_25``, ``q0_5`` ... for ``probs`` 0.25,
    0.5.  Groups without values do not appear; a null in a group column is a group.
    """
    observed = long_df.where(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).cast("double").alias("_v"))
    # The sketch errs by up to 1 / accuracy of the ranks; below that many values it may err by single ranks.
    slack = 4 / accuracy
    edges = [edge for p in probs for edge in (max(0.0, p - slack), min(1.0, p + slack))]
    brackets = observed.groupBy(*group_cols).agg(
        F.count("*").alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"), F.percentile_approx("_v", edges, accuracy).alias("_edges"))
    few = F.col("_n") <= accuracy
    ranges = F.array(*[F.struct(F.lit(i).alias("_i"), F.when(few, F.col("_min")).otherwise(F.col("_edges")[2 * i]).alias("_low"),
                                F.when(few, F.col("_max")).otherwise(F.col("_edges")[2 * i + 1]).alias("_high")) for i in range(len(probs))])
    named = brackets.select(*[F.col(c).alias(f"_g{k}") for k, c in enumerate(group_cols)], "_n", ranges.alias("_ranges"))
    same_group = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_g{k}")) for k, c in enumerate(group_cols)], F.lit(True))
    near = observed.join(named, same_group).select(*group_cols, "_n", "_v", F.explode("_ranges").alias("_r")).where("_v <= _r._high")
    inside = F.when(F.col("_v") >= F.col("_r._low"), F.col("_v"))
    counts = near.groupBy(*group_cols, "_n", F.col("_r._i").alias("_i"), inside.alias("_v")).agg(F.count("*").alias("_cnt"))
    ordered = Window.partitionBy(*group_cols, "_i").orderBy(F.asc_nulls_first("_v")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_end", F.sum("_cnt").over(ordered)).withColumn("_start", F.col("_end") - F.col("_cnt"))
    aggs = []
    for i, p in enumerate(probs):
        position = (F.col("_n") - 1) * F.lit(float(p))
        low, high = (F.max(F.when((F.col("_i") == i) & (F.col("_start") <= rank) & (rank < F.col("_end")), F.col("_v")))
                     for rank in (F.floor(position), F.ceil(position)))
        aggs.append((low + (high - low) * F.max(position - F.floor(position))).alias(_prob_name(p)))
    return ranked.groupBy(*group_cols).agg(F.max("_n").alias("n"), *aggs)


def approx_quantiles(long_df: DataFrame, group_cols: list[str], value_col: str,
                     probs: list[float], rank_error: float = 0.001) -> DataFrame:
    """Per group, observed values whose rank is within ``rank_error * n`` of
    each wanted rank.  One aggregation pass with a mergeable sketch."""
    accuracy = int(math.ceil(1.0 / rank_error)) * 2
    arr = F.percentile_approx(F.col(value_col).cast("double"), list(map(float, probs)), accuracy)
    agg = long_df.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), arr.alias("_qs"))
    return agg.select(*group_cols, "n", *[F.col("_qs")[i].alias(_prob_name(p))
                                         for i, p in enumerate(probs)])


def quantile_col(p: float) -> str:
    return _prob_name(p)
