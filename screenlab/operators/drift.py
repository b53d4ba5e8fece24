"""Comparing the distribution of a group's values with that of all groups together.

Values are reduced to counts first.  The pooled counts are added up once per window
and column; a group then needs the pooled share only at its own values, as between two
of them its own share stays the same and the pooled one only grows.  No group's rows
are gathered, and no value is compared with another group's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .profile import to_long

# Critical value of the two-sample Kolmogorov-Smirnov statistic at the 1 % level.
CRITICAL = 1.63


def distribution_shift(df: DataFrame, group: str, window: str, cols: list[str]) -> DataFrame:
    """Per (group, window, column): numbers and means of the group's and of all values, the
    greatest difference between their cumulative shares, and whether it is significant.

    Null values do not count; a column without values in a window has no rows.
    """
    keys = [window, "column_name"]
    values = to_long(df, cols, [group, window]).where("value is not null")
    counts = values.groupBy(group, *keys, "value").agg(F.count("*").alias("n"))
    in_order, whole = Window.partitionBy(*keys).orderBy("value"), Window.partitionBy(*keys)
    pooled = (counts.groupBy(*keys, "value").agg(F.sum("n").alias("pooled"))
              .withColumns({"pooled_until": F.sum("pooled").over(in_order), "n_pooled": F.sum("pooled").over(whole),
                            "pooled_mean": F.sum(F.col("value") * F.col("pooled")).over(whole) / F.sum("pooled").over(whole)}))
    own_order, own = Window.partitionBy(group, *keys).orderBy("value"), Window.partitionBy(group, *keys)
    met = counts.join(pooled, [*keys, "value"]).withColumns({"until": F.sum("n").over(own_order), "n_values": F.sum("n").over(own)})
    until = F.abs(F.col("until") / F.col("n_values") - F.col("pooled_until") / F.col("n_pooled"))
    before = F.abs((F.col("until") - F.col("n")) / F.col("n_values") - (F.col("pooled_until") - F.col("pooled")) / F.col("n_pooled"))
    found = met.groupBy(group, *keys).agg(
        F.sum("n").alias("n_values"), F.max("n_pooled").alias("n_pooled"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
        F.max("pooled_mean").alias("pooled_mean"), F.max(F.greatest(until, before)).alias("ks_distance"))
    return found.withColumn("shifted", F.col("ks_distance") * F.sqrt("n_values") > CRITICAL)
