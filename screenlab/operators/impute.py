"""Filling missing values with per-column statistics.

Fitting computes one statistic per column in a single aggregate job (exact
medians through value counts, see :mod:`.quantiles`); the fitted values are a
handful of numbers, held by :class:`FillValues`, which applies them as
literals in a narrow projection and can be saved next to a model so scoring
cleans inputs the same way training did.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_text, write_text
from .profile import describe
from .quantiles import quantile_col


def fill_statistics(df: DataFrame, cols: list[str], rules: dict[str, str]) -> DataFrame:
    """One row per column: its rule, observed and missing counts, mean,
    exact median, and the fill value the rule picks."""
    out = describe(df, cols, probs=[0.5])
    rule_rows = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(rules[c]))])
    fill = rule_rows[F.col("column_name")]
    return out.select(
        "column_name", fill.alias("fill"),
        F.col("count").alias("n_observed"), F.col("n_missing").cast("bigint").alias("n_missing"),
        "mean", F.col(quantile_col(0.5)).alias("median"),
        F.when(fill == "mean", F.col("mean")).otherwise(F.col(quantile_col(0.5))).alias("fill_value"))


@dataclass(frozen=True)
class FillValues:
    """Fitted fills: column -> value (None when the column had no values)."""
    values: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, cols: list[str], rules: dict[str, str]) -> "FillValues":
        rows = fill_statistics(df, cols, rules).select("column_name", "fill_value").collect()
        return cls({r.column_name: r.fill_value for r in rows})

    @classmethod
    def from_statistics(cls, stats: DataFrame) -> "FillValues":
        rows = stats.select("column_name", "fill_value").collect()
        return cls({r.column_name: r.fill_value for r in rows})

    def transform(self, df: DataFrame) -> DataFrame:
        """Fill NULLs; filled columns become doubles, observed cells unchanged."""
        out = {}
        for c, v in self.values.items():
            x = F.col(c).cast("double")
            out[c] = x if v is None else F.coalesce(x, F.lit(float(v)))
        return df.withColumns(out)

    def save(self, spark: SparkSession, path: str) -> None:
        write_text(spark, path.rstrip("/") + "/fills.json", json.dumps(self.values, sort_keys=True))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FillValues":
        text = read_text(spark, path.rstrip("/") + "/fills.json")
        if text is None:
            raise FileNotFoundError(path)
        return cls(json.loads(text))


def impute_with(df: DataFrame, cols: list[str], rules: dict[str, str]) -> DataFrame:
    """Fit fills on ``df`` and apply them to ``df``."""
    return FillValues.fit(df, cols, rules).transform(df)
