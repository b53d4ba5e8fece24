"""Cleaning: sentinel zeros and NaN become missing, feature projection, masks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.rules import ColumnRules

KEY = "screening_id"


def _is_fractional(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def missing_value(df: DataFrame, name: str, zero_means_missing: bool) -> F.Column:
    """The column with NaN, and a sentinel zero where it means "not measured",
    turned into NULL; every other value, nulls included, is unchanged."""
    c = F.col(name)
    cond = None
    if _is_fractional(df, name):
        cond = F.isnan(c)
    if zero_means_missing:
        zero = c == F.lit(0)
        cond = zero if cond is None else (cond | zero)
    if cond is None:
        return c
    return F.when(cond, F.lit(None).cast(df.schema[name].dataType)).otherwise(c)


def nan_to_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """NaN becomes NULL in the fractional columns among ``cols``."""
    return df.withColumns({c: missing_value(df, c, False) for c in cols if _is_fractional(df, c)})


def zero_to_null(df: DataFrame, rules: ColumnRules) -> DataFrame:
    """Mark sentinel zeros and NaN as missing in every measure column.

    Types are kept.  ``pregnancies`` and the label keep their zeros because
    their rules say zero is a real value.
    """
    rules.check_columns(df)
    return df.withColumns({r.column_name: missing_value(df, r.column_name, r.zero_means_missing)
                           for r in rules.rules})


def null_mask(zeroed: DataFrame, rules: ColumnRules, key: str = KEY) -> DataFrame:
    """One boolean per measure column: true exactly where the cell is missing."""
    return zeroed.select(key, *[F.col(c).isNull().alias(f"missing_{c}") for c in rules.measures])


def feature_projection(df: DataFrame, rules: ColumnRules, key: str = KEY) -> DataFrame:
    """The key, then the feature and label columns in canonical order."""
    rules.check_columns(df)
    keep = [r.column_name for r in rules.rules if r.role in ("feature", "label")]
    return df.select(key, *keep)


def drop_incomplete(zeroed: DataFrame, rules: ColumnRules, key: str = KEY) -> DataFrame:
    """Rows whose features and label are all present, projected to them."""
    keep = [r.column_name for r in rules.rules if r.role in ("feature", "label")]
    cond = F.lit(True)
    for c in keep:
        cond = cond & F.col(c).isNotNull()
    return zeroed.where(cond).select(key, *keep)
