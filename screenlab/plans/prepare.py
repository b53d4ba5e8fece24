"""Preparing model input: from the raw feed to the cleaned feature table.

The chain is: current screenings (latest version per screening) -> sentinel
zeros and NaN become missing -> rows with a known label -> the feature and
label columns -> fills per column rule.  Each function returns a lazy
DataFrame; only fitting the fill values runs a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.clean import feature_projection, zero_to_null
from ..operators.curate import latest_versions
from ..operators.impute import FillValues
from ..sources.rules import ColumnRules
from ..sources.tables import read_table

KEY = "screening_id"


def load_rules(spark: SparkSession, folder: str) -> ColumnRules:
    return ColumnRules.from_df(read_table(spark, folder, "column_rules"))


def current_screenings(spark: SparkSession, folder: str, cols: list[str] | None = None) -> DataFrame:
    """Latest version of every screening, values as delivered.

    ``cols`` limits the columns carried through the reduction so that the
    parquet scan reads only what the caller needs.
    """
    raw = read_table(spark, folder, "screenings")
    if cols is not None:
        keep = [KEY, "ingested_at"] + [c for c in cols if c not in (KEY, "ingested_at")]
        raw = raw.select(*keep)
    return latest_versions(raw)


def labelled_rows(current: DataFrame, rules: ColumnRules) -> DataFrame:
    """Model input before filling: known label, zeros and NaN missing,
    key + features + label."""
    zeroed = zero_to_null(current.where(F.col(rules.label).isNotNull()), rules)
    return feature_projection(zeroed, rules)


def fill_rules(rules: ColumnRules, strategy: str) -> dict[str, str]:
    """Per feature: 'mean' or 'median'.  ``strategy`` 'rules' follows
    column_rules; 'median' or 'mean' forces one statistic."""
    if strategy == "rules":
        return {c: rules.fill_rule(c) for c in rules.features}
    return {c: strategy for c in rules.features}


def prepared_table(unfilled: DataFrame, rules: ColumnRules, strategy: str) -> tuple[DataFrame, FillValues]:
    """Fill the features of ``unfilled``; returns the table and the fills."""
    fills = FillValues.fit(unfilled, rules.features, fill_rules(rules, strategy))
    out = fills.transform(unfilled)
    return out.select(KEY, *rules.features, rules.label), fills


def feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The model's feature rows: fills follow column_rules (mean or median)."""
    rules = load_rules(spark, folder)
    cur = current_screenings(spark, folder, rules.measures)
    table, _ = prepared_table(labelled_rows(cur, rules), rules, "rules")
    return table
