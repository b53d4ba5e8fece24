"""Association jobs: binned chi-square per column pair, phi-K and feature screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import association as assoc
from ..session import ship_package
from .curation import zero_to_null
from .prepare import load_rules


def chi2_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Contingency statistics of every pair of measure columns after zero replacement."""
    rules = load_rules(spark, folder)
    return assoc.chi2_pairs(zero_to_null(spark, folder).select(*rules.measures), rules.measures)


def phik_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """phi-K between every pair of measure columns after zero replacement."""
    rules = load_rules(spark, folder)
    ship_package(spark)
    return assoc.phik_matrix(chi2_pairs(spark, folder), rules.measures)


def feature_screen(spark: SparkSession, folder: str, keep: int | None = None,
                   min_phik: float | None = None) -> DataFrame:
    """Measures ranked by phi-K with the label; the strongest are kept.

    By default as many are kept as column_rules names features; a caller may
    instead give a minimum phi-K.
    """
    rules = load_rules(spark, folder)
    label = rules.label
    k = keep if keep is not None else len(rules.features)
    scores = (phik_matrix(spark, folder)
              .where((F.col("col_y") == label) & (F.col("col_x") != label))
              .select(F.col("col_x").alias("column_name"), "phik"))
    ranked = scores.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc_nulls_last("phik"), "column_name")).cast("int"))
    kept = (F.col("phik") >= F.lit(min_phik)) if min_phik is not None else (F.col("rank") <= F.lit(k))
    return ranked.withColumn("keep", F.coalesce(kept, F.lit(False))).orderBy("rank")
