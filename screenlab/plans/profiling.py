"""Profiling jobs: summaries, missing values, histograms and class balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean
from ..operators import profile as prof
from ..operators.quantiles import quantile_col
from ..sources.tables import read_table
from ..operators.impute import FillValues
from .prepare import KEY, current_screenings, fill_rules, labelled_rows, load_rules, prepared_table
from .curation import zero_to_null as zeroed_screenings

SUMMARY_COLUMNS = ["column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def _summary(df: DataFrame, cols: list[str], exact: bool) -> DataFrame:
    return prof.describe_table(clean.nan_to_null(df, cols), cols, exact=exact)


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of each measure, as delivered."""
    rules = load_rules(spark, folder)
    cur = current_screenings(spark, folder, rules.measures).select(*rules.measures)
    return _summary(cur, rules.measures, exact=True)


def approx_describe(spark: SparkSession, folder: str) -> DataFrame:
    """As describe_columns with sketch quartiles (rank error 0.1% of the count)."""
    rules = load_rules(spark, folder)
    cur = current_screenings(spark, folder, rules.measures).select(*rules.measures)
    return _summary(cur, rules.measures, exact=False)


def _profile_stage(df: DataFrame, cols: list[str], stage: str) -> DataFrame:
    d = prof.describe(clean.nan_to_null(df, cols), cols)
    return d.select(F.lit(stage).alias("stage"), "column_name",
                    F.col("n_rows").cast("bigint").alias("n_rows"),
                    F.col("n_missing").cast("bigint").alias("n_missing"),
                    "mean", "std", "min", F.col(quantile_col(0.25)).alias("q25"),
                    F.col(quantile_col(0.5)).alias("median"), F.col(quantile_col(0.75)).alias("q75"), "max")


def eda_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Column profiles raw, with zeros as missing, and after median filling."""
    rules = load_rules(spark, folder)
    cur = current_screenings(spark, folder, rules.measures)
    raw = cur.select(*rules.measures)
    zeroed = clean.zero_to_null(raw, rules)
    filled, _ = prepared_table(labelled_rows(cur, rules), rules, "median")
    cols5 = [*rules.features, rules.label]
    return (_profile_stage(raw, rules.measures, "raw")
            .unionByName(_profile_stage(zeroed, rules.measures, "zero_as_missing"))
            .unionByName(_profile_stage(filled.select(*cols5), cols5, "filled")))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per measure before and after sentinel zeros count as missing."""
    rules = load_rules(spark, folder)
    cur = current_screenings(spark, folder, rules.measures).select(*rules.measures)
    return prof.null_counts(cur, rules.measures, rules.zero_missing)


def missing_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Per outcome: rows, rows missing a feature, and the rate."""
    rules = load_rules(spark, folder)
    return prof.missing_by_class(zeroed_screenings(spark, folder), rules.label, rules.features)


def missing_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Model input rows by which features are missing together."""
    rules = load_rules(spark, folder)
    return prof.missing_patterns(labelled_rows(current_screenings(spark, folder, rules.measures), rules), rules.features)


def histogram_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width bin counts per measure column, zeros marked missing."""
    rules = load_rules(spark, folder)
    return prof.histogram(zeroed_screenings(spark, folder), rules.measures)


def histogram_before_after_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Histograms of complete rows against rows after median filling."""
    rules = load_rules(spark, folder)
    cols5 = [*rules.features, rules.label]
    complete = clean.drop_incomplete(zeroed_screenings(spark, folder), rules)
    filled, _ = prepared_table(labelled_rows(current_screenings(spark, folder, rules.measures), rules), rules, "median")
    a = prof.histogram(complete, cols5).withColumn("stage", F.lit("complete"))
    b = prof.histogram(filled, cols5).withColumn("stage", F.lit("filled"))
    return a.unionByName(b).select("stage", "column_name", "bin", "lower", "upper", "n")


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current screenings per outcome value and their share."""
    rules = load_rules(spark, folder)
    return prof.class_counts(current_screenings(spark, folder, [rules.label]).select(rules.label), rules.label)


def class_means_after_median_fill(spark: SparkSession, folder: str) -> DataFrame:
    """How the outcome classes differ in glucose, insulin and bmi once zeros
    are treated as missing and filled with medians."""
    rules = load_rules(spark, folder)
    unfilled = labelled_rows(current_screenings(spark, folder, rules.measures), rules)
    compare = ["glucose", "insulin", "bmi"]
    flagged = unfilled.withColumn(
        "_imputed", F.greatest(*[F.col(c).isNull() for c in compare]))
    fills = FillValues.fit(unfilled, rules.features, fill_rules(rules, "median"))
    filled = fills.transform(flagged)
    return (filled.groupBy(rules.label)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if("_imputed").alias("n_imputed"),
                 *[F.avg(c).alias(f"avg_{c}") for c in compare])
            .orderBy(rules.label))


def describe_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Feature summaries per clinic after zero replacement, with region and type."""
    rules = load_rules(spark, folder)
    cur = current_screenings(spark, folder, ["site_code", *rules.features])
    zeroed = cur.select("site_code", *[clean.missing_value(cur, c, rules.rule(c).zero_means_missing).alias(c)
                                       for c in rules.features])
    d = prof.describe(zeroed, rules.features, group_cols=["site_code"], probs=[0.5])
    sites = read_table(spark, folder, "sites").select("site_code", "region", "site_type")
    return d.join(sites, "site_code", "left").select(
        "site_code", "region", "site_type", "column_name",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_missing").cast("bigint").alias("n_missing"),
        "mean", "std", "min", F.col(quantile_col(0.5)).alias("median"), "max")
