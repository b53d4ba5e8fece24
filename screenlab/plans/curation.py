"""Jobs over the raw screening feed: curation, cleaning and version audit.

Each job takes the SparkSession and the folder holding the input tables and
returns a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean
from ..operators.curate import CuratedStore
from ..operators.history import keep_history, monthly_state
from ..operators.impute import FillValues
from ..operators.profile import screening_versions as _versions
from ..session import work_path
from ..sources.tables import SCREENINGS_SCHEMA, read_table
from .prepare import KEY, current_screenings, load_rules


def curate_screenings(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Merge the raw feed into the curated table and return its current view.

    The store keeps committed, reduced batches; merging the same rows again
    (as after a restart) leaves the view unchanged.
    """
    store = CuratedStore(spark, store_path or work_path(spark, "curated_screenings", unique=True))
    store.merge(read_table(spark, folder, "screenings"), f"feed-{uuid.uuid4().hex}")
    return store.current(SCREENINGS_SCHEMA)


def curated_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """What the curated table held at each month's end, and what was missing or corrected later."""
    history = keep_history(read_table(spark, folder, "screenings").select(KEY, "ingested_at", "recorded_at", "outcome"))
    outcome = F.col("outcome")
    return monthly_state(history, {"n_labelled": outcome.isNotNull(), "n_positive": outcome == 1}, "recorded_at")


def feature_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Current screenings reduced to the key, the features and the label."""
    rules = load_rules(spark, folder)
    return clean.feature_projection(current_screenings(spark, folder, rules.measures), rules)


def zero_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Current screenings with sentinel zeros and NaN marked missing."""
    rules = load_rules(spark, folder)
    cur = current_screenings(spark, folder, rules.measures)
    return clean.zero_to_null(cur.select(KEY, *rules.measures), rules)


def null_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Per screening and measure column, whether the cell is missing."""
    rules = load_rules(spark, folder)
    return clean.null_mask(zero_to_null(spark, folder), rules)


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Screenings whose features and label are all present."""
    rules = load_rules(spark, folder)
    return clean.drop_incomplete(zero_to_null(spark, folder), rules)


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Every column whose zeros mean "missing" filled with its exact median."""
    rules = load_rules(spark, folder)
    zeroed = zero_to_null(spark, folder)
    cols = rules.zero_missing
    fills = FillValues.fit(zeroed, cols, {c: "median" for c in cols})
    return fills.transform(zeroed).select(KEY, *rules.measures)


def screening_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Screenings delivered more than once and what changed between versions."""
    rules = load_rules(spark, folder)
    return _versions(read_table(spark, folder, "screenings"), rules.measures)
