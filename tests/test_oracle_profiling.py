"""Curation, cleaning and profiling jobs against independent DuckDB SQL."""

from __future__ import annotations

import pytest

from screenlab.plans import curation, profiling
from tests.compare import assert_same, run_sql

CASES = {
    "curate_screenings": (curation.curate_screenings, ["screening_id"]),
    "curated_snapshots": (curation.curated_snapshots, ["month_start"]),
    "feature_projection": (curation.feature_projection, ["screening_id"]),
    "zero_to_null": (curation.zero_to_null, ["screening_id"]),
    "null_mask": (curation.null_mask, ["screening_id"]),
    "drop_incomplete": (curation.drop_incomplete, ["screening_id"]),
    "impute_median": (curation.impute_median, ["screening_id"]),
    "screening_versions": (curation.screening_versions, ["screening_id"]),
    "describe_columns": (profiling.describe_columns, ["column_name"]),
    "eda_profile": (profiling.eda_profile, ["stage", "column_name"]),
    "null_counts": (profiling.null_counts, ["column_name"]),
    "missing_by_class": (profiling.missing_by_class, ["outcome"]),
    "missing_patterns": (profiling.missing_patterns, ["pattern"]),
    "histogram_bins": (profiling.histogram_bins, ["column_name", "bin"]),
    "histogram_before_after_fill": (profiling.histogram_before_after_fill, ["stage", "column_name", "bin"]),
    "class_counts": (profiling.class_counts, ["outcome"]),
    "class_means_after_median_fill": (profiling.class_means_after_median_fill, ["outcome"]),
    "describe_by_site": (profiling.describe_by_site, ["site_code", "column_name"]),
}


@pytest.mark.parametrize("name", ["describe_columns", "impute_median", "screening_versions",
                                  "histogram_bins", "missing_patterns"])
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    fn, key = CASES[name]
    assert_same(fn(spark, odd_dir), run_sql(odd_dir, name), key)
