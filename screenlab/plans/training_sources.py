"""One model input table from the screening feed and the clinics' uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..ml.common import written
from ..operators.clean import zero_to_null
from ..operators.impute import FillValues
from ..session import work_path
from ..sources.csv_io import FEATURE_ROW_SCHEMA, read_csv, write_csv
from ..sources.tables import read_table
from ..sources.uploads import accepted_rows, repeated_uploads
from .prepare import KEY, current_screenings, fill_rules, load_rules
from .uploads import classified_uploads

SOURCE_KEY = T.StructType([T.StructField("source", T.StringType()), T.StructField("source_id", T.LongType()),
                           T.StructField("line_no", T.IntegerType())])


def merge_training_sources(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Labelled rows of both sources, filled with statistics of all of them together.

    A file that was uploaded again counts once.  Rows that are equal for another reason
    all stay.  The table is written as headed CSV and read back.
    """
    rules = load_rules(spark, folder)
    current = current_screenings(spark, folder, rules.measures)
    feed = current.select(F.lit("feed").alias("source"), F.col(KEY).alias("source_id"), F.lit(0).alias("line_no"), *rules.measures)
    classified, _ = classified_uploads(spark, folder)
    again = repeated_uploads(read_table(spark, folder, "upload_lines"))
    uploads = accepted_rows(classified, rules).join(again, "upload_id", "left_anti").select(
        F.lit("upload").alias("source"), F.col("upload_id").alias("source_id"), "line_no", *rules.measures)
    labelled = feed.unionByName(uploads).where(F.col(rules.label).isNotNull())
    rows = written(zero_to_null(labelled, rules).select(*SOURCE_KEY.names, *rules.features, rules.label), "training-sources")
    fills = FillValues.fit(rows, rules.features, fill_rules(rules, "rules"))
    path = out_dir or work_path(spark, "merge_training_sources", unique=True)
    write_csv(fills.transform(rows), path)
    return read_csv(spark, path, T.StructType([*SOURCE_KEY, *FEATURE_ROW_SCHEMA[1:]]))
