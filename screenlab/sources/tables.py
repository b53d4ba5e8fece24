"""Reading the input tables and their declared schemas.

Every table lives as ``<folder>/<name>.parquet``.  Readers select columns as
late as possible so that Catalyst prunes the parquet scan; the schemas below
are declared for streaming sources, which must not infer types.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCREENINGS_SCHEMA = T.StructType([
    T.StructField("screening_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("pregnancies", T.IntegerType()),
    T.StructField("glucose", T.IntegerType()),
    T.StructField("blood_pressure", T.IntegerType()),
    T.StructField("skin_thickness", T.IntegerType()),
    T.StructField("insulin", T.IntegerType()),
    T.StructField("bmi", T.DoubleType()),
    T.StructField("diabetes_pedigree", T.DoubleType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("outcome", T.IntegerType()),
])

UPLOAD_LINES_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SCORE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "screenings": SCREENINGS_SCHEMA,
    "upload_lines": UPLOAD_LINES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one input table."""
    return spark.read.parquet(table_path(folder, name))


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one input table with its declared schema.

    The table's folder is watched as an append-only file source: new parquet
    files that land there become new micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(folder, name)
    if _is_dir(spark, path):
        return reader.load(path)
    # A table kept as one file: watch its folder, admitting only that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").load(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def input_fingerprint(spark: SparkSession, folder: str, tables: tuple[str, ...]) -> str:
    """Names the state of some input tables by their files' sizes and modification times."""
    jvm = spark.sparkContext._jvm
    parts = [folder.rstrip("/")]
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        parts += sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in fs.listStatus(path))
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
