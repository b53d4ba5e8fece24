"""Streaming jobs: curation, upload ingestion, request scoring and counts.

Each job reads its table as an append-only file stream with a declared
schema, processes micro-batches with a checkpoint, and can be stopped and
restarted from that checkpoint without losing or repeating rows.  Called as
a query, a job drains everything available (``availableNow``) and returns
the final state of its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..ml.metrics import status_label
from ..operators.curate import CuratedStore
from ..plans.prepare import load_rules
from ..plans.requests import REQUEST_KEY, coerce
from ..plans.serving import SCORED_COLUMNS, load_served, score_requests
from ..session import ship_package, work_path
from ..sources import uploads as up
from ..sources.tables import SCREENINGS_SCHEMA, read_stream
from .batches import commit, committed_ids, read_batches, write_batch


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run_with_state(spark: SparkSession, stream_writer, checkpoint: str) -> None:
    """Run a query whose state grows with the stream: it is kept on disk, not on the heap."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        _run(stream_writer, checkpoint)
    finally:
        spark.conf.set(STATE_STORE, before)


def _base(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return (work_dir or work_path(spark, "streams", name, unique=True)).rstrip("/")


# -- curation -----------------------------------------------------------------

def curate_screenings_stream(spark: SparkSession, folder: str, work_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert each micro-batch of the screening feed into the curated table."""
    base = _base(spark, "curate_screenings", work_dir)
    store = CuratedStore(spark, f"{base}/curated")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, f"stream-{batch_id:012d}")

    stream = read_stream(spark, folder, "screenings", max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(upsert), f"{base}/checkpoint")
    return store.current(SCREENINGS_SCHEMA)


# -- upload ingestion ---------------------------------------------------------

_HEADER_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()), T.StructField("_header", T.StringType()),
    T.StructField("_header_ok", T.BooleanType()), T.StructField("_pos", T.ArrayType(T.IntegerType())),
    T.StructField("_batch", T.LongType())])
_LINE_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("site_code", T.StringType()), T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("line", T.StringType())])
_REJECT_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("reason", T.StringType()), T.StructField("line", T.StringType())])


def _accepted_schema(rules) -> T.StructType:
    fields = [T.StructField("upload_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
              T.StructField("site_code", T.StringType()), T.StructField("uploaded_at", T.TimestampType())]
    for r in rules.rules:
        fields.append(T.StructField(r.column_name, T.IntegerType() if r.value_type == "int" else T.DoubleType()))
    return T.StructType(fields)


def ingest_uploads_stream(spark: SparkSession, folder: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse upload lines as they arrive; returns the accepted rows.

    Headers are kept per batch; a data line is parsed in the first batch in
    which its file's header is known (lines that arrive before their header
    wait in a pending table), so every line is decided exactly once.
    """
    rules = load_rules(spark, folder)
    base = _base(spark, "ingest_uploads", work_dir)
    accepted_schema = _accepted_schema(rules)

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        earlier = [i for i in committed_ids(s, base) if i < batch_id]
        new_headers = up.parse_headers(batch, rules).withColumn("_batch", F.lit(batch_id).cast("long"))
        write_batch(new_headers, base, "headers", batch_id)
        headers = read_batches(s, base, "headers", [*earlier, batch_id], _HEADER_SCHEMA)
        pending = read_batches(s, base, "pending", earlier, _LINE_SCHEMA)
        # pending lines are only those whose header first appears in this batch
        waiting = pending.join(headers.where(F.col("_batch") == batch_id).select("upload_id"), "upload_id", "left_semi")
        lines = batch.select(*_LINE_SCHEMA.fieldNames()).unionByName(waiting)
        known = lines.join(headers.select("upload_id"), "upload_id", "left_semi")
        unknown = batch.select(*_LINE_SCHEMA.fieldNames()).join(headers.select("upload_id"), "upload_id", "left_anti")
        classified = up.classify_lines(known, headers.drop("_batch"), rules).persist()
        write_batch(up.accepted_rows(classified, rules), base, "accepted", batch_id)
        write_batch(up.rejected_lines(classified), base, "quarantine", batch_id)
        write_batch(unknown, base, "pending", batch_id)
        classified.unpersist()
        commit(s, base, batch_id)

    stream = read_stream(spark, folder, "upload_lines", max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(process), f"{base}/checkpoint")
    return read_batches(spark, base, "accepted", committed_ids(spark, base), accepted_schema)


def upload_quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    """The lines quarantined by :func:`ingest_uploads_stream`, with those that still wait
    for their file's header."""
    ids = committed_ids(spark, work_dir)
    headers = read_batches(spark, work_dir, "headers", ids, _HEADER_SCHEMA)
    waiting = read_batches(spark, work_dir, "pending", ids, _LINE_SCHEMA).join(headers, "upload_id", "left_anti")
    return read_batches(spark, work_dir, "quarantine", ids, _REJECT_SCHEMA).unionByName(
        waiting.select("upload_id", "line_no", F.lit("header").alias("reason"), up.strip_cr(F.col("line")).alias("line")))


# -- request scoring ----------------------------------------------------------

def score_requests_stream(spark: SparkSession, folder: str, work_dir: str | None = None,
                          model_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score requests as they arrive, answering each request_id once.

    The served model is loaded once, when the stream starts.  Re-deliveries
    are dropped by streaming deduplication on ``request_id`` (its state, on disk,
    keeps every id seen, so no time limit drops a late row), and responses go to a
    file sink whose commit log makes them exactly-once.
    """
    base = _base(spark, "score_requests", work_dir)
    model, _ = load_served(spark, folder, model_dir)
    ship_package(spark)
    stream = read_stream(spark, folder, "score_requests", max_files_per_trigger)
    scored = score_requests(model, stream.dropDuplicates([REQUEST_KEY]))
    _run_with_state(spark, scored.writeStream.format("parquet").option("path", f"{base}/responses"), f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/responses").select(*SCORED_COLUMNS, "status", "error")


# -- request counts -----------------------------------------------------------

_COUNT_SCHEMA = T.StructType([
    T.StructField("site_code", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("n_deliveries", T.LongType()), T.StructField("n_requests", T.LongType()),
    T.StructField("n_errors", T.LongType())])
_SEEN_SCHEMA = T.StructType([T.StructField(REQUEST_KEY, T.LongType())])


def utc_day(ts: F.Column, spark: SparkSession) -> F.Column:
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return F.to_date(F.to_utc_timestamp(ts, tz))


def stream_request_counts(spark: SparkSession, folder: str, work_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per (site_code, UTC day): deliveries, distinct requests and failing requests.

    Each batch appends its increments; a request counts toward requests and
    errors only in the batch where its id is first seen.  The result is the
    sum of committed increments.
    """
    base = _base(spark, "request_counts", work_dir)
    ship_package(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        earlier = [i for i in committed_ids(s, base) if i < batch_id]
        seen = read_batches(s, base, "seen", earlier, _SEEN_SCHEMA)
        rows = batch.withColumn("day", utc_day(F.col("received_at"), s)).persist()
        deliveries = rows.groupBy("site_code", "day").agg(F.count(F.lit(1)).alias("n_deliveries"))
        fresh = rows.dropDuplicates([REQUEST_KEY]).join(seen, REQUEST_KEY, "left_anti")
        coerced = coerce(fresh, [REQUEST_KEY, "site_code", "day"]).persist()
        requests = coerced.groupBy("site_code", "day").agg(
            F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("error").isNotNull()).alias("n_errors"))
        inc = deliveries.join(requests, ["site_code", "day"], "full_outer").select(
            "site_code", "day", F.coalesce("n_deliveries", F.lit(0)).cast("long").alias("n_deliveries"),
            F.coalesce("n_requests", F.lit(0)).cast("long").alias("n_requests"),
            F.coalesce("n_errors", F.lit(0)).cast("long").alias("n_errors"))
        write_batch(inc, base, "increments", batch_id)
        write_batch(coerced.select(REQUEST_KEY), base, "seen", batch_id)
        coerced.unpersist()
        rows.unpersist()
        commit(s, base, batch_id)

    stream = read_stream(spark, folder, "score_requests", max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(process), f"{base}/checkpoint")
    inc = read_batches(spark, base, "increments", committed_ids(spark, base), _COUNT_SCHEMA)
    return inc.groupBy("site_code", "day").agg(*[F.sum(c).cast("long").alias(c)
                                                 for c in ("n_deliveries", "n_requests", "n_errors")])
