"""Jobs over scoring requests: field extraction, coercion, form normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import requests as rq
from ..functions.columns import computed_once
from ..functions.dates import utc_date
from ..ml.common import written
from ..operators.quantiles import exact_quantiles, quantile_col
from ..session import ship_package
from ..sources.tables import read_table
from .prepare import current_screenings

REQUEST_KEY = "request_id"


def distinct_requests(df: DataFrame) -> DataFrame:
    """One row per request_id; re-deliveries are identical copies."""
    return df.dropDuplicates([REQUEST_KEY])


def parsed_requests(df: DataFrame) -> DataFrame:
    """Requests with their parsed body in ``_body``."""
    ship_package(df.sparkSession)
    return df.select("*", computed_once(rq.parse_body(F.col("body"))).alias("_body"))


def coerce(df: DataFrame, keep: list[str]) -> DataFrame:
    """Coerced glucose, insulin, bmi (DOUBLE), age (INT) and error."""
    cols = rq.coerced_columns("_body")
    return parsed_requests(df).select(*keep, *[cols[c].alias(c) for c in [*rq.FIELDS, "error"]])


def request_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The four input fields of each request body as text."""
    reqs = distinct_requests(read_table(spark, folder, "score_requests").select(REQUEST_KEY, "channel", "body"))
    p = F.col("_body")
    return parsed_requests(reqs).select(
        REQUEST_KEY, "channel", p["ok"].alias("body_ok"),
        *[F.when(p["ok"], p[f]["text"]).alias(f"{f}_text") for f in rq.FIELDS])


def coerce_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The four fields coerced as the scoring endpoint does, naming the first failure."""
    reqs = distinct_requests(read_table(spark, folder, "score_requests").select(REQUEST_KEY, "channel", "body"))
    return coerce(reqs, [REQUEST_KEY, "channel"])


def normalize_form(spark: SparkSession, folder: str) -> DataFrame:
    """Typed form requests normalised the way the browser form does."""
    reqs = read_table(spark, folder, "score_requests").select(REQUEST_KEY, "channel", "body").where(
        F.col("channel") == "text_form")
    p = F.col("_body")

    def text(f: str) -> F.Column:
        return F.when(p["ok"], p[f]["text"])

    return parsed_requests(distinct_requests(reqs)).select(
        REQUEST_KEY,
        *[rq.normalize_float_text(text(f)).alias(f) for f in rq.FIELDS[:3]],
        rq.normalize_int_text(text("age")).alias("age"))


def request_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per channel and coercion result, with each result's share."""
    coerced = coerce_inputs(spark, folder)
    counts = coerced.groupBy("channel", "error").agg(F.count(F.lit(1)).alias("n_requests"))
    per_channel = Window.partitionBy("channel")
    return counts.withColumn("share", F.col("n_requests") / F.sum("n_requests").over(per_channel))


def score_latency_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and day, how old a patient's latest screening was when the patient was scored.

    Requests and screenings of a patient are put in one order of time, in which
    each request sees the last screening before it; no request is paired with all
    of the patient's screenings.  Requests without a known patient are counted only.
    """
    reqs = distinct_requests(read_table(spark, folder, "score_requests").select(REQUEST_KEY, "channel", "received_at", "body"))
    scored = coerce(reqs, [REQUEST_KEY, "channel", "received_at"]).where(F.col("error").isNull())
    patients = read_table(spark, folder, "request_patients")
    linked = scored.select(REQUEST_KEY, "channel", "received_at").join(patients, REQUEST_KEY, "left")
    visits = current_screenings(spark, folder, ["patient_id", "recorded_at"]).select("patient_id", "recorded_at")
    events = linked.where("patient_id is not null").select(
        "patient_id", "channel", F.col("received_at").alias("at"), F.lit(None).cast("timestamp").alias("visit")).unionByName(
        visits.select("patient_id", F.lit(None).cast("string").alias("channel"), F.col("recorded_at").alias("at"),
                      F.col("recorded_at").alias("visit")))
    in_time = Window.partitionBy("patient_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = events.withColumn("visit", F.max("visit").over(in_time)).where("channel is not null").drop("patient_id")
    unknown = linked.where("patient_id is null").select(
        "channel", F.col("received_at").alias("at"), F.lit(None).cast("timestamp").alias("visit"))
    delay = (F.unix_micros("at") - F.unix_micros("visit")) / F.lit(1e6)
    delays = written(seen.unionByName(unknown).select("channel", utc_date("at").alias("day"), delay.alias("delay")), "score-delays")
    group = ["channel", "day"]
    middle = exact_quantiles(delays, group, "delay", [0.5, 0.95]).select(
        F.struct(*group).alias("of"), F.col(quantile_col(0.5)).alias("median_delay"), F.col(quantile_col(0.95)).alias("p95_delay"))
    totals = delays.groupBy(*group).agg(F.count("*").alias("n_scores"), F.count("delay").alias("n_matched"),
                                        F.avg("delay").alias("mean_delay"), F.max("delay").alias("max_delay"))
    return totals.join(middle, F.struct(*group).eqNullSafe(F.col("of")), "left").select(
        *group, "n_scores", "n_matched", "mean_delay", "median_delay", "p95_delay", "max_delay")
