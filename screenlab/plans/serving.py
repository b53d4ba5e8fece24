"""The served model: training, saving, and scoring rows and requests with it.

The served model is the boosted-tree spec that ``model_specs`` marks as
served, trained on rebalanced training rows.  It is saved together with the
fill values fitted on the feature rows, so that batch scoring of raw
screenings cleans inputs the way training did.  Request scoring does not
clean: coerced request values reach the model as they are.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..ml.boosting import BoostedTreesModel
from ..ml.metrics import status_label
from ..ml.zoo import fit_family
from ..operators import resample
from ..operators.clean import zero_to_null
from ..operators.impute import FillValues
from ..session import path_exists, work_path, write_text
from ..sources.tables import input_fingerprint, read_table
from .modeling import split_rows
from .prepare import KEY, current_screenings, fill_rules, labelled_rows, load_rules
from .requests import REQUEST_KEY, coerce, distinct_requests

MAX_SPECS = 10_000
# What a model depends on.
INPUT_TABLES = ("screenings", "column_rules", "model_specs")

# Made-up records for spot-checking the served model (glucose, insulin, bmi,
# age): low, high and borderline values, one without insulin, one repeated.
PROBE_RECORDS = [
    (75.0, 60.0, 21.5, 24),
    (195.0, 310.0, 41.0, 58),
    (126.0, 0.0, 30.0, 45),
    (110.5, 130.0, 27.4, 37),
    (75.0, 60.0, 21.5, 24),
]


def model_specs(spark: SparkSession, folder: str) -> list:
    specs = read_table(spark, folder, "model_specs").limit(MAX_SPECS + 1).collect()
    if len(specs) > MAX_SPECS:
        raise ValueError("model_specs is a configuration table; it has too many rows")
    return sorted(specs, key=lambda r: r.spec_id)


def served_spec(spark: SparkSession, folder: str):
    served = [s for s in model_specs(spark, folder) if s.served]
    if len(served) != 1:
        raise ValueError("model_specs must mark exactly one served model")
    return served[0]


def served_model_dir(spark: SparkSession, folder: str) -> str:
    """Where the served model for the tables in ``folder``, as they are now, is kept."""
    return work_path(spark, "served_model", input_fingerprint(spark, folder, INPUT_TABLES))


def rebalanced_training(train: DataFrame, features: list[str], label: str, spec) -> DataFrame:
    """Training rows, rebalanced when the spec asks for it; keyed by ``KEY``."""
    if spec.resample == "smote_tomek":
        cleaned, _ = resample.smote_tomek(train, KEY, features, label, int(spec.resample_seed))
        return cleaned.withColumnRenamed("row_id", KEY).drop("is_synthetic").checkpoint()
    if spec.resample:
        raise ValueError(f"unknown resampling {spec.resample!r}")
    return train


def train_and_save_served(spark: SparkSession, folder: str, model_dir: str | None = None) -> tuple[str, DataFrame]:
    """Fit the served spec and save model and fills; returns the folder and
    the test rows."""
    spec = served_spec(spark, folder)
    if spec.family != "boosted_trees":
        raise ValueError("the served model must be a boosted_trees spec")
    rules = load_rules(spark, folder)
    unfilled = labelled_rows(current_screenings(spark, folder, rules.measures), rules).persist()
    fills = FillValues.fit(unfilled, rules.features, fill_rules(rules, "rules"))
    rows = fills.transform(unfilled).select(KEY, *rules.features, rules.label)
    train, test = split_rows(rows, int(spec.split_seed))
    train = rebalanced_training(train, rules.features, rules.label, spec)
    model = fit_family(spec.family, spec.params, train, rules.features, rules.label, KEY)
    path = model_dir or served_model_dir(spark, folder)
    model.save(spark, path)
    fills.save(spark, path)
    write_text(spark, path + "/spec.json", json.dumps({"spec_id": spec.spec_id, "params": spec.params}))
    return path, test


def load_served(spark: SparkSession, folder: str, model_dir: str | None = None) -> tuple[BoostedTreesModel, FillValues]:
    """Load the saved served model, training and saving it first if absent."""
    path = model_dir or served_model_dir(spark, folder)
    if not path_exists(spark, path + "/spec.json"):
        train_and_save_served(spark, folder, path)
    return BoostedTreesModel.load(spark, path), FillValues.load(spark, path)


def train_served_model(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Train the served model, save it, reload it and predict every test row."""
    path, test = train_and_save_served(spark, folder, model_dir)
    loaded = BoostedTreesModel.load(spark, path)
    rules = load_rules(spark, folder)
    return loaded.transform(test, [KEY, rules.label])


def predict_batch(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """A 0/1 prediction for every current screening, cleaned with the saved fills."""
    model, fills = load_served(spark, folder, model_dir)
    rules = load_rules(spark, folder)
    cur = current_screenings(spark, folder, rules.measures).select(KEY, *rules.measures)
    cleaned = fills.transform(zero_to_null(cur, rules))
    return model.transform(cleaned, [KEY])


def latest_known(current: DataFrame, cols: list[str]) -> DataFrame:
    """Per ``patient_id``: screenings, the last time, and each column's latest non-null
    value, all from one aggregate.  At equal times the greater screening id counts."""
    def latest(name: str) -> F.Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), F.struct("recorded_at", KEY))).alias(name)

    return current.groupBy("patient_id").agg(F.count("*").alias("n_screenings"), F.max("recorded_at").alias("last_recorded_at"),
                                             *map(latest, cols))


def patient_risk_register(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Every patient once, with the latest known features and outcome and the served
    model's prediction.  Unknown features are filled for the prediction only."""
    model, fills = load_served(spark, folder, model_dir)
    rules = load_rules(spark, folder)
    current = current_screenings(spark, folder, ["patient_id", "recorded_at", *rules.measures])
    known = latest_known(zero_to_null(current, rules), [*rules.features, rules.label])
    filled = {f: F.coalesce(F.col(f).cast("double"), F.lit(fills.values[f])) for f in rules.features}
    return model.predict_versions(known, known.columns, {"prediction": filled})


def probe_predictions(spark: SparkSession, folder: str, records=None, model_dir: str | None = None) -> DataFrame:
    """Predictions for literal records, scored without cleaning."""
    model, _ = load_served(spark, folder, model_dir)
    recs = records or PROBE_RECORDS
    df = spark.createDataFrame([(i + 1, float(g), float(ins), float(b), int(a)) for i, (g, ins, b, a) in enumerate(recs)],
                               "probe int, glucose double, insulin double, bmi double, age int")
    return model.transform(df, ["probe", "glucose", "insulin", "bmi", "age"])


SCORED_COLUMNS = [REQUEST_KEY, "received_at", "channel", "site_code", "glucose", "insulin", "bmi", "age"]


def score_requests(model: BoostedTreesModel, requests: DataFrame) -> DataFrame:
    """Coerce and score requests: a status for clean ones, an error for the rest."""
    coerced = coerce(requests, [REQUEST_KEY, "received_at", "channel", "site_code"])
    prediction = model.prediction(requests.sparkSession, {f: F.col(f) for f in model.features})
    return coerced.withColumn("prediction", prediction).select(
        *SCORED_COLUMNS, F.when(F.col("error").isNull(), status_label(F.col("prediction"))).alias("status"), "error")


def response_document(status: F.Column, error: F.Column) -> F.Column:
    """The endpoint's JSON reply: {"status":...} or {"error":...}."""
    return F.when(error.isNotNull(), F.to_json(F.struct(error.alias("error")))).otherwise(
        F.to_json(F.struct(status.alias("status"))))


def score_requests_batch(spark: SparkSession, folder: str, out_dir: str | None = None,
                         model_dir: str | None = None) -> DataFrame:
    """Score every distinct request once with the served model (loaded once)
    and write one JSON response per request to a folder."""
    model, _ = load_served(spark, folder, model_dir)
    reqs = distinct_requests(read_table(spark, folder, "score_requests"))
    scored = score_requests(model, reqs).checkpoint()
    path = out_dir or work_path(spark, "responses", unique=True)
    scored.select(response_document(F.col("status"), F.col("error")).alias("value")).write.mode("overwrite").text(path)
    return scored


def response_documents(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The JSON response document of every scored request, written as JSON lines."""
    scored = score_requests_batch(spark, folder)
    docs = scored.select(REQUEST_KEY, response_document(F.col("status"), F.col("error")).alias("response"))
    path = out_dir or work_path(spark, "response_documents", unique=True)
    docs.select(F.col("response").alias("value")).write.mode("overwrite").text(path)
    return docs
