"""Jobs that watch the served model and its data: drifting clinics, cut-offs, quality
over time, and scores that would change if requests were cleaned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_month
from ..ml.common import written
from ..ml.metrics import status_label
from ..ml.zoo import fit_family
from ..operators.clean import zero_to_null
from ..operators.drift import distribution_shift
from ..operators.impute import FillValues
from ..operators.split import latest_rows_flag, split_flag
from ..sources.tables import read_table
from .prepare import KEY, current_screenings, feature_rows, fill_rules, labelled_rows, load_rules
from .requests import REQUEST_KEY, coerce, distinct_requests
from .serving import load_served, rebalanced_training, score_requests, served_spec

TEST_FRACTION = 0.2


def drift_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Each clinic's feature distributions against those of all clinics, month by month."""
    rules = load_rules(spark, folder)
    current = current_screenings(spark, folder, ["site_code", "recorded_at", *rules.measures])
    months = zero_to_null(current, rules).withColumn("month_start", utc_month("recorded_at"))
    return distribution_shift(months, "site_code", "month_start", rules.features).select(
        "site_code", "month_start", "column_name", "n_values", "n_pooled", "mean", "pooled_mean", "ks_distance", "shifted")


def _share(part: str, whole: Column) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), whole), F.lit(0.0))


def backtest_served_model(spark: SparkSession, folder: str) -> DataFrame:
    """How well the served model's spec, trained on the oldest screenings, predicts the
    newest fifth, per month.  Fills, rebalancing and model only see the older side."""
    rules, spec = load_rules(spark, folder), served_spec(spark, folder)
    current = current_screenings(spark, folder, ["recorded_at", *rules.measures])
    times = current.where(F.col(rules.label).isNotNull()).select(KEY, "recorded_at")
    rows = written(labelled_rows(current, rules).join(times, KEY), "backtest-rows")
    flagged = latest_rows_flag(rows, ["recorded_at", KEY], TEST_FRACTION)
    older = flagged.where(~F.col("is_test")).select(KEY, *rules.features, rules.label)
    fills = FillValues.fit(older, rules.features, fill_rules(rules, "rules"))
    train = rebalanced_training(written(fills.transform(older), "backtest-train"), rules.features, rules.label, spec)
    model = fit_family(spec.family, spec.params, train, rules.features, rules.label, KEY)
    newer = fills.transform(flagged.where("is_test")).withColumn("month_start", utc_month("recorded_at"))
    return monthly_quality(model.transform(newer, ["month_start", rules.label]), rules.label)


def monthly_quality(predicted: DataFrame, label: str) -> DataFrame:
    """Counts, accuracy, precision and recall per ``month_start``."""
    positive, guessed = F.col(label) == 1, F.col("prediction") == 1
    counts = predicted.groupBy("month_start").agg(
        F.count("*").alias("n_rows"), F.count_if(positive).alias("n_positive"), F.count_if(guessed).alias("n_predicted"),
        F.count_if(positive & guessed).alias("n_hits"), F.count_if(positive == guessed).alias("n_right"))
    return counts.select("month_start", "n_rows", "n_positive", "n_predicted", "n_hits", _share("n_right", F.col("n_rows")).alias("accuracy"),
                         _share("n_hits", F.col("n_predicted")).alias("precision"), _share("n_hits", F.col("n_positive")).alias("recall"))


def next_outcomes(scores: DataFrame, visits: DataFrame, label: str) -> DataFrame:
    """``scores`` with ``followed``, the label of the patient's next visit that has one.

    Scores and visits of a patient are put in one order from the last to the first, in
    which each score sees the earliest visit after it; of visits at one time the smaller
    screening id counts.  A score without a patient has none.
    """
    seen = visits.where(F.col(label).isNotNull() & F.col("patient_id").isNotNull()).select(
        "patient_id", F.unix_micros("recorded_at").alias("at"),
        F.struct(F.unix_micros("recorded_at").alias("at"), KEY, F.col(label).alias("label")).alias("visit"))
    known = scores.where("patient_id is not null").select("patient_id", F.unix_micros("received_at").alias("at"), F.struct("*").alias("score"))
    later = Window.partitionBy("patient_id").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    found = known.unionByName(seen, allowMissingColumns=True).withColumn("followed", F.min("visit").over(later)["label"])
    return found.where("score is not null").select("score.*", "followed").unionByName(
        scores.where("patient_id is null"), allowMissingColumns=True)


def score_follow_up(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Per month, how the scores that patients were given compare with their next known outcome."""
    model, _ = load_served(spark, folder, model_dir)
    rules = load_rules(spark, folder)
    scored = score_requests(model, distinct_requests(read_table(spark, folder, "score_requests"))).where("status is not null")
    patients = read_table(spark, folder, "request_patients")
    scores = written(scored.select(REQUEST_KEY, "received_at", "status").join(patients, REQUEST_KEY, "left"), "patient-scores")
    followed = next_outcomes(scores, current_screenings(spark, folder, ["patient_id", "recorded_at", rules.label]), rules.label)
    positive, guessed = F.col("followed") == 1, F.col("followed").isNotNull() & (F.col("status") == status_label(F.lit(1)))
    counts = followed.groupBy(utc_month("received_at").alias("month_start")).agg(
        F.count("*").alias("n_scores"), F.count("followed").alias("n_followed"), F.count_if(positive).alias("n_positive"),
        F.count_if(guessed).alias("n_predicted"), F.count_if(positive & guessed).alias("n_hits"))
    return counts.select("*", _share("n_hits", F.col("n_predicted")).alias("precision"), _share("n_hits", F.col("n_positive")).alias("recall"))


def threshold_counts(scored: DataFrame, probability: str, label: str) -> DataFrame:
    """Hits and misses at each whole percentage, from one aggregate over the rows.

    A row is predicted positive where its probability exceeds the threshold.  Rows are
    counted by how many thresholds they exceed, at most 102 numbers per outcome; sums
    over these give the counts at each threshold.
    """
    p = F.col(probability)
    near = F.floor(p * 100)
    # The product may round past the threshold next to it, so both neighbours are compared.
    exceeded = near + (p > near / 100).cast("int") + (p > (near + 1) / 100).cast("int")
    counts = scored.groupBy(exceeded.alias("exceeded")).agg(
        F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) == 0).alias("zeros"))
    steps = scored.sparkSession.range(102).select(F.col("id").alias("exceeded")).join(counts, "exceeded", "left").na.fill(0)
    downwards, whole = Window.orderBy(F.desc("exceeded")), Window.partitionBy()
    sums = steps.select((F.col("exceeded") - 1).cast("int").alias("threshold_pct"), F.sum("ones").over(downwards).alias("tp"),
                        F.sum("zeros").over(downwards).alias("fp"), F.sum("ones").over(whole).alias("ones"), F.sum("zeros").over(whole).alias("zeros"))
    missed = sums.where("threshold_pct >= 0").withColumns({"fn": F.col("ones") - F.col("tp"), "tn": F.col("zeros") - F.col("fp")})
    return missed.select("threshold_pct", "tp", "fp", "fn", "tn", _share("tp", F.col("ones")).alias("sensitivity"),
                         _share("tn", F.col("zeros")).alias("specificity"))


def decision_thresholds(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """What the served model catches and misses on its test rows at each cut-off."""
    model, _ = load_served(spark, folder, model_dir)
    rules, spec = load_rules(spark, folder), served_spec(spark, folder)
    test = split_flag(feature_rows(spark, folder), KEY, int(spec.split_seed)).where("is_test")
    scored = model.transform(test, [rules.label], with_margin=True)
    return threshold_counts(scored.withColumn("probability", 1 / (1 + F.exp(-F.col("margin")))), "probability", rules.label)


def serving_skew(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Per channel, how many scores would change if requests were cleaned like training
    data, where zeros of some columns are missing and filled."""
    model, fills = load_served(spark, folder, model_dir)
    rules = load_rules(spark, folder)
    requests = distinct_requests(read_table(spark, folder, "score_requests").select(REQUEST_KEY, "channel", "body"))
    typed = coerce(requests, ["channel"]).where("error is null")
    values = {f: F.col(f).cast("double") for f in rules.features}
    missing = {f: F.isnan(x) | ((x == 0) & F.lit(rules.rule(f).zero_means_missing)) for f, x in values.items()}
    cleaned = {f: F.when(missing[f], F.lit(fills.values[f])).otherwise(x) for f, x in values.items()}
    incomplete = F.greatest(*missing.values()).alias("incomplete")
    scored = model.predict_versions(typed.select("*", incomplete), ["channel", "incomplete"], {"as_typed": values, "as_cleaned": cleaned})
    return scored.groupBy("channel").agg(
        F.count("*").alias("n_requests"), F.count_if("incomplete").alias("n_incomplete"),
        F.count_if(F.col("as_typed") < F.col("as_cleaned")).alias("n_to_positive"),
        F.count_if(F.col("as_typed") > F.col("as_cleaned")).alias("n_to_negative"))
