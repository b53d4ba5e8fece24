"""Text quality by weak supervision.

Simple rules vote that a text is good or bad, or abstain.  How far each rule can
be trusted is not set by hand: expectation-maximisation estimates, from how the
rules agree over the whole corpus, how often each votes either way on good and
on bad texts.  Where some texts are labelled, they anchor what good means.  A text is kept by its probability of being good given all votes,
so one failed rule does not remove it and many weak signs can.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlab.llm.text_stats import describe_texts
from screenlab.llm.texts import map_slices, stored
from screenlab.sources.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
ABSTAIN, GOOD, BAD = 0, 1, 2

COUNTS = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_digits", "n_sentences",
          "n_lines", "n_dup_lines", "n_repeat_words"]


def _ratio(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def rules() -> dict[str, Column]:
    """The votes by name; each is 0 (abstain), 1 (good) or 2 (bad)."""
    symbols, capitals = _ratio("n_symbols", "n_words"), _ratio("n_capitals", "word_chars")
    digits, word_length = _ratio("n_digits", "word_chars"), _ratio("word_chars", "n_words")
    sentences = _ratio("n_sentences", "n_words")
    lines, repeats = _ratio("n_dup_lines", "n_lines"), _ratio("n_repeat_words", "n_words")
    return {
        "few_symbols": _vote(symbols < 0.02, symbols > 0.1),
        "few_capitals": _vote(capitals < 0.1, capitals > 0.3),
        "few_digits": _vote(digits < 0.05, digits > 0.2),
        "usual_word_length": _vote(word_length.between(3.5, 8), ~word_length.between(3, 12)),
        "has_sentences": _vote(sentences.between(0.02, 0.3), ~sentences.between(0.005, 0.6)),
        "own_lines": _vote((F.col("n_lines") > 2) & (lines < 0.1), (F.col("n_dup_lines") > 2) & (lines > 0.3)),
        "own_phrases": _vote(repeats < 0.1, repeats > 0.3),
    }


def fit_votes(votes: np.ndarray, weights: np.ndarray, labels: np.ndarray | None = None, rounds: int = 500) -> np.ndarray:
    """The probability of being good for each vote pattern.

    ``votes`` has a row per pattern, ``weights`` how many texts show it, and
    ``labels`` whether these are known to be good (1) or bad (0), else NaN.  Good
    texts are one class; bad ones are a class per rule, as texts that are bad in
    different ways draw different votes.  Every class starts from the votes cast,
    and every rate is smoothed by one text, so a rule that never votes has no say.
    Known texts stay in their class, which keeps a common kind of junk from being
    taken for a trait of good texts.
    """
    labels = np.full(len(votes), np.nan) if labels is None else labels
    cast = np.stack([votes == GOOD, votes == BAD], axis=2).astype(float)
    against = votes == BAD
    n_against = against.sum(axis=1, keepdims=True)
    kinds = np.where(n_against > 0, 0.9 * against / np.maximum(n_against, 1), 0.1 / votes.shape[1])
    likely = np.column_stack([1 - kinds.sum(axis=1), kinds])
    possible = np.column_stack([labels != 0, np.repeat((labels != 1)[:, None], votes.shape[1], axis=1)])
    share = _normal(likely * possible)
    for _ in range(rounds):
        texts = weights[:, None] * share
        counts = np.einsum("pk,prv->krv", texts, cast) + 1
        log_rates = np.log(counts / counts.sum(axis=2, keepdims=True))
        log_odds = np.einsum("prv,krv->pk", cast, log_rates) + np.log(texts.sum(axis=0) + 1)
        likely = np.exp(np.maximum(log_odds - log_odds.max(axis=1, keepdims=True), -500))
        before, share = share, _normal(likely * possible)
        if np.abs(share - before).max() < 1e-9:
            break
    return _normal(likely)[:, 0]


def _normal(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def score_quality(documents: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Counts, votes and ``p_good`` of every text.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  One
    row per input row, repeated rows included; a null text counts as empty.
    ``labels`` names texts known to be good or bad (``doc_id``, ``quality`` 1 or 0);
    a text labelled both ways counts as bad.  The driver only sees the distinct
    vote patterns, at most three to the number of rules, by label.
    """
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = describe_texts(batch.column("text"))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(counts[name], pa.int64()) for name in COUNTS)], ["doc_id", *COUNTS])

    counts = map_slices(documents.select(F.col("doc_id").cast("long"), "text"), work,
                        "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS))
    named = rules()
    voted = stored(counts.withColumns(named), "quality-votes")
    labelled = voted.withColumn("quality", F.lit(None).cast("int"))
    if labels is not None:
        known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
        labelled = voted.join(known, "doc_id", "left")
    patterns = labelled.groupBy(*named, "quality").agg(F.count("*").alias("weight")).toPandas()
    if patterns.empty:
        return voted.withColumn("p_good", F.lit(None).cast("double"))
    weights, known = (patterns.pop(name).to_numpy(dtype=float) for name in ("weight", "quality"))
    patterns["p_good"] = fit_votes(patterns.to_numpy(), weights, known)
    patterns = patterns.drop_duplicates(list(named))
    return voted.join(F.broadcast(documents.sparkSession.createDataFrame(patterns)), list(named), "left")


def kept_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth training on: not too short or repetitive, and probably good."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good")
