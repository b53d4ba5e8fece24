"""Text counts against plain Python, and the vote model against known labels."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from screenlab.llm.quality import fit_votes, kept_documents, score_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " \n\n", "one two one two one two", "a\na\n\n \na b\na b", "é|é # <x> 你好 b", "x\xa0y z", "w " * 4000]


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    copies = Counter(runs)
    inside = {i + step for i, run in enumerate(runs) if copies[run] > 1 for step in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside))


def test_counts_equal_plain_python(spark, sf_small):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    frame = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in score_quality(frame).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}
    assert score_quality(frame.limit(0)).count() == 0


def test_votes_recover_the_hidden_class():
    draw = np.random.default_rng(3)
    truth = draw.random(20_000) < 0.85
    against = np.where(truth[:, None], 0.0005, np.array([0.9, 0.6, 0.5, 0.3, 0.02]))
    votes = np.where(draw.random(against.shape) < against, 2, 1)
    votes[draw.random(votes.shape) < 0.2] = 0
    patterns, row, weights = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    kept = fit_votes(patterns, weights.astype(float))[row] >= 0.5
    assert (kept == truth).mean() > 0.95


def test_one_bad_vote_can_be_outvoted():
    """The last rule errs on good texts, the first one never does."""
    votes = np.array([[1, 1, 1, 1], [2, 1, 1, 1], [1, 1, 1, 2], [2, 2, 2, 1], [1, 1, 1, 1], [1, 1, 1, 2], [2, 1, 1, 1]])
    weights = np.array([8000.0, 400, 300, 300, 800, 40, 40])
    labels = np.array([np.nan, np.nan, np.nan, np.nan, 1, 1, 0])
    kept = fit_votes(votes, weights, labels)[:4] >= 0.5
    assert kept.tolist() == [True, False, True, False]


def test_verdicts_agree_with_labels_not_seen(spark, sf_mid):
    """Fitted with half of the labels, held against the other half."""
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").where("quality is not null")
    seen = score_quality(documents, labels.where("crc32(cast(doc_id as string)) % 2 = 0"))
    rows = seen.join(labels.where("crc32(cast(doc_id as string)) % 2 = 1"), "doc_id").collect()
    good = [r.p_good >= 0.5 for r in rows if r.quality == 1]
    bad = [r.p_good >= 0.5 for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.97
    assert sum(bad) / len(bad) < 0.1


def test_verdicts_agree_with_labels(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").where("quality is not null")
    rows = kept_documents(spark, sf_mid).where("not base_failed").join(labels, "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.97
    assert sum(bad) / len(bad) < 0.3
