"""Each stage's decisions take effect, and clean documents pass."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_in_a_row(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        docs = stage(spark, docs, sf_mid).cache()
        kept[name] = docs.select("doc_id").distinct().count()
        assert kept[name] <= before
        if name != "packing":
            assert docs.columns == columns
    assert 900 < kept["languages"] and 500 < kept["near_copies"] <= kept["languages"]
    assert kept["benchmark_leaks"] == kept["personal_data"] == kept["packing"]


def test_copies_with_a_fifth_of_their_passages_changed_are_dropped(spark):
    words = [f"w{i}" for i in range(204)]
    edited = list(words)
    for place in (20, 60, 100, 140):
        edited[place] = f"x{place}"
    # 180 of 220 distinct five-word passages are common: 0.82.
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()] == [1]


def test_rows_with_missing_and_repeated_ids(spark):
    # The texts and addresses are made up for this test.
    one, two = (" ".join(f"{letter}{i}" for i in range(30)) for letter in "vw")
    rows = [(None, f"{one} ann@example.org"), (7, f"{two} bob@example.org"), (7, one), (5, two), (5, two), (None, two), (3, ""), (3, ""), (4, "")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    blanked = corpus_pipeline.blank_personal_data(spark, docs, "").collect()
    texts = [t.replace("ann@example.org", "<email>").replace("bob@example.org", "<email>") for _, t in rows]
    assert sorted((r.text, r.n_chars) for r in blanked) == sorted((t, len(t)) for t in texts)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(3, ""), (4, ""), (5, two), (7, one)]


def test_clashing_names_and_empty_tables(spark, sf_small):
    text = spark.read.parquet(f"{sf_small}/documents.parquet").where("lang is not null").first().text
    docs = spark.createDataFrame([(1, text, "en", "web", "a", "b", "c")],
                                 "doc_id long, text string, lang string, source string, row_key string, `row.x` string, length_before string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf_small)
        assert out.columns == docs.columns
        assert [(r.row_key, r.length_before) for r in out.collect()] == [("a", "c")]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf_small).count() == 0
