"""Language identification is judged on texts it did not learn from."""

from __future__ import annotations

import pytest

from screenlab.llm.languages import document_languages, identify_languages


def test_held_out_accuracy(spark, sf_mid):
    truth = spark.read.parquet(f"{sf_mid}/documents.parquet").where("length(text) > 40").select("doc_id", "lang")
    rows = document_languages(spark, sf_mid).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.fixture(scope="module")
def labelled(spark):
    # Two made-up languages with letters of their own.
    rows = [("aa", "bala kala mala sala " * 20), ("bb", "tyri xyri wyri zyri " * 20), (None, "qqq"), ("aa", None)]
    return spark.createDataFrame(rows, "lang string, text string")


def test_mixed_texts_have_both_languages(spark, labelled):
    texts = ["kala mala " * 30, "kala mala " * 30 + "xyri wyri " * 15, None, "", "12 !?", "ty"]
    frame = spark.createDataFrame([(i, t, "bb") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    rows = {r.doc_id: r for r in identify_languages(frame, labelled).collect()}
    assert rows[0].lang_pred == "aa" and set(rows[0].languages) == {"aa"}
    assert rows[1].lang_pred == "aa" and rows[1].languages["bb"] == pytest.approx(1 / 3, abs=0.05)
    assert [(rows[i].lang_pred, rows[i].score) for i in (2, 3, 4)] == [("und", 0.0)] * 3
    assert rows[5].lang_pred == "bb"


def test_empty_tables(spark, labelled):
    frame = spark.createDataFrame([(1, "kala")], "doc_id long, text string")
    assert identify_languages(frame, labelled.limit(0)).collect()[0].lang_pred == "und"
    assert identify_languages(frame.limit(0), labelled).count() == 0


def test_numbers_are_no_letters(spark):
    labelled = spark.createDataFrame([("the cat sat on the mat " * 9, "en")], "text string, lang string")
    texts = spark.createDataFrame([(1, "½ ② Ⅷ 12"), (2, "the cat")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(texts, labelled).collect()} == {1: "und", 2: "en"}
