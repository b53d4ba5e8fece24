"""Licence phrases must be found wherever a plain search finds them, notices where they were put."""

from __future__ import annotations

import random
import re

from screenlab.llm.licences import NOTICES, document_licences, find_licences

PHRASES = [n for n in NOTICES if n.is_phrase]


def brute_force(text: str | None) -> tuple:
    """Number of words, and every phrase with its place."""
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), sorted((i, p.label) for p in PHRASES for i in range(len(words)) if words[i:i + len(p.words)] == p.words)


def result(frame) -> dict[int, tuple]:
    return {r.doc_id: (r.n_words, sorted((p.start, p.label) for p in r.found if p.is_phrase)) for r in find_licences(frame).collect()}


def test_phrases_in_random_words(spark):
    draw = random.Random(5)
    words = sorted({w for n in NOTICES for w in n.words}) + ["é", "x", "Ünder", "½"]
    texts: dict[int, str | None] = {0: None, 1: "", 2: "CC-BY-NC cc by nc", 3: "cc by cc by nc nc", 4: "MIT License. " * 50,
                                    5: "Under the MIT License! " * 3000}
    for doc in range(6, 120):
        row = [draw.choice(words) for _ in range(draw.randint(0, 60))]
        for _ in range(draw.randint(0, 4)):
            at = draw.randint(0, len(row))
            row[at:at] = draw.choice(PHRASES).words[draw.choice([0, 0, 0, 1]):]
        texts[doc] = draw.choice([" ", ", ", "\n"]).join(draw.choice([str.upper, str.lower])(w) for w in row)
    frame = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, words int")
    assert result(frame) == {i: brute_force(t) for i, t in texts.items()}


def test_notices_with_a_changed_word(spark):
    rows = []
    for i, notice in enumerate(NOTICES):
        words, key = notice.words, range(notice.key_start, notice.key_start + len(notice.key.split()))
        rows.append((10 * i, "Some words before. " + notice.text + " and after"))
        other = next((k for k in range(len(words)) if k not in key), None)
        if other is not None:
            rows.append((10 * i + 1, " ".join(words[:other] + ["changed"] + words[other + 1:])))
        broken = words[:key[0]] + ["changed"] + words[key[0] + 1:]
        rows.append((10 * i + 2, " ".join(broken)))
    got = {r.doc_id: {(p.label, p.start) for p in r.found if p.share > 0.5}
           for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, notice in enumerate(NOTICES):
        assert (notice.label, 3) in got[10 * i]
        assert (notice.label, 0) in got.get(10 * i + 1, {(notice.label, 0)})
        assert (notice.label, 0) not in got[10 * i + 2]


def test_documents(spark, sf_mid):
    frame = spark.read.parquet(f"{sf_mid}/documents.parquet")
    texts = {r.doc_id: r.text for r in frame.collect()}
    assert result(frame) == {i: brute_force(t) for i, t in texts.items()}
    report = {r.doc_id: r for r in document_licences(spark, sf_mid).collect()}
    for doc, text in texts.items():
        row, (n_words, places) = report[doc], brute_force(text)
        assert (row.n_words, row.n_base) == (n_words, len(places))
        assert (row.first_word, row.last_word) == (places[0][0], places[-1][0]) if places else (None, None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(",")) and 0 <= row.score <= 1
        assert ("gpl-3" in row.labels) == ("GNU General Public License, version 3" in (text or ""))


def test_empty_table_and_repeated_rows(spark):
    frame = spark.createDataFrame([(None, "cc by nc")] * 2, "doc_id long, text string")
    assert [len(r.found) for r in find_licences(frame).collect()] == [1, 1]
    assert find_licences(frame.limit(0)).count() == 0
