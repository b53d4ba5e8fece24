"""Removed strings must equal those found by looking up every 50-byte string."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from screenlab.llm import repeated_bytes, shared_keys
from screenlab.llm.repeated_bytes import alike, remove_repeated_bytes


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple]:
    data = {i: (t or "").encode() for i, t in texts.items()}
    first: dict[bytes, int] = {}
    for doc in sorted(data):
        for i in range(len(data[doc]) - 49):
            first.setdefault(data[doc][i:i + 50], doc)
    out = {}
    for doc, row in data.items():
        gone = np.zeros(len(row), dtype=bool)
        for i in range(len(row) - 49):
            if first[row[i:i + 50]] < doc:
                gone[i:i + 50] = True
        spans = int(np.sum(np.diff(np.r_[0, gone.astype(int)]) == 1))
        kept = bytes(b for b, g in zip(row, gone) if not g)
        out[doc] = (len(row), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def result(frame) -> dict[int, tuple]:
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated_bytes(frame).collect()}


def test_groups_of_equal_strings():
    draw = random.Random(1)
    text = np.frombuffer(b"\xff" + b"".join(bytes(draw.choices(b"ab", k=draw.randint(1, 30))) + b"\xff" for _ in range(40)), np.uint8)
    places = defaultdict(set)
    for i in range(len(text) - 5):
        if 0xFF not in text[i:i + 5]:
            places[text[i:i + 5].tobytes()].add(i)
    got = defaultdict(set)
    for i, group in enumerate(alike(text, 5).tolist()):
        if group >= 0:
            got[group].add(i)
    assert sorted(map(sorted, got.values())) == sorted(sorted(p) for p in places.values() if len(p) > 1)


@pytest.mark.parametrize("block_bytes", [3_000, 4_000_000])
def test_planted_and_periodic_strings(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(shared_keys, "BLOCK_BYTES", block_bytes)
    draw = random.Random(9)
    letters = lambda n: "".join(draw.choices("abcdefgh é\n", k=n))
    passages = [letters(n) for n in (40, 49, 50, 51, 80, 300)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: "a" * 120, 3: "a" * 60, 4: "ab" * 40, 5: "ab" * 30, 6: "\x00" * 70, 7: "\x00" * 55}
    for doc in range(8, 150):
        texts[doc] = "".join(draw.choice([letters(draw.randint(0, 70)), draw.choice(passages)]) for _ in range(4))
    frame = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, part int")
    assert result(frame) == brute_force(texts)


def test_a_phrase_in_many_surroundings_is_dealt_string_by_string(spark, monkeypatch):
    monkeypatch.setattr(shared_keys, "BLOCK_BYTES", 3_000)
    monkeypatch.setattr(repeated_bytes, "SAMPLED", 1)
    monkeypatch.setattr(repeated_bytes, "HOT_PIECES", 20)
    draw = random.Random(3)
    letters = lambda n: "".join(draw.choices("abcdefgh", k=n))
    ends = [letters(40) for _ in range(30)]
    texts: dict[int, str | None] = {i: letters(60) + " under the terms of the licence " + draw.choice(ends) for i in range(200)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    hot = repeated_bytes.hot_runs(frame)
    found = repeated_bytes.cut_pieces(pa.chunked_array([list(texts.values())]), hot)
    near = np.isin(repeated_bytes.runs_of(found), hot)
    assert near.sum() > 200 and (found.sizes[near] == 1).all()
    assert result(frame) == brute_force(texts)


def test_documents(spark, sf_small):
    frame = spark.read.parquet(f"{sf_small}/documents.parquet")
    assert result(frame) == brute_force({r.doc_id: r.text for r in frame.collect()})
    assert remove_repeated_bytes(frame.limit(0)).count() == 0
