"""Removed passages must equal those found by counting all word windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from screenlab.llm import shared_keys
from screenlab.llm.repeated_passages import _inside, cut_paths, meet, pack_edges, remove_repeated_passages, trace_paths, ways_through
from screenlab.llm.texts import find_words, text_bytes, window_hashes


def brute_force(texts: dict[int, str | None]) -> dict[int, tuple]:
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    counts = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    out = {}
    for doc, row in words.items():
        gone = {i + k for i in range(len(row) - 34) if counts[tuple(row[i:i + 35])] > 1 for k in range(35)}
        kept = " ".join(w for i, w in enumerate(row) if i not in gone)
        out[doc] = (len(row), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def result(frame) -> dict[int, tuple]:
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in remove_repeated_passages(frame).collect()}


@pytest.mark.parametrize("block_bytes", [20_000, 4_000_000])
def test_planted_and_periodic_passages(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(shared_keys, "BLOCK_BYTES", block_bytes)
    draw = random.Random(4)
    passages = [[f"p{draw.randint(0, 9999)}" for _ in range(n)] for n in (33, 34, 35, 36, 50, 90)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: "a " * 36, 3: "b " * 35, 4: "a b c " * 13, 5: "é ç " * 400}
    for doc in range(6, 200):
        row = [f"w{draw.randint(0, 9999)}" for _ in range(draw.randint(0, 120))]
        for _ in range(draw.randint(0, 2)):
            at = draw.randint(0, len(row))
            row[at:at] = draw.choice(passages)
        texts[doc] = draw.choice([" ", "\n", " \t"]).join(row)
    frame = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, block int")
    assert result(frame) == brute_force(texts)


def test_documents(spark, sf_mid):
    frame = spark.read.parquet(f"{sf_mid}/documents.parquet")
    assert result(frame) == brute_force({r.doc_id: r.text for r in frame.collect()})
    assert remove_repeated_passages(frame.limit(0)).count() == 0


def graph_of(texts: list[str]) -> tuple[np.ndarray, object, pa.Table]:
    data, offsets = text_bytes(pa.array(texts))
    words = find_words(data, offsets)
    edges, inside = window_hashes(words.hashes, 35), _inside(words)
    return data, words, meet(pack_edges(0, edges[inside], ways_through(edges, inside)[inside], 1))


def test_texts_compact_into_paths_that_end_where_one_branches_off():
    """Two texts share 100 words; a third leaves them after 60 and a fourth never meets them."""
    row = [f"w{i}" for i in range(100)]
    data, words, graph = graph_of([" ".join(row), "\n".join(row), " ".join(row[:60] + ["x"] * 3), "y " * 20])
    starts, sizes, digests = trace_paths(data, words, graph)
    # 26 edges lie in the first 60 words; the last of them is where the third text turns off.
    assert starts.tolist() == [0, 25, 26, 100, 125, 126, 200, 225] and sizes.tolist() == [25, 1, 40, 25, 1, 40, 25, 1]
    assert digests[:3].tolist() == digests[3:6].tolist() and digests[:2].tolist() == digests[6:].tolist()


def test_places_with_other_words_are_not_removed():
    """An edge that only seems repeated, as if hashes were equal by chance, is not confirmed."""
    texts = [" ".join(f"a{i}" for i in range(50)), " ".join(f"b{i}" for i in range(50))]
    data, offsets = text_bytes(pa.array(texts))
    words = find_words(data, offsets)
    edges = window_hashes(words.hashes, 35)[[5, 55]]
    graph = pa.table({"edges": [edges.tobytes()], "straight": [b"\1\1"]})
    digests = trace_paths(data, words, graph)[2]
    assert len(set(digests.tolist())) == 2
    rows = pa.table({"doc_id": [1, 2], "text": texts})
    removed = [cut_paths(rows, graph.append_column("keys", pa.array([keys.tobytes()], pa.binary())))["n_removed"].to_pylist()
               for keys in (digests[:0], digests[:1])]
    assert removed == [[0, 0], [35, 0]]


def test_rows_without_an_id_and_one_very_long_text(spark):
    draw = random.Random(5)
    long = " ".join(f"w{draw.randint(0, 99999)}" for _ in range(300_000))
    part = " ".join(long.split(" ")[1000:1040])
    frame = spark.createDataFrame([(None, part), (None, "a b"), (1, long), (2, "chinese" * 100_000)], "doc_id long, text string")
    rows = remove_repeated_passages(frame).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in rows) == [(0, 2, 0), (0, 40, 40), (1, 300_000, 40), (2, 1, 0)]
