"""Periodic runs must equal those found by trying every period at every place."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from screenlab.llm.periodic_runs import collapse_periodic_runs, find_runs, summarise_runs


def brute_force(words: list) -> list[tuple[int, int, int]]:
    """Every stretch that a period cannot extend, with its smallest period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start + period
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            if stop - start >= max(12, 2 * period):
                found.setdefault((start, stop - start), period)
            start = stop - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def random_words(draw: random.Random) -> list[int]:
    words: list[int] = []
    while len(words) < draw.randint(1, 160):
        piece = [draw.randint(0, draw.choice([0, 1, 2, 50])) for _ in range(draw.randint(1, 40))]
        piece = piece * draw.choice([1, 1, 2, 3, 7]) + piece[:draw.randint(0, len(piece))]
        if draw.random() < 0.3:
            piece[draw.randrange(len(piece))] = 99
        words += piece
    return words


@pytest.mark.parametrize("seed", range(300))
def test_random_words(seed):
    words = random_words(random.Random(seed))
    assert [tuple(r) for r in find_runs(np.array(words)).tolist()] == brute_force(words)


def test_fibonacci_word():
    a, b = [0], [0, 1]
    while len(b) < 600:
        a, b = b, b + a
    assert [tuple(r) for r in find_runs(np.array(b)).tolist()] == brute_force(b)


def test_long_texts_take_seconds():
    start, n = time.time(), 300_000
    assert find_runs(np.zeros(n, dtype=np.int64)).tolist() == [[0, n, 1]]
    split = np.zeros(n, dtype=np.int64)
    split[n // 3] = 1
    assert find_runs(split).tolist() == [[0, n // 3, 1], [n // 3 + 1, n - n // 3 - 1, 1]]
    assert time.time() - start < 60


def test_documents_with_odd_rows(spark):
    rows = [(1, "a b c " * 10 + "d"), (1, "a b c " * 10 + "d"), (None, "x\u00a0y\t\n" * 12), (3, None), (4, ""), (5, " \n "), (6, "one two")]
    frame = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, runs string")
    got = sorted((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_periodic_runs(frame).collect())
    assert got == [(0, 12, [(0, 12, 1)], "x\u00a0y"), *[(1, 31, [(0, 30, 3)], "a b c d")] * 2,
                   (3, 0, [], ""), (4, 0, [], ""), (5, 0, [], ""), (6, 2, [], "one two")]
    assert collapse_periodic_runs(frame.limit(0)).count() == 0


def test_summary_names_the_longest_run(spark):
    text = "a b " * 8 + "| " + "c d e " * 5 + "f " + "g h " * 8
    row = summarise_runs(spark.createDataFrame([(1, text), (2, "none")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (3, 0, 16, 2, 8000)
    assert tuple(row[1])[1:6] == (0, None, None, None, None)
    assert row[1].runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
