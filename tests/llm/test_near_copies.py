"""Near-duplicate groups must equal those from comparing all pairs of sets."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from screenlab.llm import near_copies
from screenlab.llm.components import connected_components
from screenlab.llm.near_copies import MINIMA, band_shape, find_near_copies


def shingles(text: str | None) -> frozenset:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def components(pairs: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    root = {n: n for n in nodes}

    def top(n: int) -> int:
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def brute_force(texts: dict[int, str | None], least_percent: int = 85) -> dict[int, tuple[int, int, bool]]:
    sets = {i: shingles(t) for i, t in texts.items()}
    ids = [i for i in sets if sets[i]]
    pairs = [(a, b) for k, a in enumerate(ids) for b in ids[:k]
             if 100 * len(sets[a] & sets[b]) >= least_percent * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c, c == i) for i, c in components(pairs, list(sets)).items()}


def result(frame, *limit: int) -> dict[int, tuple[int, int, bool]]:
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in find_near_copies(frame, *limit).collect()}


def test_documents_equal_brute_force(spark, sf_mid):
    frame = spark.read.parquet(f"{sf_mid}/documents.parquet")
    assert result(frame) == brute_force({r.doc_id: r.text for r in frame.collect()})


def test_documents_at_a_lower_limit(spark, sf_mid):
    frame = spark.read.parquet(f"{sf_mid}/documents.parquet")
    texts = {r.doc_id: r.text for r in frame.collect()}
    assert result(frame, 80) == brute_force(texts, 80) != brute_force(texts)


def test_bands_find_nearly_all_pairs_at_the_limit():
    for percent in (50, 70, 80, 85, 95):
        bands, size = band_shape(percent)
        assert bands * size <= MINIMA // 2
        assert (1 - (percent / 100) ** size) ** bands < 0.001 or size == 1


@pytest.mark.parametrize("edits", [3, 8])
def test_large_group_of_edited_copies(spark, edits):
    draw = random.Random(edits)
    base = [f"w{draw.randint(0, 10**6)}" for _ in range(200)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: "A b", 3: "a  B", 4: " \n", 5: "a b c"}
    for i in range(6, 400):
        words = list(base)
        for _ in range(draw.randint(0, edits)):
            words[draw.randrange(200)] = f"x{draw.randint(0, 10**6)}"
        texts[i] = " ".join(words)
    frame = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, component_id int")
    assert result(frame) == brute_force(texts)


def test_families_that_are_nearly_alike_in_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE_LOAD", 20_000)
    draw = random.Random(4)
    base = [f"w{i}" for i in range(300)]
    other = [f"y{i}" if i % 60 == 7 else word for i, word in enumerate(base)]
    texts: dict[int, str | None] = {}
    for i in range(160):
        words = list(base if i % 2 else other)
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(300)] = f"x{draw.randint(0, 10**6)}"
        texts[i] = " ".join(words)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for percent in (85, 90):
        assert result(frame, percent) == brute_force(texts, percent)


def test_tiles_are_small_and_bring_all_components_together(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE_LOAD", 20)
    owners = {i: 0 if i < 100 else 100 if i < 180 else i - i % 2 for i in range(240)}
    placed = spark.createDataFrame([(5, i, 1, c) for i, c in owners.items()] + [(6, 1, 1, 0), (6, 2, 1, 0)],
                                   "bucket long, doc_id long, load long, component long")
    tasks = defaultdict(lambda: ([], []))
    for row in near_copies.tile_pairs(placed).collect():
        tasks[row.task][row.side].append(row.doc_id)
    met = {frozenset((a, b)) for low, high in tasks.values() for a in low for b in high or low}
    assert all(frozenset((a, b)) in met for a in owners for b in owners if owners[a] != owners[b])
    assert max(len(low) + len(high) for low, high in tasks.values()) < 100


def test_odd_tables(spark):
    frame = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "a b")], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.component_id) for r in find_near_copies(frame).collect())
    assert rows == [(0, None), (1, 1), (1, 1), (2, 1)]
    assert find_near_copies(frame.limit(0)).count() == 0


def test_components_of_long_chains_and_stars(spark):
    draw = random.Random(1)
    pairs = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    pairs += [tuple(draw.sample(range(300, 500), 2)) for _ in range(120)]
    nodes = sorted({n for a, b in pairs if a != b for n in (a, b)})
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == components([(a, b) for a, b in pairs if a != b], nodes)
