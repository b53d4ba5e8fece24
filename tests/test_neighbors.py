"""Exact nearest neighbours and KNN filling against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
from screenlab.operators.neighbors import Tiles, _nearest_in_tile, knn


def _dist(p, q):
    s, shared = 0.0, 0
    for x, y in zip(p, q):
        if x is not None and y is not None:
            s += (x - y) ** 2
            shared += 1
    return None if shared == 0 else math.sqrt(len(p) / shared * s)


def test_knn_matches_brute_force_with_missing_and_duplicates(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        v = [None if rng.random() < 0.15 else float(rng.randint(0, 15)) for _ in range(3)]
        rows.append((i, *v, i % 2))
    rows += [(300 + i, 4.0, 4.0, 4.0, 0) for i in range(25)]          # one crowded point
    rows += [(400, 1000.0, 1000.0, 1000.0, 1)]                         # a far outlier
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, g int")
    got = {}
    for r in knn(df, df, ["a", "b", "c"], 3, qkey="id", dkey="id", group="g", exclude_self=True).collect():
        got.setdefault(r.qid, []).append(r.distance)
    for q in rows:
        cands = sorted(round(d * d, 9) for d in (_dist(q[1:4], x[1:4]) for x in rows
                                                 if x[0] != q[0] and x[4] == q[4]) if d is not None)
        expected = [math.sqrt(c) for c in cands[:3]]
        assert sorted(got.get(q[0], [])) == [pytest_approx(e) for e in expected], q


class pytest_approx(float):
    def __eq__(self, other):
        return abs(float(self) - float(other)) <= 1e-9 * max(1.0, abs(float(self)))

    __hash__ = float.__hash__


def test_knn_ties_returns_every_nearest(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 1.0), (3, -1.0), (4, 5.0)], "id long, x double")
    got = sorted((r.qid, r.did) for r in knn(df, df, ["x"], 1, qkey="id", dkey="id", exclude_self=True,
                                             ties=True).collect() if r.qid == 1)
    assert got == [(1, 2), (1, 3)]


def test_knn_on_a_crowded_value_over_many_tiles(spark):
    rng = random.Random(3)
    rows = [(i, 80.0 if i % 2 else float(rng.randint(0, 900)), float(rng.randint(0, 60))) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    some = df.where("id % 50 = 0 or id % 50 = 1")
    got = {}
    for r in knn(some, df, ["a", "b"], 3, qkey="id", dkey="id", exclude_self=True).collect():
        got.setdefault(r.qid, {})[r["rank"]] = r.did
    for key, a, b in (r for r in rows if r[0] % 50 < 2):
        near = sorted(((a - x) ** 2 + (b - y) ** 2, other) for other, x, y in rows if other != key)[:3]
        assert [got[key][i] for i in (1, 2, 3)] == [other for _, other in near]


def test_a_tile_only_sends_donors_within_the_known_distance():
    rng = np.random.default_rng(4)
    x, y = rng.integers(0, 30, (40, 2)).astype(float), rng.integers(0, 30, (400, 2)).astype(float)
    limit = np.where(np.arange(40) % 2, np.inf, 4.0)
    queries = pa.table({"x0": x[:, 0], "x1": x[:, 1], "_g": np.zeros(40, int), "_qid": np.arange(40), "limit": limit})
    donors = pa.table({"x0": y[:, 0], "x1": y[:, 1], "_did": np.arange(400)})
    found = _nearest_in_tile(queries, donors, 2, 3, True, False, ["_did"]).to_pylist()
    for i in range(40):
        near = sorted((((x[i] - y[j]) ** 2).sum(), j) for j in range(400) if j != i)[:3]
        assert [(r["_d2"], r["_did"]) for r in found if r["_qid"] == i] == [pair for pair in near if pair[0] <= limit[i]]


def test_distance_to_boxes_with_and_without_missing_values():
    tiles = Tiles(2)
    tiles.plant(0, 3, np.array([[0.0, 0.0], [1.0, 2.0], [5.0, 5.0], [6.0, 7.0]]), 2)
    tiles.freeze().measure(np.array([1, 2]), np.array([[0.0, 0.0], [5.0, 5.0]]), np.array([[1.0, 2.0], [6.0, 7.0]]), np.array([2, 2]))
    node = np.array([1, 2, 0])
    assert tiles.gap(np.array([[4.0, 6.0], [4.0, 3.0], [3.0, 3.0]]), node).tolist() == [25.0, 5.0, 0.0]
    # One of two dimensions counts twice; without any the box cannot be reached.
    assert tiles.gap(np.array([[4.0, np.nan], [4.0, 3.0], [np.nan, np.nan]]), node).tolist() == [18.0, 5.0, np.inf]
