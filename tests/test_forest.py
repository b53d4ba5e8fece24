"""The random forest: cuts against brute force, full growth, and parts of large nodes."""

from __future__ import annotations

import numpy as np
import pytest

from screenlab.ml.forest import Forest, best_cuts, draw_samples, grow, impurity_of, leaf_shares


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_best_cut_equals_brute_force(impurity):
    rng = np.random.default_rng(1)
    x, node = rng.integers(0, 6, 60).astype(float), rng.integers(0, 4, 60)
    x[node == 3] = 2.0
    weight, label = rng.integers(1, 4, 60).astype(float), rng.integers(0, 2, 60)
    cost, threshold = best_cuts(x, node, weight, weight * label, 4, impurity)
    for i in range(4):
        own = node == i
        expected = np.inf
        for cut in np.unique(x[own])[1:]:
            sides = [own & (x < cut), own & (x >= cut)]
            expected = min(expected, sum(
                weight[s].sum() * float(impurity_of(np.array([np.average(label[s], weights=weight[s])]), impurity)[0])
                for s in sides))
        assert cost[i] == pytest.approx(expected)
        assert np.isinf(threshold[i]) == np.isinf(expected)


def test_sorted_rows_give_the_same_cuts():
    rng = np.random.default_rng(2)
    x, node, weight = rng.integers(0, 9, 80).astype(float), rng.integers(0, 5, 80), rng.integers(1, 4, 80).astype(float)
    ones, order = weight * rng.integers(0, 2, 80), np.lexsort((x, node))
    plain = best_cuts(x, node, weight, ones, 5, "gini")
    np.testing.assert_array_equal(plain, best_cuts(x[order], node[order], weight[order], ones[order], 5, "gini", in_order=True))


def test_trees_grow_until_leaves_are_pure():
    rng = np.random.default_rng(2)
    x = rng.random((500, 4))
    label = rng.integers(0, 2, 500).astype(float)
    tree = grow(x, label, np.ones(500), "gini", np.random.default_rng(3))
    assert (leaf_shares(x, *tree) == label).all()


def test_rows_that_cannot_be_told_apart_share_a_leaf():
    x, label = np.ones((4, 2)), np.array([0.0, 1.0, 1.0, 1.0])
    feature, _, _, share = grow(x, label, np.ones(4), "entropy", np.random.default_rng(0))
    assert feature.tolist() == [-1] and share.tolist() == [0.75]


@pytest.mark.parametrize("task_rows", [1000, 40])
def test_forest_learns_and_repeats_itself(spark, task_rows):
    # Made-up rows: the label follows x, one row has no x, and one row occurs many times.
    rows = [(i, float(i % 100), float(i % 7), int(i % 100 >= 50)) for i in range(200)]
    rows += [(200 + i, 10.0, 1.0, 0) for i in range(50)] + [(250, None, 1.0, 1)]
    df = spark.createDataFrame(rows, "id long, x double, z double, y int")
    results = []
    for _ in range(2):
        model = Forest.fit(df, ["x", "z"], "y", trees=5, seed=4, task_rows=task_rows)
        results.append({r.id: r.prediction for r in model.transform(df, ["id"]).collect()})
    assert bool(model.cuts) == (task_rows == 40)
    assert results[0] == results[1] and len(results[0]) == len(rows)
    assert sum(results[0][i] == y for i, _, _, y in rows) > 0.9 * len(rows)


@pytest.mark.parametrize("bucket_rows", [20_000, 7])
def test_samples_are_as_large_as_the_training_set(spark, bucket_rows):
    copies = {float(i): 1 + i % 3 for i in range(60)} | {99.0: 5000}
    distinct = spark.createDataFrame([(x, 1.0, n) for x, n in copies.items()], "x0 double, y double, copies long")
    drawn = draw_samples(distinct, ["x0", "y"], 40, 3, bucket_rows).toPandas()
    assert drawn.groupby("tree").w.sum().tolist() == [sum(copies.values())] * 40
    mean = drawn.groupby("x0").w.sum() / 40
    assert abs(mean[99.0] - 5000) < 30 and abs(mean.drop(99.0).sum() - 119) < 12
    assert draw_samples(distinct.limit(0), ["x0", "y"], 40, 3).count() == 0
