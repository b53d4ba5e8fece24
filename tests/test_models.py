"""Models: formulas against NumPy, learning checks and save/reload."""

from __future__ import annotations

import math
import tempfile

import numpy as np

from screenlab.ml.boosting import (BoostedTreesModel, BoostParams, Descent, Tree, add_tree, add_tree_to_blocks, blocks_of, fit_boosted_trees,
                                    level_sums)
from screenlab.ml.logistic import fit_penalised_logistic
from screenlab.ml.svm import cubic_features, cubic_terms
from screenlab.plans import modeling
from screenlab.plans.prepare import feature_rows

FEATURES = ["glucose", "insulin", "bmi", "age"]


def _numpy_logistic(x, y):
    xa = np.hstack([x, np.ones((len(x), 1))])
    s = np.where(y == 1, 1.0, -1.0)
    theta = np.zeros(xa.shape[1])
    for _ in range(100):
        m = xa @ theta
        p = 1 / (1 + np.exp(s * m))
        g = theta - xa.T @ (s * p)
        h = np.eye(len(theta)) + (xa * (p * (1 - p))[:, None]).T @ xa
        step = np.linalg.solve(h, g)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    return theta


def test_logistic_matches_newton_in_numpy(spark, sf_small):
    rows = feature_rows(spark, sf_small).toPandas()
    model = fit_penalised_logistic(spark.createDataFrame(rows), FEATURES, "outcome")
    theta = _numpy_logistic(rows[FEATURES].to_numpy(float), rows["outcome"].to_numpy())
    assert np.allclose(model.weights, theta[:4], rtol=1e-6, atol=1e-9)
    assert math.isclose(model.intercept, theta[4], rel_tol=1e-6)


def test_logistic_beats_majority(spark, sf_small):
    out = modeling.logistic_regression(spark, sf_small).toPandas()
    acc = (out["outcome"] == out["prediction"]).mean()
    majority = max(out["outcome"].mean(), 1 - out["outcome"].mean())
    assert acc > majority


def test_cubic_map_reproduces_kernel(spark):
    assert len(cubic_terms(4)) == 20
    gamma = 0.01
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0), (0.5, -1.0, 2.0, 0.0)], "glucose double, insulin double, bmi double, age double")
    a, b = [np.array(r.features) for r in df.select(cubic_features(df, FEATURES, gamma, "features")).collect()]
    x, z = np.array([1.0, 2.0, 3.0, 4.0]), np.array([0.5, -1.0, 2.0, 0.0])
    assert math.isclose(a @ b, (gamma * x @ z) ** 3, rel_tol=1e-12)


def test_boosting_learns_and_round_trips(spark, sf_small):
    rows = feature_rows(spark, sf_small).persist()
    model = fit_boosted_trees(rows, FEATURES, "outcome", BoostParams(rounds=10, gamma=5, alpha=0.85))
    before = {r.screening_id: r.prediction for r in model.transform(rows, ["screening_id"]).collect()}
    path = tempfile.mkdtemp(prefix="model-")
    model.save(spark, path)
    loaded = BoostedTreesModel.load(spark, path)
    after = {r.screening_id: r.prediction for r in loaded.transform(rows, ["screening_id"]).collect()}
    assert before == after
    truth = {r.screening_id: r.outcome for r in rows.select("screening_id", "outcome").collect()}
    acc = sum(before[k] == truth[k] for k in truth) / len(truth)
    majority = max(sum(truth.values()), len(truth) - sum(truth.values())) / len(truth)
    assert acc > majority


def test_boosting_missing_values_follow_default_branch(spark):
    # Made-up rows: the feature is missing for some positives.
    data = [(float(i), int(i > 10)) for i in range(1, 21)] + [(None, 1)] * 6
    df = spark.createDataFrame(data, "x double, y int")
    model = fit_boosted_trees(df, ["x"], "y", BoostParams(rounds=5))
    scored = model.transform(spark.createDataFrame([(None,), (2.0,), (19.0,)], "x double"), ["x"]).collect()
    assert [r.prediction for r in scored] == [1, 0, 1]


def test_model_roundtrip_law(spark, sf_small):
    rows = modeling.model_roundtrip(spark, sf_small).collect()
    nb = {r.screening_id: r.prediction for r in modeling.gaussian_nb(spark, sf_small).collect()}
    assert all(r.prediction_before == r.prediction_after == nb[r.screening_id] for r in rows)


def test_level_sums_match_numpy(spark):
    rng = np.random.default_rng(5)
    bins, label, margin = rng.integers(-1, 4, (300, 2)), rng.integers(0, 2, 300), rng.normal(size=300)
    work = spark.createDataFrame(
        [(int(a), int(b), float(y), 2.0, float(m)) for (a, b), y, m in zip(bins, label, margin)],
        "b0 int, b1 int, _y double, _w double, _m double").repartition(5)
    # One cut: rows whose first bin is under 2 go left, missing ones go right.
    tree = Tree(feature=[0, -1, -1], threshold=[0.0] * 3, cut_bin=[2, 0, 0], default_left=[False, True, True],
                left=[1, -1, -1], right=[2, -1, -1], value=[0.0, -1.0, 1.0])
    g, h = level_sums(work, tree, [1, 2], 2, 5)
    left = (bins[:, 0] >= 0) & (bins[:, 0] < 2)
    chance = 1 / (1 + np.exp(-margin))
    for slot, own in enumerate((left, ~left)):
        for feature in range(2):
            for value in range(-1, 4):
                here = own & (bins[:, feature] == value)
                assert math.isclose(g[slot, feature, value + 1], 2 * (chance - label)[here].sum(), abs_tol=1e-9)
                assert math.isclose(h[slot, feature, value + 1], 2 * (chance * (1 - chance))[here].sum(), abs_tol=1e-9)
    moved = sorted(r._m for r in add_tree(work, tree, 2).collect())
    assert np.allclose(moved, np.sort(margin + np.where(left, -1.0, 1.0)))


def test_blocks_of_rows_give_the_sums_and_margins_of_the_rows(spark):
    rng = np.random.default_rng(6)
    rows = [(int(a), int(b), float(rng.integers(0, 2)), 1.0 + int(a) % 2, float(rng.normal())) for a, b in rng.integers(-1, 4, (200, 2))]
    work = spark.createDataFrame(rows, "b0 int, b1 int, _y double, _w double, _m double").repartition(3)
    tree = Tree(feature=[1, -1, -1], threshold=[0.0] * 3, cut_bin=[1, 0, 0], default_left=[True] * 3,
                left=[1, -1, -1], right=[2, -1, -1], value=[0.0, -1.0, 1.0])
    blocks = blocks_of(work, 2).persist()
    assert np.allclose(level_sums(blocks, tree, [2], 2, 5), level_sums(work, tree, [2], 2, 5))
    moved = np.concatenate([block[3] for block in add_tree_to_blocks(blocks, tree).collect()])
    assert np.allclose(np.sort(moved), sorted(r._m for r in add_tree(work, tree, 2).collect()))


def test_table_look_ups_lead_rows_to_their_leaves():
    tree = Tree(feature=[0, 1, -1, -1, -1], threshold=[0.0] * 5, cut_bin=[3, 2, 0, 0, 0], default_left=[False, True, True, True, True],
                left=[1, 3, -1, -1, -1], right=[2, 4, -1, -1, -1], value=[0.0] * 5)
    bins = np.random.default_rng(7).integers(0, 6, (2, 100)).astype(np.uint16)

    def leaf(first: int, second: int) -> int:
        if first == 0 or first - 1 >= 3:
            return 2
        return 3 if second == 0 or second - 1 < 2 else 4

    found = Descent(tree, 6).leaves(bins, slice(20, 100))
    assert found.tolist() == [leaf(a, b) for a, b in bins[:, 20:].T.tolist()]


def test_scores_follow_the_thresholds_of_the_trees():
    cuts = [[1.0, 2.5], [0.5]]
    tree = Tree(feature=[0, 1, -1, -1, -1], threshold=[2.5, 0.5, 0.0, 0.0, 0.0], cut_bin=[2, 1, 0, 0, 0],
                default_left=[False, True, True, True, True], left=[1, 3, -1, -1, -1], right=[2, 4, -1, -1, -1], value=[0.0, 0.0, 4.0, 1.0, 2.0])
    model = BoostedTreesModel(["a", "b"], cuts, 0.5, [tree, tree], BoostParams())
    x = np.array([[2.4, 0.4], [2.4, 0.5], [2.5, 0.0], [np.nan, 0.0], [-np.inf, np.nan], [np.inf, 0.0]])
    assert model.margins(x).tolist() == [2.5, 4.5, 8.5, 8.5, 2.5, 8.5]
