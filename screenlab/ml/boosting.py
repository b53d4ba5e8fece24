"""Gradient-boosted decision trees for binary log loss, with L1 leaf
shrinkage (alpha) and a split-gain floor (gamma).

Training (Chen and Guestrin's second-order boosting, histogram variant):

* Each feature is cut once at up to ``max_bins - 1`` approximate quantiles;
  a row's bin is the number of cut points at or below its value, so
  ``bin < k`` is the same test as ``value < cut[k-1]``.  Missing values get
  bin -1 and follow a learned default branch.
* Rows with equal bins and label are collapsed into one weighted row before
  any tree is grown: they can never be separated, so this is exact.
* The rows are cached as blocks of arrays.  A fit takes hundreds of passes over
  them, which cost no planning, no shuffle and no conversion of rows this way.
* Trees grow level by level.  One pass per level leads every row down the tree by
  table look-ups, a cache-sized chunk at a time, and sums the gradient and Hessian
  by (node, feature, bin); the driver sees only each task's histogram (nodes x
  features x bins) and picks each node's best split.
* After each tree the blocks' margins are updated and cached again; lineage is
  cut with a reliable checkpoint every few rounds.

Scoring leads Arrow batches down every tree in the same way (``mapInPandas``).
"""

from __future__ import annotations

import json
import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_checkpoint_dir, read_text, ship_package, write_text
from .common import written

BLOCK_ROWS = 250_000
CHUNK_ROWS = 1 << 15
# A task has at least and at most about this many rows, unless all cores are busy anyway.
LEAST_TASK_ROWS, MOST_TASK_ROWS = 20_000, 4_000_000

# Bins (one array per feature; 0 for missing values, else the bin plus 1), label, weight and
# margin of some training rows.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass
class BoostParams:
    rounds: int = 100
    eta: float = 0.3
    max_depth: int = 6
    reg_lambda: float = 1.0
    gamma: float = 0.0
    alpha: float = 0.0
    min_child_weight: float = 1.0
    max_bins: int = 256
    checkpoint_every: int = 10

    @classmethod
    def from_spec(cls, params: dict) -> "BoostParams":
        out = cls()
        if "gamma" in params:
            out.gamma = float(params["gamma"])
        if "alpha" in params:
            out.alpha = float(params["alpha"])
        if "trees" in params:
            out.rounds = int(params["trees"])
        return out


def soft_threshold(g: np.ndarray | float, alpha: float):
    return np.sign(g) * np.maximum(np.abs(g) - alpha, 0.0)


def node_score(g, h, p: BoostParams):
    t = soft_threshold(g, p.alpha)
    return t * t / (h + p.reg_lambda)


def leaf_value(g: float, h: float, p: BoostParams) -> float:
    return float(-p.eta * soft_threshold(g, p.alpha) / (h + p.reg_lambda))


@dataclass
class Tree:
    """Nodes in arrays; a node with ``feature == -1`` is a leaf."""
    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    cut_bin: list[int] = field(default_factory=list)
    default_left: list[bool] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)

    def add(self) -> int:
        self.feature.append(-1)
        self.threshold.append(0.0)
        self.cut_bin.append(0)
        self.default_left.append(True)
        self.left.append(-1)
        self.right.append(-1)
        self.value.append(0.0)
        return len(self.feature) - 1


class Descent:
    """Leads rows down a tree by a table of the next node for every node and bin."""

    def __init__(self, tree: Tree, width: int):
        feature, value = np.array(tree.feature), np.arange(width)
        self.width, self.feature = width, np.maximum(feature, 0)
        missing_left, cut, left, right = (
            np.array(column)[:, None] for column in (tree.default_left, tree.cut_bin, tree.left, tree.right))
        after = np.where(np.where(value == 0, missing_left, value <= cut), left, right)
        # Rows stay in the leaf that they have reached.
        self.after = np.where(feature[:, None] >= 0, after, np.arange(len(feature))[:, None]).ravel()
        self.levels, nodes = 0, [0]
        while nodes := [child for node in nodes if feature[node] >= 0 for child in (tree.left[node], tree.right[node])]:
            self.levels += 1

    def leaves(self, bins: np.ndarray, rows: slice) -> np.ndarray:
        """The node without children that each of these rows of ``bins`` falls into."""
        place, start = np.arange(rows.start, rows.stop), self.feature * bins.shape[1]
        node = np.zeros(len(place), dtype=np.int64)
        for _ in range(self.levels):
            value = bins.ravel().take(start.take(node) + place)
            node = self.after.take(node * self.width + value)
        return node


def _chunks(rows: int) -> Iterator[slice]:
    """Rows of a block, few enough at a time to stay in the processor's cache."""
    for start in range(0, rows, CHUNK_ROWS):
        yield slice(start, min(rows, start + CHUNK_ROWS))


def _moved(tree: Tree, bins: np.ndarray, margin: np.ndarray) -> np.ndarray:
    """The margins with the tree's leaf values added."""
    value, descent = np.array(tree.value), Descent(tree, int(bins.max(initial=0)) + 1)
    return np.concatenate([margin[:0], *(margin[rows] + value[descent.leaves(bins, rows)] for rows in _chunks(len(margin)))])


def _bins_of(batch: pa.RecordBatch, count: int) -> np.ndarray:
    return np.stack([batch.column(f"b{i}").to_numpy() + 1 for i in range(count)]).astype(np.uint16)


def blocks_of(work: DataFrame, n_features: int) -> RDD[Block]:
    """The training rows ``b0, b1, ..., _y, _w, _m`` as blocks of arrays."""
    def joined(parts: list[Block]) -> pa.RecordBatch:
        block = tuple(np.concatenate(column, axis=-1) for column in zip(*parts))
        return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.binary())], ["block"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[Block] = []
        for batch in batches:
            label, weight, margin = (batch.column(name).to_numpy() for name in ("_y", "_w", "_m"))
            parts.append((_bins_of(batch, n_features), label.astype(np.float32), weight, margin))
            if sum(len(part[1]) for part in parts) >= BLOCK_ROWS:
                yield joined(parts)
                parts = []
        if parts:
            yield joined(parts)

    return work.mapInArrow(pack, "block binary").rdd.map(lambda row: pickle.loads(row["block"]))


def level_sums(work: DataFrame | RDD[Block], tree: Tree, open_nodes: list[int], n_features: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and Hessian sums by open node, feature and bin (0 for missing values).

    ``work`` has the training rows or their blocks.  Each task adds up its own rows;
    the driver receives one histogram per task."""
    # Rows in finished leaves are added to one more slot, which is left out below.
    slots = len(open_nodes) + 1
    first = np.full(len(tree.feature), len(open_nodes) * width)
    first[open_nodes] = np.arange(len(open_nodes)) * width

    def add_up(blocks: Iterable[Block]) -> Iterator[np.ndarray]:
        sums, descent = np.zeros((2, n_features, slots * width)), Descent(tree, width)
        for bins, label, weight, margin in blocks:
            for rows in _chunks(len(label)):
                start, chance = first[descent.leaves(bins, rows)], 1 / (1 + np.exp(-margin[rows]))
                slopes = weight[rows] * (chance - label[rows]), weight[rows] * chance * (1 - chance)
                for i in range(n_features):
                    cells = start + bins[i, rows]
                    for total, slope in zip(sums[:, i], slopes):
                        total += np.bincount(cells, slope, len(total))
        yield sums[:, :, :-width]

    blocks = work if isinstance(work, RDD) else blocks_of(work, n_features)
    found = sum(blocks.mapPartitions(add_up).collect())
    g, h = found.reshape(2, n_features, len(open_nodes), width).transpose(0, 2, 1, 3)
    return g, h


def add_tree_to_blocks(blocks: RDD[Block], tree: Tree) -> RDD[Block]:
    """The blocks with the tree's leaf values added to their margins."""
    return blocks.map(lambda block: (*block[:3], _moved(tree, block[0], block[3])))


def add_tree(work: DataFrame, tree: Tree, n_features: int) -> DataFrame:
    """The training rows with the tree's leaf values added to their margins."""
    def move(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margin = _moved(tree, _bins_of(batch, n_features), batch.column("_m").to_numpy())
            yield batch.set_column(batch.schema.get_field_index("_m"), "_m", pa.array(margin))

    return work.mapInArrow(move, work.schema)


class BoostedTreesModel:
    def __init__(self, features: list[str], cuts: list[list[float]], base_margin: float,
                 trees: list[Tree], params: BoostParams):
        self.features = list(features)
        self.cuts = cuts
        self.base_margin = float(base_margin)
        self.trees = trees
        self.params = params
        self._descents: list[tuple[np.ndarray, Descent]] | None = None

    # -- persistence -------------------------------------------------------
    def to_json(self) -> str:
        return json.dumps({"features": self.features, "cuts": self.cuts, "base_margin": self.base_margin,
                           "trees": [asdict(t) for t in self.trees], "params": asdict(self.params)})

    @classmethod
    def from_json(cls, text: str) -> "BoostedTreesModel":
        s = json.loads(text)
        return cls(s["features"], s["cuts"], s["base_margin"], [Tree(**t) for t in s["trees"]],
                   BoostParams(**s["params"]))

    def save(self, spark: SparkSession, path: str) -> None:
        write_text(spark, path.rstrip("/") + "/boosted_trees.json", self.to_json())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTreesModel":
        text = read_text(spark, path.rstrip("/") + "/boosted_trees.json")
        if text is None:
            raise FileNotFoundError(path)
        return cls.from_json(text)

    # -- scoring ---------------------------------------------------------------
    def margins(self, x: np.ndarray) -> np.ndarray:
        """Margins for a float matrix ``x`` (NaN = missing)."""
        if self._descents is None:
            width = max(map(len, self.cuts), default=0) + 2
            self._descents = [(np.array(tree.value), Descent(tree, width)) for tree in self.trees]
        # The same bins as in training lead rows to the same leaves as their values.
        bins = np.stack([np.where(np.isnan(column), 0, np.searchsorted(cuts, column, side="right") + 1)
                         for cuts, column in zip(self.cuts, x.T)])
        out = np.full(len(x), self.base_margin)
        for value, descent in self._descents:
            for rows in _chunks(len(x)):
                out[rows] += value[descent.leaves(bins, rows)]
        return out

    def transform(self, df: DataFrame, keep: list[str], with_margin: bool = False) -> DataFrame:
        """``keep`` columns plus ``prediction`` (1 when probability > 0.5)."""
        ship_package(df.sparkSession)
        feats = self.features
        state = self.to_json()
        fields = [df.schema[c] for c in keep]
        schema = T.StructType(fields + [T.StructField("margin", T.DoubleType()),
                                        T.StructField("prediction", T.IntegerType())])
        data = df.select(*keep, *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(feats)])

        def score(batches):
            model = BoostedTreesModel.from_json(state)
            for pdf in batches:
                x = pdf[[f"_x{i}" for i in range(len(feats))]].to_numpy(dtype=float, na_value=np.nan)
                m = model.margins(x)
                out = pdf[keep].copy()
                out["margin"] = m
                out["prediction"] = (m > 0).astype("int32")
                yield out

        scored = data.mapInPandas(score, schema)
        return scored if with_margin else scored.drop("margin")

    def prediction(self, spark: SparkSession, values: dict[str, F.Column]) -> F.Column:
        """The 0/1 prediction as a column, for rows that keep all their others as they are."""
        ship_package(spark)
        state, ready = self.to_json(), []

        @F.pandas_udf(T.IntegerType())
        def predict(*columns: pd.Series) -> pd.Series:
            if not ready:
                ready.append(BoostedTreesModel.from_json(state))
            x = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in columns])
            return pd.Series((ready[0].margins(x) > 0).astype("int32"))

        return predict(*[values[f].cast("double") for f in self.features])

    def predict_versions(self, df: DataFrame, keep: list[str], versions: dict[str, dict[str, F.Column]]) -> DataFrame:
        """``keep`` columns plus one 0/1 prediction per version of the features, each
        named by its key, in one pass over the rows."""
        ship_package(df.sparkSession)
        state, width, names = self.to_json(), len(self.features), list(versions)
        values = [versions[name][f].cast("double").alias(f"_{name}_{f}") for name in names for f in self.features]
        schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(name, T.IntegerType()) for name in names])

        def score(batches):
            model = BoostedTreesModel.from_json(state)
            for pdf in batches:
                x = pdf.iloc[:, len(keep):].to_numpy(dtype=float, na_value=np.nan)
                found = {name: (model.margins(x[:, i * width:(i + 1) * width]) > 0).astype("int32") for i, name in enumerate(names)}
                yield pdf[keep].assign(**found)

        return df.select(*keep, *values).mapInPandas(score, schema)


def _cuts(df: DataFrame, features: list[str], max_bins: int) -> list[list[float]]:
    probs = [i / max_bins for i in range(1, max_bins)]
    row = df.agg(*[F.percentile_approx(F.col(f).cast("double"), probs, 100 * max_bins).alias(f)
                   for f in features]).first()
    out = []
    for f in features:
        vals = row[f] or []
        out.append(sorted({float(v) for v in vals if v is not None and not math.isnan(v)}))
    return out


def _binned(df: DataFrame, features: list[str], label: str, cuts: list[list[float]]) -> DataFrame:
    nan = F.lit(float("nan"))
    prepared = df.select(*[F.coalesce(F.col(f).cast("double"), nan).alias(f"_v{i}") for i, f in enumerate(features)],
                         F.col(label).cast("double").alias("_y"))
    bucketizer = Bucketizer(
        # A feature without any value has no cuts; its one bin stays empty.
        splitsArray=[[float("-inf"), *(c or [0.0]), float("inf")] for c in cuts],
        inputCols=[f"_v{i}" for i in range(len(features))],
        outputCols=[f"_k{i}" for i in range(len(features))], handleInvalid="keep")
    bucketed = bucketizer.transform(prepared)
    bins = [F.when(F.isnan(F.col(f"_v{i}")), F.lit(-1)).otherwise(F.col(f"_k{i}").cast("int")).alias(f"b{i}")
            for i in range(len(features))]
    return bucketed.select(*bins, "_y")


def best_splits(g: np.ndarray, h: np.ndarray, n_bins: list[int], p: BoostParams):
    """Best split of every node at once.

    ``g`` and ``h`` have shape (nodes, features, 1 + max_bins); slot 0 holds
    missing values, slot 1 + b holds bin b.  Returns per node: gain, feature,
    cut index k (bins < k go left), missing-goes-left flag and the left and
    right (G, H) sums.
    """
    n_nodes, n_feat, width = g.shape
    gm, hm = g[:, :, 0], h[:, :, 0]
    gb, hb = g[:, :, 1:], h[:, :, 1:]
    gt = g[:, 0, :].sum(axis=1)
    ht = h[:, 0, :].sum(axis=1)
    cg, ch = np.cumsum(gb, axis=2), np.cumsum(hb, axis=2)        # [.., k-1] = sum of bins < k
    k_idx = np.arange(1, width)                                   # cut index k = 1..max_bins
    valid_k = k_idx[None, :] < np.array(n_bins)[:, None]          # k <= n_bins - 1
    parent = node_score(gt, ht, p)[:, None, None]
    best_gain = np.full(n_nodes, -np.inf)
    out = np.zeros((n_nodes, 7))
    for miss_left in (True, False):
        gl = cg + (gm[:, :, None] if miss_left else 0.0)
        hl = ch + (hm[:, :, None] if miss_left else 0.0)
        gr = gt[:, None, None] - gl
        hr = ht[:, None, None] - hl
        ok = (hl >= p.min_child_weight) & (hr >= p.min_child_weight) & valid_k[None, :, :]
        gain = np.where(ok, node_score(gl, hl, p) + node_score(gr, hr, p) - parent, -np.inf)
        flat = gain.reshape(n_nodes, -1)
        arg = np.argmax(flat, axis=1)
        val = flat[np.arange(n_nodes), arg]
        better = val > best_gain
        fj, kk = np.unravel_index(arg, (n_feat, width - 1))
        rows = np.arange(n_nodes)
        best_gain = np.where(better, val, best_gain)
        cand = np.stack([val, fj, kk + 1, np.full(n_nodes, 1.0 if miss_left else 0.0),
                         gl[rows, fj, kk], hl[rows, fj, kk], gr[rows, fj, kk]], axis=1)
        hr_best = hr[rows, fj, kk]
        out = np.where(better[:, None], cand, out)
        if miss_left:
            hr_keep = np.where(better, hr_best, 0.0)
        else:
            hr_keep = np.where(better, hr_best, hr_keep)
    return best_gain, out, hr_keep, gt, ht


def _partitions_for(spark: SparkSession, rows: float) -> int:
    """As many tasks as can run at once, fewer for small tables and more for large ones."""
    busy = min(spark.sparkContext.defaultParallelism, math.ceil(rows / LEAST_TASK_ROWS))
    return max(1, busy, math.ceil(rows / MOST_TASK_ROWS))


def fit_boosted_trees(df: DataFrame, features: list[str], label: str,
                      params: BoostParams | None = None) -> BoostedTreesModel:
    """Fit on ``df`` (features numeric, label 0/1)."""
    spark, p = df.sparkSession, params or BoostParams()
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    cuts = _cuts(df, features, p.max_bins)
    n_bins = [len(c) + 1 for c in cuts]
    bins = [f"b{i}" for i in range(len(features))]
    collapsed = written(_binned(df, features, label, cuts).where("_y is not null")
                        .groupBy(*bins, "_y").agg(F.count(F.lit(1)).cast("double").alias("_w")), "boosting-rows")
    stats = collapsed.agg(F.sum("_w").alias("n"), F.sum(F.col("_w") * F.col("_y")).alias("pos"),
                          F.count(F.lit(1)).alias("rows")).first()
    n, pos = float(stats["n"] or 0.0), float(stats["pos"] or 0.0)
    mean = min(max(pos / n if n else 0.5, 1e-6), 1 - 1e-6)
    base_margin = math.log(mean / (1 - mean))
    partitions = _partitions_for(spark, stats["rows"])
    rows = collapsed.repartition(partitions, *bins).withColumn("_m", F.lit(base_margin))
    work = blocks_of(rows, len(features)).persist(StorageLevel.MEMORY_AND_DISK)
    trees: list[Tree] = []
    previous = None
    try:
        for rnd in range(p.rounds):
            tree = grow_tree(work, cuts, n_bins, p)
            trees.append(tree)
            if previous is not None:
                # Growing the tree has filled this round's cache.
                previous.unpersist()
            if len(tree.feature) == 1 and tree.value[0] == 0.0:
                break
            previous, work = work, add_tree_to_blocks(work, tree).persist(StorageLevel.MEMORY_AND_DISK)
            if (rnd + 1) % p.checkpoint_every == 0 and rnd + 1 < p.rounds:
                work.checkpoint()
    finally:
        work.unpersist()
        if previous is not None:
            previous.unpersist()
    return BoostedTreesModel(features, cuts, base_margin, trees, p)


def grow_tree(work: RDD[Block], cuts: list[list[float]], n_bins: list[int], p: BoostParams) -> Tree:
    """Grow one tree, level by level."""
    tree = Tree()
    open_nodes, sums = [tree.add()], {}
    for _ in range(p.max_depth):
        if not open_nodes:
            break
        g, h = level_sums(work, tree, open_nodes, len(cuts), max(n_bins) + 1)
        gain, best, right_h, total_g, total_h = best_splits(g, h, n_bins, p)
        next_open = []
        for i, node in enumerate(open_nodes):
            if not (np.isfinite(gain[i]) and gain[i] > 0 and gain[i] >= p.gamma):
                tree.value[node] = leaf_value(float(total_g[i]), float(total_h[i]), p)
                continue
            _, feature, cut, missing_left, left_g, left_h, right_g = best[i]
            tree.feature[node], tree.cut_bin[node] = int(feature), int(cut)
            tree.threshold[node] = cuts[int(feature)][int(cut) - 1]
            tree.default_left[node] = bool(missing_left)
            tree.left[node], tree.right[node] = tree.add(), tree.add()
            sums[tree.left[node]] = float(left_g), float(left_h)
            sums[tree.right[node]] = float(right_g), float(right_h[i])
            next_open += [tree.left[node], tree.right[node]]
        open_nodes = next_open
    for node in open_nodes:
        tree.value[node] = leaf_value(*sums[node], p)
    return tree


def first_split(df: DataFrame, features: list[str], label: str, p: BoostParams,
                base_probability: float = 0.5) -> DataFrame:
    """The exact best root split of one boosting step.

    Every threshold halfway between consecutive distinct values of every
    feature is a candidate; rows below it go left.  Gradient and Hessian sums
    per (feature, value) come from one aggregate; a window over each
    feature's distinct values accumulates them.  One row: the best candidate
    (ties: feature order, then smaller threshold), or the unsplit leaf when
    no candidate gains at least ``gamma``.
    """
    h_row = base_probability * (1 - base_probability)
    g_row = F.lit(base_probability) - F.col(label).cast("double")
    long = df.select(g_row.alias("_g"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(f).alias("feature"), F.col(f).cast("double").alias("v"))
        for i, f in enumerate(features)])).alias("_e")).select("_g", "_e.*").where(F.col("v").isNotNull())
    per_value = long.groupBy("pos", "feature", "v").agg(F.count(F.lit(1)).alias("n"), F.sum("_g").alias("g"))
    w = Window.partitionBy("pos").orderBy("v")
    cum = (per_value
           .withColumn("nl", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
           .withColumn("gl", F.sum("g").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
           .withColumn("next_v", F.lead("v").over(w))
           .withColumn("n_all", F.sum("n").over(Window.partitionBy("pos")))
           .withColumn("g_all", F.sum("g").over(Window.partitionBy("pos"))))
    alpha, lam, eta = p.alpha, p.reg_lambda, p.eta

    def thr(g):
        return F.signum(g) * F.greatest(F.abs(g) - F.lit(alpha), F.lit(0.0))

    def score(g, h):
        return thr(g) * thr(g) / (h + F.lit(lam))

    def leaf(g, h):
        return -F.lit(eta) * thr(g) / (h + F.lit(lam))

    hl = F.col("nl") * F.lit(h_row)
    ha = F.col("n_all") * F.lit(h_row)
    hr = ha - hl
    gr = F.col("g_all") - F.col("gl")
    cands = (cum.where(F.col("next_v").isNotNull() & (hl >= F.lit(p.min_child_weight))
                       & (hr >= F.lit(p.min_child_weight)))
             .select("pos", "feature", ((F.col("v") + F.col("next_v")) / 2).alias("threshold"),
                     (score(F.col("gl"), hl) + score(gr, hr) - score(F.col("g_all"), ha)).alias("gain"),
                     leaf(F.col("gl"), hl).alias("left_leaf"), leaf(gr, hr).alias("right_leaf"),
                     F.col("nl").cast("bigint").alias("n_left"),
                     (F.col("n_all") - F.col("nl")).cast("bigint").alias("n_right")))
    best = cands.orderBy(F.desc("gain"), "pos", "threshold").limit(1)
    totals = df.where(F.lit(True)).agg(F.count(F.lit(1)).alias("n"), F.sum(g_row).alias("g"))
    root_leaf = leaf(F.coalesce(F.col("g"), F.lit(0.0)), F.col("n") * F.lit(h_row))
    # Without a split the best gain still tells how far it fell short.
    fallback = totals.join(best.select("gain"), F.lit(True), "left").select(
                             F.lit(None).cast("string").alias("feature"), F.lit(None).cast("double").alias("threshold"),
                             F.col("gain"), root_leaf.alias("left_leaf"),
                             F.lit(None).cast("double").alias("right_leaf"), F.lit(None).cast("bigint").alias("n_left"),
                             F.lit(None).cast("bigint").alias("n_right"), F.lit(1).alias("_rank"))
    chosen = best.where((F.col("gain") > 0) & (F.col("gain") >= F.lit(p.gamma))).select(
        "feature", "threshold", "gain", "left_leaf", "right_leaf", "n_left", "n_right", F.lit(0).alias("_rank"))
    both = chosen.unionByName(fallback)
    return both.orderBy("_rank").limit(1).drop("_rank")
