"""Random forest whose trees grow until their leaves are pure or cannot be split.

Equal rows are collapsed into one with a count, and every tree draws how often
each of them is in its bootstrap sample.  A tree's rows stay together while they
fit into one task, which then grows the tree to its end.  A node with more rows
is first cut in two, as often as needed, and each part becomes a task of its own.

The fitted trees are as large as the data, so they stay in a table.  Rows to
predict are sent to the parts of the trees that they fall into.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .common import written

# A node with more distinct rows than this is cut before it is given to a task.
# The cut is chosen on about as many of its rows; all of them are then dealt by it.
TASK_ROWS = 500_000
# One task draws from about this many distinct rows for all trees.
BUCKET_ROWS = 20_000

PART = "tree int, node long, feature binary, threshold binary, child binary, share binary"
CUT = "tree int, node long, feature int, threshold double"


def impurity_of(share: np.ndarray, impurity: str) -> np.ndarray:
    """Gini impurity or entropy of two classes, one of which has this share."""
    if impurity == "gini":
        return 2 * share * (1 - share)
    both = np.stack([share, 1 - share])
    return -np.sum(both * np.log2(np.where(both > 0, both, 1.0)), axis=0)


def best_cuts(x: np.ndarray, node: np.ndarray, weight: np.ndarray, ones: np.ndarray, size: int,
              impurity: str, in_order: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """For one feature: each node's lowest impurity after a cut, and the cut
    (infinite where all of a node's values are equal).  ``in_order`` tells that
    the rows are sorted by node and value already."""
    if not in_order:
        order = np.lexsort((x, node))
        x, node, weight, ones = x[order], node[order], weight[order], ones[order]
    least, threshold = np.full(size, np.inf), np.full(size, np.inf)
    at = np.flatnonzero((node[1:] == node[:-1]) & (x[1:] > x[:-1]))
    if not len(at):
        return least, threshold
    left, left_ones = np.cumsum(weight), np.cumsum(ones)
    ends = np.searchsorted(node, np.arange(size), side="right") - 1
    total, total_ones = np.r_[left, 0.0][ends], np.r_[left_ones, 0.0][ends]
    owner = node[at]
    before, before_ones = np.r_[0.0, total[:-1]][owner], np.r_[0.0, total_ones[:-1]][owner]
    low, low_ones = left[at] - before, left_ones[at] - before_ones
    high, high_ones = total[owner] - left[at], total_ones[owner] - left_ones[at]
    cost = low * impurity_of(low_ones / low, impurity) + high * impurity_of(high_ones / high, impurity)
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    least[owner[first]] = np.minimum.reduceat(cost, first)
    # Of equally good cuts the lowest counts.
    chosen = np.flatnonzero(cost == least[owner])
    chosen = chosen[np.r_[True, owner[chosen[1:]] != owner[chosen[:-1]]]]
    below, above = x[at[chosen]], x[at[chosen] + 1]
    middle = below + (above - below) / 2
    threshold[owner[chosen]] = np.where(middle > below, middle, above)
    return least, threshold


def grow(x: np.ndarray, label: np.ndarray, weight: np.ndarray, impurity: str, rng: np.random.Generator,
         levels: float = math.inf) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level by level, all nodes of a level at once.

    Returns per node its feature (-1 in a leaf), its threshold (smaller values go
    to ``child``, others to the node after that), ``child`` and the share of class 1.
    Each node looks at the square root of the number of features, chosen at random
    from those that differ among its rows.

    The rows are sorted once by every feature.  Each level then deals them to the
    halves of their nodes, which keeps them in order.
    """
    tried, ones = max(1, math.isqrt(x.shape[1])), weight * label
    columns = [np.ascontiguousarray(column) for column in x.T]
    orders = [np.argsort(column, kind="stable") for column in columns]
    sizes, out, made = np.array([len(x)]), [], 1
    while len(orders[0]):
        stops, every = np.cumsum(sizes), np.arange(len(sizes))
        starts, node = stops - sizes, np.repeat(every, sizes)
        share = np.add.reduceat(ones[orders[0]], starts) / np.add.reduceat(weight[orders[0]], starts)
        differs = np.stack([column[order[starts]] < column[order[stops - 1]] for column, order in zip(columns, orders)], axis=1)
        luck = np.where(differs, rng.random(differs.shape), np.inf)
        split = differs.any(axis=1) & (share > 0) & (share < 1) & (levels > len(out))
        looked_at = differs & split[:, None] & (np.argsort(np.argsort(luck, axis=1), axis=1) < tried)
        cost, threshold = np.full(differs.shape, np.inf), np.full(differs.shape, np.inf)
        for i, (column, order) in enumerate(zip(columns, orders)):
            seen = looked_at[node, i]
            rows = order[seen]
            cost[:, i], threshold[:, i] = best_cuts(column[rows], node[seen], weight[rows], ones[rows], len(sizes), impurity,
                                                    in_order=True)
        feature = np.argmin(cost, axis=1)
        child = made + 2 * (np.cumsum(split) - 1)
        out.append((np.where(split, feature, -1), threshold[every, feature], np.where(split, child, -1), share))
        on = split[node]
        rows, node = orders[0][on], node[on]
        upper = np.zeros(len(x), dtype=bool)
        upper[rows] = x[rows, feature[node]] >= threshold[node, feature[node]]
        n_upper = np.bincount(node, upper[rows], len(sizes)).astype(np.int64)[split]
        sizes = np.column_stack([sizes[split] - n_upper, n_upper]).ravel()
        place = np.repeat(np.arange(len(sizes)) % 2 > 0, sizes)
        for i, order in enumerate(orders):
            rows = order[on]
            above, orders[i] = upper[rows], np.empty_like(rows)
            orders[i][~place], orders[i][place] = rows[~above], rows[above]
        made += len(sizes)
    return tuple(np.concatenate(column) for column in zip(*out))


def leaf_shares(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray, child: np.ndarray, share: np.ndarray) -> np.ndarray:
    """The share of class 1 in the leaf that each row falls into."""
    node = np.zeros(len(x), dtype=np.int64)
    while (inner := np.flatnonzero(feature[node] >= 0)).size:
        at = node[inner]
        node[inner] = child[at] + (x[inner, feature[at]] >= threshold[at])
    return share[node]


def _values(df: DataFrame, features: list[str], *others: F.Column) -> DataFrame:
    """Features as ``x0, x1, ...``; a missing value counts as larger than any other."""
    most = F.lit(math.inf)
    return df.select(*others, *[F.nanvl(F.coalesce(F.col(c).cast("double"), most), most).alias(f"x{i}")
                                for i, c in enumerate(features)])


def _matrix(rows: pa.Table, width: int) -> np.ndarray:
    return np.column_stack([rows[f"x{i}"].to_numpy() for i in range(width)])


def draw_samples(distinct: DataFrame, identity: list[str], trees: int, seed: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Each tree's sample: as many rows as there are, drawn with replacement.

    ``distinct`` has every different row once, with its number of ``copies``; the
    sample has ``w``, how often it was drawn.  The draws are first split over buckets
    of rows, of which only the sizes are gathered, and then over each bucket's rows.
    """
    rows = written(distinct, "forest-distinct")
    buckets = 1 + rows.count() // bucket_rows
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(buckets)).cast("int"))
    sizes = np.zeros(buckets, dtype=np.int64)
    for row in dealt.groupBy("bucket").agg(F.sum("copies").alias("size")).collect():
        sizes[row["bucket"]] = row["size"]
    total = int(sizes.sum())
    draws = distinct.sparkSession.sparkContext.broadcast(
        np.random.default_rng(seed).multinomial(total, sizes / max(total, 1), size=trees) if total else np.zeros((trees, buckets), np.int64))

    def draw(part: pa.Table) -> pa.Table:
        part = part.sort_by([(name, "ascending") for name in identity])
        bucket, copies = part["bucket"][0].as_py(), part["copies"].to_numpy()
        found = np.random.default_rng([seed, bucket]).multinomial(draws.value[:, bucket], copies / copies.sum())
        tree, row = np.nonzero(found)
        return pa.table({"tree": pa.array(tree, pa.int32()), "node": np.ones(len(tree), dtype=np.int64),
                         **{name: part[name].take(pa.array(row)) for name in identity}, "w": found[tree, row].astype(float)})

    return dealt.groupBy("bucket").applyInArrow(draw, f"tree int, node long, {', '.join(f'{name} double' for name in identity)}, w double")


class Forest:
    """``cuts`` are the tables of cut large nodes, one for each time they were cut;
    ``parts`` holds the trees below them."""

    def __init__(self, features: list[str], trees: int, cuts: list[DataFrame], parts: DataFrame):
        self.features, self.trees, self.cuts, self.parts = features, trees, cuts, parts

    @classmethod
    def fit(cls, df: DataFrame, features: list[str], label: str, trees: int = 100, impurity: str = "gini",
            seed: int = 0, task_rows: int = TASK_ROWS) -> "Forest":
        """Fit on the rows with a label; the same rows and seed give the same trees."""
        ship_package(df.sparkSession)
        width = len(features)
        identity = [*(f"x{i}" for i in range(width)), "y"]
        distinct = (_values(df.where(F.col(label).isNotNull()), features, F.col(label).cast("double").alias("y"))
                    .groupBy(*identity).agg(F.count("*").alias("copies")))
        rows = written(draw_samples(distinct, identity, trees, seed), "forest-rows")

        def ordered(part: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.random.Generator]:
            part = part.sort_by([(name, "ascending") for name in identity])
            rng = np.random.default_rng([seed, part["tree"][0].as_py(), part["node"][0].as_py()])
            return _matrix(part, width), part["y"].to_numpy(), part["w"].to_numpy(), rng

        def first_cut(part: pa.Table) -> pa.Table:
            x, y, w, rng = ordered(part)
            feature, threshold, _, _ = grow(x, y, w, impurity, rng, levels=1)
            return pa.table({"tree": part["tree"][:1], "node": part["node"][:1],
                             "feature": pa.array(feature[:1], pa.int32()), "threshold": threshold[:1]})

        def finish(part: pa.Table) -> pa.Table:
            x, y, w, rng = ordered(part)
            columns = (pa.array([column.astype(kind).tobytes()], pa.binary())
                       for column, kind in zip(grow(x, y, w, impurity, rng), ("i4", "f8", "i8", "f8")))
            return pa.table([part["tree"][:1], part["node"][:1], *columns],
                            ["tree", "node", "feature", "threshold", "child", "share"])

        cuts = []
        while True:
            large = rows.groupBy("tree", "node").agg(F.count("*").alias("size")).where(F.col("size") > task_rows)
            chance = F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 30)) / float(1 << 30)
            seen = rows.join(large, ["tree", "node"]).where(chance < task_rows / F.col("size")).drop("size")
            found = written(seen.groupBy("tree", "node").applyInArrow(first_cut, CUT).where("feature >= 0"), "forest-cuts")
            if found.isEmpty():
                break
            cuts.append(found)
            rows = written(_descend(rows, found, width), "forest-rows")
        return cls(features, trees, cuts, written(rows.groupBy("tree", "node").applyInArrow(finish, PART), "forest-parts"))

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns plus ``prediction``: the class with the larger mean share, 0 on a tie."""
        width = len(self.features)
        names = [f"x{i}" for i in range(width)]
        asked = _values(df, self.features).distinct().select(
            "*", F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1))).alias("tree"), F.lit(1).cast("long").alias("node"))
        for cut in self.cuts:
            asked = _descend(asked, cut, width)

        def vote(points: pa.Table, part: pa.Table) -> pa.Table:
            if not points.num_rows or not part.num_rows:
                return pa.table({name: pa.array([], pa.float64()) for name in [*names, "share"]})
            tree = (np.frombuffer(part[name][0].as_py(), kind)
                    for name, kind in (("feature", "i4"), ("threshold", "f8"), ("child", "i8"), ("share", "f8")))
            return points.select(names).append_column("share", pa.array(leaf_shares(_matrix(points, width), *tree)))

        votes = (asked.groupBy("tree", "node").cogroup(self.parts.groupBy("tree", "node"))
                 .applyInArrow(vote, ", ".join(f"{name} double" for name in [*names, "share"]))
                 .groupBy(*names).agg(F.avg("share").alias("share")))
        rows = _values(df, self.features, F.struct(*keep).alias("kept"))
        return rows.join(votes, names, "left").select(
            "kept.*", F.when(F.round("share", 12) > 0.5, 1).otherwise(0).alias("prediction"))


def _descend(rows: DataFrame, cuts: DataFrame, width: int) -> DataFrame:
    """Move the rows of cut nodes to the node's lower or upper part."""
    value = F.element_at(F.array(*[F.col(f"x{i}") for i in range(width)]), F.col("feature") + 1)
    below = F.col("node") * 2 + F.when(value < F.col("threshold"), 0).otherwise(1)
    return (rows.join(cuts, ["tree", "node"], "left")
            .withColumn("node", F.when(F.col("feature").isNull(), F.col("node")).otherwise(below))
            .drop("feature", "threshold"))
