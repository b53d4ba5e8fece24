"""Exact k-nearest-neighbour joins over tiles of bounded size.

Distances follow the NaN-aware Euclidean rule: over the dimensions present in
both rows (``shared`` of ``D``), ``sqrt(D / shared * sum of squared
differences)``; with complete rows this is plain Euclidean distance.

Donors are dealt to tiles by k-d trees, one per group and set of present
dimensions; the trees are cut on a bounded sample, as range partitioning does.
Every query is first compared with the tile it falls into.  The k-th distance
found there bounds the search: only tiles whose box is nearer are visited next, and
only donors within that distance are sent on, so the result is exact and no step
forms all pairs.

Donors that are alike in all dimensions that queries can have are equally far
from every query; only the first ``k`` of them by key (one more when a query may
meet itself) can be chosen, and only these are kept.  Tiles that many queries
visit are copied, each copy serving a part of the queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..ml.common import written
from ..session import ship_package

GROUP = "_grp"
TILE_POINTS = 500
# The trees are cut on about this many donors, and no tile has fewer than
# SAMPLED_IN_TILE of them, which bounds the number of tiles.
SAMPLE_POINTS = 2_000_000
SAMPLED_IN_TILE = 16
TASK_QUERIES = 20_000
# Distances that a task has at a time; they stay in the processor's cache.
MATRIX_CELLS = 1 << 16


class Tiles:
    """k-d trees over the donors; the leaves are the tiles.

    ``child`` is a node's lower half and the node after that its upper half, both
    -1 in a leaf.  ``has`` tells which dimensions a tree's donors have.
    """

    def __init__(self, n_dims: int):
        self.n_dims = n_dims
        self.feature, self.threshold, self.child, self.has = [], [], [], []
        self.roots: dict[tuple[int, int], int] = {}

    def _add(self, has: np.ndarray) -> int:
        for column, value in ((self.feature, -1), (self.threshold, 0.0), (self.child, -1), (self.has, has)):
            column.append(value)
        return len(self.feature) - 1

    def plant(self, group: int, mask: int, points: np.ndarray, most: int) -> None:
        """Grow a tree whose tiles hold at most ``most`` of ``points``, as far as they differ."""
        has = (mask >> np.arange(self.n_dims)) & 1 > 0
        self.roots[group, mask] = self._add(has)
        todo = [(self.roots[group, mask], points)]
        while todo:
            node, inside = todo.pop()
            if len(inside) <= most or not has.any():
                continue
            widest = int(np.argmax(np.where(has, inside.std(axis=0), -1)))
            values = inside[:, widest]
            cut = np.median(values)
            if cut == values.min():
                above = values[values > cut]
                if not len(above):
                    continue
                cut = above.min()
            self.feature[node], self.threshold[node] = widest, cut
            self.child[node] = self._add(has)
            self._add(has)
            todo += [(self.child[node], inside[values < cut]), (self.child[node] + 1, inside[values >= cut])]

    def freeze(self) -> "Tiles":
        self.feature, self.threshold, self.child = map(np.array, (self.feature, self.threshold, self.child))
        self.has = np.array(self.has).reshape(-1, self.n_dims)
        self.complete = bool(self.has.all())
        return self

    def tile_of(self, group: np.ndarray, x: np.ndarray) -> np.ndarray:
        """The tile that each donor belongs to."""
        mask = (~np.isnan(x)) @ (1 << np.arange(self.n_dims))
        node = np.zeros(len(x), dtype=np.int64)
        for (of_group, of_mask), root in self.roots.items():
            node[(group == of_group) & (mask == of_mask)] = root
        while (inner := np.flatnonzero(self.child[node] >= 0)).size:
            at = node[inner]
            node[inner] = self.child[at] + (x[inner, self.feature[at]] >= self.threshold[at])
        return node

    def measure(self, tile: np.ndarray, low: np.ndarray, high: np.ndarray, size: np.ndarray) -> None:
        """Set the boxes of all nodes from those of the tiles."""
        self.low, self.high = np.full(self.has.shape, np.inf), np.full(self.has.shape, -np.inf)
        self.low[tile], self.high[tile] = low, high
        self.size = np.zeros(len(self.child), dtype=np.int64)
        self.size[tile] = size
        for node in np.flatnonzero(self.child >= 0)[::-1]:
            halves = slice(self.child[node], self.child[node] + 2)
            self.low[node], self.high[node] = self.low[halves].min(axis=0), self.high[halves].max(axis=0)
            self.size[node] = self.size[halves].sum()

    def gap(self, x: np.ndarray, node: np.ndarray) -> np.ndarray:
        """The least squared distance that a donor in each node's box can have."""
        away = self.low.take(node, axis=0) - x
        np.maximum(away, x - self.high.take(node, axis=0), out=away)
        np.maximum(away, 0, out=away)
        if self.complete:
            total = np.einsum("ij,ij->i", away, away)
            if not np.isnan(total).any():
                return total
        both = self.has[node] & ~np.isnan(x)
        away = np.where(both, away, 0)
        shared = both.sum(axis=1)
        return np.where(shared > 0, self.n_dims / np.maximum(shared, 1) * (away ** 2).sum(axis=1), np.inf)

    def home(self, group: np.ndarray, x: np.ndarray) -> np.ndarray:
        """The nearest tile in the largest tree that shares a dimension with the query, or -1."""
        node = np.full(len(x), -1)
        for (of_group, _), root in sorted(self.roots.items(), key=lambda item: -self.size[item[1]]):
            node[(node < 0) & (group == of_group) & (~np.isnan(x) & self.has[root]).any(axis=1)] = root
        while (inner := np.flatnonzero((node >= 0) & (self.child[node] >= 0))).size:
            lower = self.child[node[inner]]
            node[inner] = lower + (self.gap(x[inner], lower + 1) < self.gap(x[inner], lower))
        return node

    def reach(self, group: np.ndarray, x: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and tile that are at most ``limit`` (squared) apart."""
        starts = [(np.flatnonzero(group == of_group), root) for (of_group, _), root in self.roots.items()]
        query = np.concatenate([at for at, _ in starts])
        node = np.concatenate([np.full(len(at), root) for at, root in starts])
        found = []
        while len(query):
            gap = self.gap(x[query], node)
            near = np.isfinite(gap) & (gap <= limit[query])
            query, node = query[near], node[near]
            leaf = self.child[node] < 0
            found.append((query[leaf], node[leaf]))
            query, lower = np.repeat(query[~leaf], 2), np.repeat(self.child[node[~leaf]], 2)
            node = lower + np.arange(len(lower)) % 2
        return tuple(np.concatenate(column) for column in zip(*found)) if found else (query, node)


def _matrix(rows: pa.Table | pa.RecordBatch, n_dims: int) -> np.ndarray:
    return np.column_stack([rows.column(f"x{i}").to_numpy(zero_copy_only=False) if isinstance(rows, pa.RecordBatch)
                            else rows.column(f"x{i}").to_numpy() for i in range(n_dims)])


def _reach_of_nearest(distances: np.ndarray, count: int) -> np.ndarray:
    """For each row a bound that at least ``count`` of its distances keep, close to the least one."""
    parts = 8 * count
    size = distances.shape[1] // parts
    if size > 1:
        # The least distances of so many parts of the row are distances of as many donors.
        distances = distances[:, :size * parts].reshape(-1, size, parts).min(axis=1)
    return np.partition(distances, count - 1, axis=1)[:, count - 1]


def _nearest_in_tile(queries: pa.Table, donors: pa.Table, n_dims: int, k: int, exclude_self: bool, ties: bool,
                     names: list[str]) -> pa.Table:
    """Each query's ``k`` nearest donors of one tile, or with ``ties`` all at the least distance,
    as far as they are within the query's ``limit``."""
    donors = donors.sort_by("_did")
    x, y = _matrix(queries, n_dims), _matrix(donors, n_dims)
    columns = np.ascontiguousarray(y.T)
    ids, own, limit = donors["_did"].to_numpy(), queries["_qid"].to_numpy(), queries["limit"].to_numpy()
    # A query may find itself before its nearest donors.
    most = (1 if ties else k) + int(exclude_self)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    step = max(1, MATRIX_CELLS // max(1, len(y)))
    # The same memory serves every step.
    space = np.empty((2, min(step, len(x)), len(y)))
    for start in range(0, len(x) if len(y) else 0, step):
        part, bound = x[start:start + step], limit[start:start + step].copy()
        both = ~np.isnan(part) & ~np.isnan(y[0])
        total, away = space[:, :len(part)]
        total[:] = 0
        for i in np.flatnonzero(both.any(axis=0)):
            np.subtract(np.nan_to_num(part[:, i])[:, None], columns[i], out=away)
            away[~both[:, i]] = 0
            np.multiply(away, away, out=away)
            total += away
        total *= n_dims / both.sum(axis=1)[:, None]
        open_ended = np.isinf(bound)
        if open_ended.any() and len(y) > most:
            bound[open_ended] = _reach_of_nearest(total, most)[open_ended]
        # Distances that only differ by rounding are equal, so a little more is looked at.
        query, donor = np.divmod(np.flatnonzero(total <= (bound * (1 + 1e-9) + 1e-8)[:, None]), len(y))
        distance = np.round(total[query, donor], 9)
        query += start
        fits = distance <= limit[query]
        if exclude_self:
            fits &= own[query] != ids[donor]
        query, donor, distance = query[fits], donor[fits], distance[fits]
        # Of several equal ones the smallest key comes first.
        order = np.lexsort((donor, distance, query))
        query, donor, distance = query[order], donor[order], distance[order]
        first = np.searchsorted(query, query)
        near = distance == distance[first] if ties else np.arange(len(query)) - first < k
        found.append((query[near], donor[near], distance[near]))
    query, donor, distance = (np.concatenate(column) for column in zip(*found))
    return pa.table([*(queries[name].take(pa.array(query)) for name in ("_g", "_qid")), pa.array(distance),
                     *(donors[name].take(pa.array(donor)) for name in names)], ["_g", "_qid", "_d2", *names])


def knn(queries: DataFrame, donors: DataFrame, dims: list[str], k: int, *,
        qkey: str, dkey: str, group: str | None = None, exclude_self: bool = False,
        ties: bool = False, extra: list[str] | None = None) -> DataFrame:
    """Nearest donors of every query.

    ``queries`` has ``qkey``, the ``dims`` and optionally ``group``;
    ``donors`` has ``dkey``, the ``dims``, the same ``group`` and ``extra``
    columns to carry.  Queries only meet donors of their own group; groups are
    few, such as column names.  Returns ``(group, qid, did, rank, distance,
    extra...)``: the ``k`` nearest by distance then donor key, or with ``ties``
    every donor at the minimum distance (``k`` is then 1).  Queries without
    donors have no rows.
    """
    extra = extra or []
    n = len(dims)
    spark = queries.sparkSession
    ship_package(spark)
    xs = [f"x{i}" for i in range(n)]
    nan = F.lit(float("nan"))

    def keyed(df: DataFrame, key: str, name: str, others: list[str]) -> DataFrame:
        return df.select((F.col(group) if group else F.lit(0)).alias(GROUP), F.col(key).alias(name),
                         *[F.coalesce(F.col(c).cast("double"), nan).alias(x) for c, x in zip(dims, xs)], *others)

    asked = written(keyed(queries, qkey, "_qid", []), "neighbour-queries")
    groups = asked.groupBy(GROUP).agg(*[F.max(~F.isnan(x)).alias(f"asked_{x}") for x in xs]).orderBy(GROUP).collect()
    schema = T.StructType([asked.schema[GROUP], T.StructField("_g", T.LongType()),
                           *[T.StructField(f"asked_{x}", T.BooleanType()) for x in xs]])
    codes = F.broadcast(spark.createDataFrame([(row[0], i, *row[1:]) for i, row in enumerate(groups)], schema))
    asked = asked.join(codes.select(GROUP, "_g"), GROUP).drop(GROUP)
    # A dimension that no query of the group has cannot tell donors apart.
    offered = (keyed(donors, dkey, "_did", extra).join(codes, GROUP)
               .withColumns({x: F.when(F.col(f"asked_{x}"), F.col(x)).otherwise(nan) for x in xs})
               .select("_g", "_did", *xs, *extra))
    if not ties:
        alike = Window.partitionBy("_g", *xs).orderBy("_did")
        offered = (offered.withColumn("_nth", F.row_number().over(alike))
                   .where(F.col("_nth") <= k + int(exclude_self)).drop("_nth"))
    offered = written(offered, "neighbour-donors")

    mask = sum((F.when(F.isnan(x), 0).otherwise(1 << i) for i, x in enumerate(xs)), F.lit(0))
    kinds = offered.groupBy("_g", mask.alias("mask")).agg(F.count("*").alias("size")).collect()
    share = min(1.0, SAMPLE_POINTS / max(1, sum(row["size"] for row in kinds)))
    sample = offered.where(F.pmod(F.xxhash64("_did"), F.lit(1 << 30)) < share * (1 << 30)).select("_g", mask.alias("mask"), *xs).toArrow()
    sample_group, sample_mask, points = sample["_g"].to_numpy(), sample["mask"].to_numpy(), _matrix(sample, n)
    tiles = Tiles(n)
    for row in kinds:
        inside = points[(sample_group == row["_g"]) & (sample_mask == row["mask"])]
        tiles.plant(row["_g"], row["mask"], inside, max(SAMPLED_IN_TILE, int(TILE_POINTS * share)))
    result = T.StructType([T.StructField("_g", T.LongType()), asked.schema["_qid"], T.StructField("_d2", T.DoubleType()),
                           offered.schema["_did"], *[offered.schema[c] for c in extra]])
    if not kinds:
        nearest = spark.createDataFrame([], result)
    else:
        nearest = _search(asked, offered, tiles.freeze(), xs, k, exclude_self, ties, result)
    order = Window.partitionBy("_g", "_qid").orderBy("_d2", *([] if ties else ["_did"]))
    ranked = nearest.withColumn("rank", (F.rank() if ties else F.row_number()).over(order)).where(F.col("rank") <= (1 if ties else k))
    return written(ranked.join(codes.select(GROUP, "_g"), "_g").select(
        F.col(GROUP).alias(group or GROUP), F.col("_qid").alias("qid"), F.col("_did").alias("did"),
        F.col("rank").cast("int").alias("rank"), F.sqrt("_d2").alias("distance"), *extra), "neighbours")


def _search(asked: DataFrame, offered: DataFrame, tiles: Tiles, xs: list[str], k: int, exclude_self: bool, ties: bool,
            result: T.StructType) -> DataFrame:
    """Each query's nearest donors in every tile that may hold one of its ``k`` nearest."""
    n, names = len(xs), result.names[3:]

    def deal(batches):
        for batch in batches:
            tile = tiles.tile_of(batch.column("_g").to_numpy(), _matrix(batch, n))
            yield batch.append_column("tile", pa.array(tile))

    dealt = written(offered.mapInArrow(deal, T.StructType([*offered.schema, T.StructField("tile", T.LongType())])), "neighbour-tiles")
    boxes = dealt.groupBy("tile").agg(F.count("*").alias("size"), *[F.min(x).alias(f"low_{x}") for x in xs],
                                      *[F.max(x).alias(f"high_{x}") for x in xs]).toArrow()
    tiles.measure(boxes["tile"].to_numpy(), *(np.column_stack([boxes[f"{side}_{x}"].to_numpy() for x in xs]) for side in ("low", "high")),
                  boxes["size"].to_numpy())
    shared = asked.sparkSession.sparkContext.broadcast(tiles)

    def go_home(batches):
        for batch in batches:
            tile = shared.value.home(batch.column("_g").to_numpy(), _matrix(batch, n))
            yield batch.append_column("tile", pa.array(tile)).filter(pa.array(tile >= 0))

    def go_on(batches):
        for batch in batches:
            group, x, limit = batch.column("_g").to_numpy(), _matrix(batch, n), batch.column("limit").to_numpy()
            query, tile = shared.value.reach(group, x, limit * (1 + 1e-9) + 1e-8)
            new = tile != batch.column("home").to_numpy()[query]
            visits = batch.take(pa.array(query[new])).select(["_qid", *xs, "_g", "limit"])
            yield visits.append_column("tile", pa.array(tile[new]))

    def compare(visits: DataFrame) -> DataFrame:
        # The number of tiles is bounded; visits and donors are then only shuffled to their tasks.
        copies = F.broadcast(visits.groupBy("tile").agg((1 + F.floor(F.count("*") / TASK_QUERIES)).alias("copies")))
        sent = visits.join(copies, "tile").withColumn("copy", F.pmod(F.xxhash64("_qid"), "copies")).drop("copies")
        ready = dealt.join(copies, "tile").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))).drop("copies")

        def work(left: pa.Table, right: pa.Table) -> pa.Table:
            return _nearest_in_tile(left, right, n, k, exclude_self, ties, names)

        return sent.groupBy("tile", "copy").cogroup(ready.groupBy("tile", "copy")).applyInArrow(work, result)

    placed = T.StructType([asked.schema["_qid"], *[asked.schema[x] for x in xs], asked.schema["_g"],
                           T.StructField("limit", T.DoubleType()), T.StructField("tile", T.LongType())])
    homes = written(asked.select("_qid", *xs, "_g", F.lit(float("inf")).alias("limit")).mapInArrow(go_home, placed), "neighbour-visits")
    first = written(compare(homes), "neighbour-candidates")
    found = first.groupBy("_g", "_qid").agg(F.count("*").alias("n"), F.max("_d2").alias("furthest"))
    limit = F.when(F.col("n") >= (1 if ties else k), F.col("furthest")).otherwise(float("inf"))
    bounded = homes.drop("limit").withColumnRenamed("tile", "home").join(found, ["_g", "_qid"], "left").select(
        "_qid", *xs, "_g", "home", limit.alias("limit"))
    return first.unionByName(compare(written(bounded.mapInArrow(go_on, placed), "neighbour-visits")))
