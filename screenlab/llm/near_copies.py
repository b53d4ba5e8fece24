"""Near-duplicate documents by MinHash.

A text's set of five-word shingles is summed up by many universal hash minima.
Texts that agree on all minima of a band are candidates; their signatures, then
their full sets decide.  Links join documents into components.

Large groups of copies are never compared pair by pair.  Equal sets are merged
first, by a digest of the full set.  Then every bucket's members are only compared
with two of them: a random one, and the one that shares most buckets with others,
as that is the least edited copy and most like the rest.  This joins nearly all
that belongs together.  What is left are buckets that hold several components: there, and
only between components, all members' sets are compared.  Such buckets are cut
into tiles of bounded size, and every two tiles are a task of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlab.llm.components import connected_components
from screenlab.llm.texts import find_words, map_slices, mix, range_hashes, stored, text_bytes, window_hashes
from screenlab.session import ship_package
from screenlab.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_PERCENT = 85
# The bands use the first half of the minima; comparisons use all.
MINIMA = 288
# At most this share of the pairs at the threshold has no band in common.
MISSED = 2e-5
# Shingles in a tile; each text counts as some more, as it also costs comparisons.
TILE_LOAD, TEXT_LOAD = 500_000, 1000

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, MINIMA, dtype=np.uint32)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and each text's range among them.
    A text with fewer words than a shingle has its whole word sequence as one."""
    words = find_words(*text_bytes(texts), lower=True)
    owner = words.text_of()
    keys = window_hashes(words.hashes, SHINGLE_WORDS)
    whole = np.flatnonzero(owner[:len(keys)] == owner[SHINGLE_WORDS - 1:]) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    few = range_hashes(words.hashes, words.bounds[short], words.bounds[short + 1]) + counts[short].astype(np.uint64)
    keys, owner = np.r_[keys[whole], mix(few)], np.r_[owner[whole], short]
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    first = np.ones(len(keys), dtype=bool)
    first[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    return keys[first], np.searchsorted(owner[first], np.arange(len(counts) + 1))


def signatures(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The hash minima of each non-empty set, one row per set."""
    filled = np.diff(bounds) > 0
    starts = bounds[:-1][filled]
    out = np.zeros((len(bounds) - 1, MINIMA), dtype=np.uint32)
    if len(starts):
        short = (keys >> np.uint64(32)).astype(np.uint32)
        for i in range(MINIMA):
            out[filled, i] = np.minimum.reduceat(short * FACTORS[i] + SHIFTS[i], starts)
    return out


def band_shape(least_percent: int) -> tuple[int, int]:
    """The number of bands and of minima in each: as many minima as still let nearly
    all pairs at the threshold meet."""
    for size in range(MINIMA // 2, 1, -1):
        bands = MINIMA // 2 // size
        if (1 - (least_percent / 100) ** size) ** bands <= MISSED:
            return bands, size
    return MINIMA // 2, 1


def least_agreement(least_percent: int) -> float:
    """What signatures of linked texts agree on at least: the threshold less four
    standard deviations of the estimate."""
    share = least_percent / 100
    return share - 4 * (share * (1 - share) / MINIMA) ** 0.5


def _summarise(batch: pa.RecordBatch, n_bands: int, size: int) -> pa.RecordBatch:
    keys, bounds = shingle_sets(batch.column("text"))
    minima = signatures(keys, bounds)
    weights = np.uint64(0x9E3779B97F4A7C15) ** np.arange(size, dtype=np.uint64)
    bands = mix((minima[:, :n_bands * size].reshape(-1, n_bands, size) * weights).sum(axis=2, dtype=np.uint64)
                + np.arange(n_bands, dtype=np.uint64))
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), pa.array(np.diff(bounds), pa.int64()),
         pa.array([hashlib.blake2b(keys[start:stop], digest_size=16).digest() for start, stop in zip(bounds, bounds[1:])], pa.binary()),
         pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
         pa.array([row.tobytes() for row in minima.astype(np.uint8)], pa.binary())],
        ["doc_id", "n_shingles", "set_key", "bands", "signature"])


def _sets(batch: pa.RecordBatch) -> pa.RecordBatch:
    keys, bounds = shingle_sets(batch.column("text"))
    raw = [keys[start:stop].tobytes() for start, stop in zip(bounds, bounds[1:])]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(raw, pa.binary())], ["doc_id", "shingles"])


def _agreement(batches: Iterable[pd.DataFrame], least_percent: int) -> Iterator[pd.DataFrame]:
    """Keep pairs whose signatures agree well enough for the threshold."""
    for pairs in batches:
        if len(pairs):
            left, right = (np.frombuffer(b"".join(pairs[side]), np.uint8).reshape(-1, MINIMA) for side in ("sa", "sb"))
            yield pairs.loc[(left == right).mean(axis=1) >= least_agreement(least_percent), ["a", "b"]]


def _linked(batches: Iterable[pd.DataFrame], least_percent: int) -> Iterator[pd.DataFrame]:
    """Keep pairs whose full sets overlap enough."""
    for pairs in batches:
        keep = np.zeros(len(pairs), dtype=bool)
        for i, (left, right) in enumerate(zip(pairs["sa"], pairs["sb"])):
            left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
            shared = len(np.intersect1d(left, right, assume_unique=True))
            keep[i] = 100 * shared >= least_percent * (len(left) + len(right) - shared)
        yield pairs.loc[keep, ["a", "b"]]


def _across(batches: Iterable[pd.DataFrame], least_percent: int) -> Iterator[pd.DataFrame]:
    """Links between components in each pair of tiles.  Rows come sorted by task; one
    that ends a batch may go on in the next."""
    held: list[pd.DataFrame] = []
    for rows in batches:
        for _, group in rows.groupby("task", sort=False):
            if held and held[0]["task"].iloc[0] != group["task"].iloc[0]:
                yield _compare(pd.concat(held), least_percent)
                held = []
            held.append(group)
    if held:
        yield _compare(pd.concat(held), least_percent)


def _compare(rows: pd.DataFrame, least_percent: int) -> pd.DataFrame:
    """Compare the full sets of two tiles, or of one tile with itself.  Components that
    a link joins count as one from then on, so there are fewer links than rows."""
    ids, owners, sides = (rows[name].to_numpy(copy=True) for name in ("doc_id", "component", "side"))
    sizes = rows["shingles"].map(len).to_numpy() // 8
    starts = np.cumsum(sizes) - sizes
    names, codes = np.unique(np.frombuffer(b"".join(rows["shingles"]), np.uint64), return_inverse=True)
    own = np.zeros(len(names), dtype=bool)
    alone = sides.min() == sides.max()
    found = [np.zeros((0, 2), dtype=np.int64)]
    # Members of the largest component need no comparison among themselves.
    components, counts = np.unique(owners, return_counts=True)
    for i in np.flatnonzero(owners != components[np.argmax(counts)]):
        other = (owners != owners[i]) & (alone | (sides != sides[i]))
        if not other.any():
            continue
        mine = codes[starts[i]:starts[i] + sizes[i]]
        own[mine] = True
        shared = np.add.reduceat(own[codes], starts, dtype=np.int64)
        own[mine] = False
        near = np.flatnonzero(other & (100 * shared >= least_percent * (sizes + sizes[i] - shared)))
        joined, first = np.unique(owners[near], return_index=True)
        found.append(np.column_stack([np.full(len(first), ids[i]), ids[near[first]]]))
        owners[np.isin(owners, joined)] = owners[i]
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def tile_pairs(placed: DataFrame) -> DataFrame:
    """``task, side, doc_id, component``: the members of every two tiles to compare.

    Each bucket with several components is cut into tiles of about ``TILE_LOAD``.  A
    component that would fill a tile has tiles of its own, which are not compared with
    each other; the others share tiles, which are also compared with themselves."""
    large = F.col("load") > TILE_LOAD
    sizes = placed.groupBy("bucket", "component").agg(F.sum("load").alias("load"))
    mixed = sizes.groupBy("bucket").agg(F.count("*").alias("n"), F.sum(F.when(~large, F.col("load"))).alias("rest")).where("n > 1")
    sizes = sizes.join(mixed, "bucket").select(
        "bucket", "component", large.alias("large"), F.ceil(F.when(large, F.col("load")).otherwise(F.col("rest")) / TILE_LOAD).alias("n"))
    tile = F.struct("large", F.when(F.col("large"), F.col("component")).otherwise(0).alias("owner"),
                    F.pmod(F.xxhash64("doc_id"), "n").alias("number"))
    members = stored(placed.join(sizes, ["bucket", "component"]).select("bucket", "doc_id", "component", tile.alias("tile")), "tiles")
    tiles = members.select("bucket", "tile").distinct()
    pairs = (tiles.withColumnRenamed("tile", "low").join(tiles.withColumnRenamed("tile", "high"), "bucket")
             .where("low <= high and not (low.large and high.large and low.owner = high.owner)")
             .select("bucket", F.xxhash64("bucket", "low", "high").alias("task"),
                     F.explode(F.expr("array_distinct(array(low, high))")).alias("tile"), F.col("low").alias("first")))
    return members.join(pairs, ["bucket", "tile"]).select("task", (F.col("tile") != F.col("first")).cast("int").alias("side"), "doc_id", "component")


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    left = table.select(F.col("doc_id").alias("a"), F.col(column).alias("sa"))
    right = table.select(F.col("doc_id").alias("b"), F.col(column).alias("sb"))
    return pairs.join(left, "a").join(right, "b")


def find_near_copies(documents: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Only ``doc_id`` and ``text`` are read.  Documents whose sets overlap by at
    least ``least_percent`` of their union are linked; a component is named by
    its smallest id, and that document is kept.  A document without words is
    linked with nothing.  Rows with a null id form no links and have a null
    component; repeated rows share their document's component.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    ship_package(rows.sparkSession)
    shape = band_shape(least_percent)
    table = stored(map_slices(rows, lambda batch: _summarise(batch, *shape), "doc_id long, n_shingles long, set_key binary, bands array<long>, signature binary"),
                   "minima")
    known = table.where("n_shingles > 0 and doc_id is not null")
    equal = known.groupBy("n_shingles", "set_key").agg(F.min("doc_id").alias("first"))
    first = equal.select(F.col("first").alias("doc_id"))

    members = (known.join(first, "doc_id", "left_semi").select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
               .groupBy("doc_id", "bucket").agg((F.max("n_shingles") + TEXT_LOAD).alias("load")))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared, "bucket"), "buckets")
    crowd = members.groupBy("doc_id").agg(F.sum("n").alias("crowd"))
    centres = members.join(crowd, "doc_id").groupBy("bucket").agg(
        F.array(F.min_by("doc_id", F.xxhash64("doc_id", "bucket")),
                F.max_by("doc_id", F.struct("crowd", "doc_id"))).alias("centres"))
    candidates = members.select("doc_id").distinct()
    minima = known.join(candidates, "doc_id", "left_semi").select("doc_id", "signature").dropDuplicates(["doc_id"])
    # The candidates grow with the corpus, so they are never broadcast.
    sets = stored(map_slices(rows.join(candidates.hint("merge"), "doc_id", "left_semi"), _sets, "doc_id long, shingles binary")
                  .dropDuplicates(["doc_id"]), "shingles")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return stored(_with_both(pairs, sets, "shingles").mapInPandas(lambda pairs: _linked(pairs, least_percent), "a long, b long"), "links")

    stars = (members.join(centres, "bucket").select("doc_id", F.explode("centres").alias("centre")).where("doc_id <> centre")
             .select(F.greatest("doc_id", "centre").alias("a"), F.least("doc_id", "centre").alias("b")).distinct())
    links = confirmed(_with_both(stars, minima, "signature").mapInPandas(lambda pairs: _agreement(pairs, least_percent), "a long, b long"))
    found = stored(connected_components(links), "found")
    placed = members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", "load", F.coalesce("component", "doc_id").alias("component"))
    across = (tile_pairs(placed).join(sets, "doc_id").repartition("task").sortWithinPartitions("task")
              .mapInPandas(lambda rows: _across(rows, least_percent), "a long, b long"))
    links = links.unionByName(across)

    merged = connected_components(links).withColumnRenamed("node", "first")
    groups = equal.join(merged, "first", "left").select("n_shingles", "set_key", F.coalesce("component", "first").alias("component_id"))
    return (table.drop("bands", "signature").join(groups, ["n_shingles", "set_key"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which group of near-duplicates each document belongs to, and whether it is the one to keep."""
    return find_near_copies(read_table(spark, folder, "documents"))
