"""Rebalancing training rows: SMOTE oversampling and Tomek-link cleaning.

SMOTE adds ``n_larger - n_smaller`` synthetic rows to the smaller class.
Synthetic row ``i`` takes a parent drawn with replacement and one of the
parent's 5 nearest same-class neighbours, and lies at ``x + u (z - x)`` with
one ``u`` in [0, 1) for all features.  The draws are seeded hashes of
``(seed, class, i)``, so the rows depend only on the seed and the input, and
synthetic rows are built by equi-joins on a dense position, never by
collecting rows.

Tomek cleaning removes both rows of every link: two rows of different class
that are each other's nearest neighbour (ties give several).  Rows are first
collapsed to distinct points: every row of a point shared by both classes is
in a link (its copies are at distance 0); a point held by several rows of one
class links to nothing (its nearest neighbours are its own copies); links
between single rows come from an exact nearest-neighbour search over the
distinct points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .neighbors import knn
from .split import dense_positions

SMOTE_NEIGHBOURS = 5


def _draw(seed: int, cls: int, purpose: str) -> F.Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(int(cls)), F.col("_i"), F.lit(purpose))


def smote(rows: DataFrame, key: str, features: list[str], label: str, seed: int,
          k: int = SMOTE_NEIGHBOURS) -> DataFrame:
    """Synthetic rows only: synthetic_id (negative), parent_id, neighbour_id,
    features (doubles) and label."""
    spark = rows.sparkSession
    counts = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    schema = (f"synthetic_id bigint, parent_id bigint, neighbour_id bigint, "
              + ", ".join(f"{f} double" for f in features) + f", {label} int")
    if len(counts) != 2:
        return spark.createDataFrame([], schema)
    (small, n_small), (large, n_large) = sorted(counts.items(), key=lambda kv: (kv[1], kv[0]))
    n_new = n_large - n_small
    if n_new <= 0 or n_small < k + 1:
        return spark.createDataFrame([], schema)
    minority = rows.where(F.col(label) == small).select(key, *[F.col(f).cast("double").alias(f) for f in features])
    positioned, _ = dense_positions(minority, key, seed, "_pos")
    positioned = positioned.checkpoint()
    draws = (spark.range(n_new).withColumnRenamed("id", "_i")
             .select("_i",
                     F.pmod(_draw(seed, small, "parent"), F.lit(n_small)).alias("_pos"),
                     (F.pmod(_draw(seed, small, "neighbour"), F.lit(k)) + 1).cast("int").alias("rank"),
                     (F.pmod(_draw(seed, small, "step"), F.lit(1 << 32)).cast("double") / float(1 << 32)).alias("_u")))
    # Rows that no draw has chosen as a parent need no neighbours.
    chosen = positioned.join(draws.select("_pos"), "_pos", "left_semi")
    nn = knn(chosen, minority, features, k, qkey=key, dkey=key, exclude_self=True)
    parents = draws.join(positioned.select("_pos", F.col(key).alias("parent_id"),
                                           *[F.col(f).alias(f"_x_{f}") for f in features]), "_pos")
    with_nb = parents.join(nn.select(F.col("qid").alias("parent_id"), "rank", F.col("did").alias("neighbour_id")),
                           ["parent_id", "rank"])
    with_z = with_nb.join(minority.select(F.col(key).alias("neighbour_id"),
                                          *[F.col(f).alias(f"_z_{f}") for f in features]), "neighbour_id")
    return with_z.select(
        (-(F.col("_i") + 1)).alias("synthetic_id"), "parent_id", "neighbour_id",
        *[(F.col(f"_x_{f}") + F.col("_u") * (F.col(f"_z_{f}") - F.col(f"_x_{f}"))).alias(f) for f in features],
        F.lit(small).cast("int").alias(label))


def tomek_links(rows: DataFrame, key: str, features: list[str], label: str) -> DataFrame:
    """Keys of rows that belong to a Tomek link."""
    coords = [F.col(f).cast("double").alias(f) for f in features]
    points = (rows.select(key, *coords, label)
              .groupBy(*features)
              .agg(F.count(F.lit(1)).alias("_n"), F.min(key).alias("_pid"),
                   F.min(label).alias("_lo"), F.max(label).alias("_hi"))
              .checkpoint())
    mixed = points.where(F.col("_lo") != F.col("_hi"))
    single = points.where(F.col("_n") == 1).select("_pid", *features, F.col("_lo").alias("_label"))
    nn = knn(single, points.select("_pid", *features), features, 1, qkey="_pid", dkey="_pid",
             exclude_self=True, ties=True)
    s_lab = single.select("_pid", "_label")
    edges = (nn.select("qid", "did")
             .join(s_lab.withColumnRenamed("_pid", "qid").withColumnRenamed("_label", "_ql"), "qid")
             .join(s_lab.withColumnRenamed("_pid", "did").withColumnRenamed("_label", "_dl"), "did")
             .where(F.col("_ql") != F.col("_dl")))
    mutual = edges.alias("a").join(edges.alias("b"), (F.col("a.qid") == F.col("b.did")) & (F.col("a.did") == F.col("b.qid")))
    linked_singles = mutual.select(F.col("a.qid").alias(key))
    mixed_rows = rows.select(key, *coords).join(mixed.select(*features), features, "left_semi").select(key)
    return linked_singles.unionByName(mixed_rows).distinct()


def remove_tomek_links(rows: DataFrame, key: str, features: list[str], label: str) -> DataFrame:
    return rows.join(tomek_links(rows, key, features, label), key, "left_anti")


def smote_tomek(rows: DataFrame, key: str, features: list[str], label: str, seed: int) -> tuple[DataFrame, DataFrame]:
    """Oversample, then remove Tomek links among real and synthetic rows.

    Returns (cleaned rows with ``is_synthetic``, synthetic rows)."""
    synthetic = smote(rows, key, features, label, seed).checkpoint()
    real = rows.select(F.col(key).alias("row_id"), F.lit(False).alias("is_synthetic"),
                       *[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("int").alias(label))
    fake = synthetic.select(F.col("synthetic_id").alias("row_id"), F.lit(True).alias("is_synthetic"),
                            *features, label)
    both = real.unionByName(fake).checkpoint()
    return remove_tomek_links(both, "row_id", features, label), synthetic
