"""Exact splits, dense positions, SMOTE laws and Tomek links."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from screenlab.operators import resample
from screenlab.operators.neighbors import knn
from screenlab.operators.resample import smote, smote_tomek, tomek_links
from screenlab.operators.split import dense_positions, split_flag


def test_split_exact_and_deterministic(spark):
    df = spark.range(768).withColumnRenamed("id", "k")
    a = {r.k: r.is_test for r in split_flag(df, "k", 300).collect()}
    assert sum(a.values()) == 154
    b = {r.k: r.is_test for r in split_flag(df.repartition(7), "k", 300).collect()}
    assert a == b
    c = {r.k: r.is_test for r in split_flag(df, "k", 7).collect()}
    assert sum(c.values()) == 154 and a != c


def test_dense_positions_are_a_permutation(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    out, n = dense_positions(df, "k", 11)
    pos = sorted(r._pos for r in out.collect())
    assert n == 1000 and pos == list(range(1000))


def test_tomek_hand_sized(spark):
    df = spark.createDataFrame([(1, 0.0, 0), (2, 1.0, 0), (3, 5.0, 0), (4, 5.5, 1), (5, 9.0, 1), (6, 10.0, 1)],
                               "id long, x double, y int")
    assert sorted(r.id for r in tomek_links(df, "id", ["x"], "y").collect()) == [3, 4]


def test_tomek_duplicates(spark):
    # Made-up points: a point shared by both classes, a point repeated in one class.
    rows = [(1, 0.0, 0), (2, 0.0, 1), (3, 3.0, 0), (4, 3.0, 0), (5, 3.2, 1), (6, 9.0, 1), (7, 8.9, 0)]
    df = spark.createDataFrame(rows, "id long, x double, y int")
    assert sorted(r.id for r in tomek_links(df, "id", ["x"], "y").collect()) == [1, 2, 6, 7]


def _rows(spark):
    data = [(i, float(i % 17), float((i * 7) % 23), float(i % 5), float(i % 11), int(i % 3 == 0)) for i in range(300)]
    data += [(1000 + i, 2.0, 2.0, 2.0, 2.0, 1) for i in range(8)]          # repeated minority point
    return spark.createDataFrame(data, "id long, a double, b double, c double, d double, y int")


def test_smote_laws(spark):
    df = _rows(spark)
    counts = {r.y: r["count"] for r in df.groupBy("y").count().collect()}
    syn = smote(df, "id", ["a", "b", "c", "d"], "y", 139)
    rows = syn.collect()
    assert len(rows) == counts[0] - counts[1]
    assert all(r.synthetic_id < 0 for r in rows) and len({r.synthetic_id for r in rows}) == len(rows)
    base = {r.id: r for r in df.collect()}
    for r in rows:
        x, z = base[r.parent_id], base[r.neighbour_id]
        assert x.y == 1 and z.y == 1 and r.parent_id != r.neighbour_id
        us = [(getattr(r, f) - getattr(x, f)) / (getattr(z, f) - getattr(x, f))
              for f in "abcd" if getattr(z, f) != getattr(x, f)]
        assert all(-1e-9 <= u < 1 + 1e-9 for u in us) and (not us or max(us) - min(us) < 1e-9)
    again = sorted(tuple(r) for r in smote(df, "id", ["a", "b", "c", "d"], "y", 139).collect())
    assert again == sorted(tuple(r) for r in rows)


def test_smote_tomek_balances_before_cleaning(spark):
    df = _rows(spark)
    cleaned, synthetic = smote_tomek(df, "id", ["a", "b", "c", "d"], "y", 139)
    out = cleaned.collect()
    real = {r.row_id for r in out if not r.is_synthetic}
    assert real <= {r.id for r in df.collect()}
    assert all(r.row_id < 0 for r in out if r.is_synthetic)
    n0 = df.where(F.col("y") == 0).count()
    n1 = df.where(F.col("y") == 1).count() + synthetic.count()
    assert n0 == n1


def test_smote_only_searches_neighbours_of_drawn_parents(spark, monkeypatch):
    asked = []

    def search(queries, *args, **options):
        asked.extend(r.id for r in queries.select("id").collect())
        return knn(queries, *args, **options)

    monkeypatch.setattr(resample, "knn", search)
    rows = smote(_rows(spark), "id", ["a", "b", "c", "d"], "y", 139).collect()
    assert sorted(asked) == sorted({r.parent_id for r in rows})
