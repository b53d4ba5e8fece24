"""Curation: idempotent, order-independent merges and restartable streams."""

from __future__ import annotations

import os
import tempfile
from datetime import date

from pyspark.sql import functions as F

from screenlab.operators.curate import CuratedStore, latest_versions
from screenlab.operators.history import as_of, keep_history
from screenlab.streaming import jobs


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_store_merges_are_idempotent_and_order_free(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/screenings.parquet")
    expected = latest_versions(raw)
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    store = CuratedStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.merge(second, "b2")
    store.merge(first, "b1")
    store.merge(first, "b1")        # a replayed batch
    store.merge(raw, "again")       # everything merged again
    assert _same(store.current(), expected)


def test_older_row_never_replaces_newer(spark):
    store = CuratedStore(spark, tempfile.mkdtemp(prefix="store-"))
    new = spark.createDataFrame([(1, "2024-01-02 00:00:00", 5)], "screening_id long, ingested_at string, v int") \
        .withColumn("ingested_at", F.to_timestamp("ingested_at"))
    old = spark.createDataFrame([(1, "2024-01-01 00:00:00", 4)], "screening_id long, ingested_at string, v int") \
        .withColumn("ingested_at", F.to_timestamp("ingested_at"))
    store.merge(new, "n")
    store.merge(old, "o")
    assert [r.v for r in store.current().collect()] == [5]


def _split_table(spark, src_dir, name, parts, dest):
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    with_part = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    folder = os.path.join(dest, f"{name}.parquet")
    for p in range(parts):
        with_part.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_curate_stream_restarts_to_batch_result(spark, sf_small):
    tables = tempfile.mkdtemp(prefix="tables-")
    _split_table(spark, sf_small, "screenings", 3, tables)
    work = tempfile.mkdtemp(prefix="stream-")
    jobs.curate_screenings_stream(spark, tables, work_dir=work, max_files_per_trigger=1)
    _split_table(spark, sf_small, "screenings", 2, tables)     # more files arrive, repeats included
    out = jobs.curate_screenings_stream(spark, tables, work_dir=work, max_files_per_trigger=1)
    expected = latest_versions(spark.read.parquet(f"{sf_small}/screenings.parquet"))
    assert _same(out, expected)


def test_compaction_leaves_one_batch_to_read(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/screenings.parquet")
    expected = latest_versions(raw)
    store = CuratedStore(spark, tempfile.mkdtemp(prefix="store-"))
    for i, part in enumerate(raw.randomSplit([0.4, 0.3, 0.3], seed=5)):
        store.merge(part, f"b{i}")
    store.compact("all")
    assert store.committed() == ["all"] and _same(store.current(), expected)
    store.merge(raw.where("screening_id % 2 = 0"), "b0")        # a replayed batch is live again
    assert store.committed() == ["all", "b0"] and _same(store.current(), expected)
    store.compact("all-again")
    assert store.committed() == ["all-again"] and _same(store.current(), expected)
    assert all("/all-again/" in path for path in store.current().inputFiles())


def test_history_reads_any_month(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/screenings.parquet")
    history = keep_history(raw)
    for month, after in ((date(2023, 6, 1), "2023-07-01"), (date(2024, 12, 1), "2025-01-01"), (date(2030, 1, 1), "2030-02-01")):
        assert _same(as_of(history, month).select(raw.columns), latest_versions(raw.where(F.col("ingested_at") < after)))
