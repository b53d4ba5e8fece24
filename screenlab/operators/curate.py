"""Curating the raw screening feed: keep the latest version of each screening.

The feed delivers revisions and exact repeats.  The curated view holds, per
``screening_id``, the row with the greatest ``ingested_at``; rows sharing both
are identical, so the choice is unique.  The reduction is a hash aggregate
with a map-side partial step, so a screening delivered many times never
gathers its copies in one place before they are reduced.

:class:`CuratedStore` persists merges as an append-only log of committed
batches.  A merge writes the reduced batch to its own folder and then writes a
commit marker; the curated view is the reduction over committed batches.
Merging is therefore idempotent (re-merging rows changes nothing), independent
of order and batching (the reduction is a max), and restartable: a merge that
stops before its marker is written is simply not visible, and re-running it
overwrites its folder.  Compaction folds the live batches into one and then
writes a manifest of the markers it replaces; readers skip these from then on.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists, read_text, write_text

KEY = "screening_id"
VERSION = "ingested_at"


def latest_versions(df: DataFrame, key: str = KEY, version: str = VERSION) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Nulls, zeros and NaN pass through unchanged; columns keep their order.
    """
    cols = df.columns
    others = [c for c in cols if c != key]
    latest = (df.groupBy(key)
              .agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(version)).alias("_row")))
    return latest.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in cols])


_BATCH_NAME = re.compile(r"^[A-Za-z0-9_.=-]+$")


class CuratedStore:
    """A curated table kept as committed, reduced batches under ``path``."""

    def __init__(self, spark: SparkSession, path: str, key: str = KEY, version: str = VERSION):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.version = version

    def _batch_dir(self, name: str) -> str:
        return f"{self.path}/batches/{name}"

    def _marker(self, name: str) -> str:
        return f"{self.path}/_commits/{name}"

    def _written(self, folder: str) -> dict[str, int]:
        """The small files of a folder, with the times they were written."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            return {}
        found = {s.getPath().getName(): s.getModificationTime() for s in fs.listStatus(path)}
        return {name: time for name, time in found.items() if ".tmp-" not in name}

    def committed(self) -> list[str]:
        """Names of live batches, in name order: those committed since they were last compacted."""
        manifests = self._written("_manifests")
        replaced = json.loads(read_text(self.spark, f"{self.path}/_manifests/{max(manifests)}")) if manifests else {}
        return sorted(name for name, time in self._written("_commits").items() if replaced.get(name) != time)

    def merge(self, rows: DataFrame, batch_name: str) -> None:
        """Upsert ``rows`` under ``batch_name``.

        Re-running a merge with the same name replaces that batch, which makes
        replays after a failure exact.
        """
        if not _BATCH_NAME.match(batch_name):
            raise ValueError(f"bad batch name {batch_name!r}")
        reduced = latest_versions(rows, self.key, self.version)
        reduced.write.mode("overwrite").parquet(self._batch_dir(batch_name))
        write_text(self.spark, self._marker(batch_name), batch_name)

    def is_committed(self, batch_name: str) -> bool:
        return path_exists(self.spark, self._marker(batch_name))

    def current(self, schema=None) -> DataFrame:
        """The curated view: the latest version of each key over all batches."""
        names = self.committed()
        if not names:
            if schema is None:
                raise ValueError("the curated table is empty and no schema was given")
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.parquet(*[self._batch_dir(n) for n in names])
        return latest_versions(df, self.key, self.version)

    def compact(self, batch_name: str) -> None:
        """Fold every live batch into one new batch, which readers then open alone.

        Older batch folders stay in place, as running jobs may still read them.  A
        batch merged again later, as after a replay, is live again.  One compaction
        runs at a time; merges may go on meanwhile.
        """
        markers = self._written("_commits")
        if batch_name in markers:
            raise ValueError(f"batch {batch_name!r} exists already")
        self.merge(self.current(), batch_name)
        write_text(self.spark, f"{self.path}/_manifests/{len(self._written('_manifests')):012d}", json.dumps(markers))
