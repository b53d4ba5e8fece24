"""Finding what repeats across a corpus without shuffling all of it.

Documents are dealt to blocks by a hash of their id.  A block sends out packed
keys of its content, dealt to parts by their low bits; a part tells each block
which of its keys occur anywhere else.  A key is sent once per block however
often the block has it, so that a passage in a third of all documents costs no
more than one key per block.

The key of a window of units (bytes or words) is the least hash of any shorter
run inside it.  Equal windows have equal keys, and neighbouring windows mostly
share one, which makes keys many times fewer than windows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlab.session import ship_package

BLOCK_BYTES = 4_000_000
HIGHEST = np.iinfo(np.uint64).max
KEYS = "part long, block long, keys binary, often binary"
REPEATED = "block long, keys binary"


def into_blocks(documents: DataFrame) -> tuple[DataFrame, int]:
    """``doc_id, text, block`` and the number of blocks.  Rows without an id are dealt by their text."""
    ship_package(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    return rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(blocks))), blocks


def least_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        hashes = np.minimum(hashes[:len(hashes) - step], hashes[step:])
        have += step
    return hashes


def anchors(hashes: np.ndarray, least: np.ndarray, width: int) -> np.ndarray:
    """Places of the short runs that are the least of some window."""
    if not len(least):
        return np.zeros(0, dtype=np.int64)
    padded = np.r_[np.full(width - 1, HIGHEST, np.uint64), ~least, np.full(width - 1, HIGHEST, np.uint64)]
    return np.flatnonzero(~least_runs(padded, width) == hashes)


def narrow(keys: np.ndarray) -> np.ndarray:
    """The upper half of each key: enough to choose what to look at more closely."""
    return (keys >> np.uint64(32)).astype(np.uint32)


def pack_keys(block: int, keys: np.ndarray, parts: int, key_type: str = "u8") -> pa.Table:
    """One row per part with the distinct keys of a block, and which occur more than once."""
    keys, counts = np.unique(keys, return_counts=True)
    part = (keys % np.uint64(parts)).astype(np.int64)
    keys = narrow(keys) if key_type == "u4" else keys
    order = np.argsort(part, kind="stable")
    names, starts = np.unique(part[order], return_index=True)
    groups = np.split(order, starts[1:]) if len(names) else []
    return pa.table({"part": pa.array(names, pa.int64()), "block": pa.array([block] * len(names), pa.int64()),
                     "keys": pa.array([keys[g].tobytes() for g in groups], pa.binary()),
                     "often": pa.array([np.packbits(counts[g] > 1).tobytes() for g in groups], pa.binary())})


def repeated_keys(packed: DataFrame, key_type: str) -> DataFrame:
    """Per block, those of its keys that occur more than once in the corpus."""
    def compare(rows: pa.Table) -> pa.Table:
        keys = [np.frombuffer(raw, key_type) for raw in rows["keys"].to_pylist()]
        often = [np.unpackbits(np.frombuffer(raw, np.uint8), count=len(own)).astype(bool)
                 for raw, own in zip(rows["often"].to_pylist(), keys)]
        every = np.concatenate(keys)
        names, counts = np.unique(every, return_counts=True)
        wanted = np.union1d(names[counts > 1], every[np.concatenate(often)])
        found = [own[contains(wanted, own)].tobytes() for own in keys]
        return pa.table({"block": rows["block"], "keys": pa.array(found, pa.binary())})

    return packed.groupBy("part").applyInArrow(compare, REPEATED)


def gather(replies: pa.Table, key_type: str) -> np.ndarray:
    """All keys that were sent back to a block, sorted."""
    return np.sort(np.frombuffer(b"".join(replies["keys"].to_pylist()), key_type))


def contains(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(keys), dtype=bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)] == keys


def with_replies(blocks: DataFrame, replies: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Give each block its documents and what the parts sent back."""
    named = replies.withColumnRenamed("block", "to_block")
    return blocks.groupBy("block").cogroup(named.groupBy("to_block")).applyInArrow(work, schema)


def covered(starts: np.ndarray, width: int | np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` units lie in a window that begins at one of ``starts``.  No
    two windows begin or end at the same unit."""
    steps = np.zeros(length + 1, dtype=np.int64)
    steps[starts] += 1
    steps[np.minimum(starts + width, length)] -= 1
    return np.cumsum(steps[:-1]) > 0
