"""Shared helpers for jobs over whole texts.

Texts reach Python workers as Arrow batches.  The helpers here cut those
batches into slices of bounded size and turn a slice into flat NumPy arrays:
one hash per word, with the words' byte positions and each document's range.
A word is a run of bytes other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from screenlab.session import ship_package, work_path

SLICE_BYTES = 1_000_000
WHITE_SPACE = b" \t\n\r\x0b\x0c"

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(WHITE_SPACE)] = False
_SAME = np.arange(256, dtype=np.uint64)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64)
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def map_slices(frame: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch],
               schema: str | StructType, size_by: str = "text") -> DataFrame:
    """Apply ``work`` to Arrow slices whose ``size_by`` column stays near
    ``SLICE_BYTES`` (a single longer text makes a slice of its own)."""
    ship_package(frame.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size_by):
                yield work(part)

    return frame.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, size_by: str) -> Iterator[pa.RecordBatch]:
    lengths = pc.fill_null(pc.binary_length(batch.column(size_by)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(lengths, dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the n + 1 offsets in it."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """The words of several texts: ``bounds[i]:bounds[i + 1]`` are those of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Split texts into words and hash each, optionally with A-Z lower-cased."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), dtype=np.int64))
    inside = _IS_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = np.diff(offsets) > 0
    first[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
    last[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = mix(range_hashes((_LOWER if lower else _SAME)[data] + np.uint64(1), starts, ends, _BYTE_BASE))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def joined_words(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all words with one space between those of a text, and where each word starts and ends there."""
    kept = _IS_WORD[data]
    gaps = np.flatnonzero(~kept[1:] & kept[:-1]) + 1
    kept[gaps] = True
    place = np.cumsum(kept)
    joined = data[kept]
    joined[place[gaps] - 1] = 32
    return joined, place[words.starts] - 1, place[words.ends - 1]


def window_hashes(units: np.ndarray, size: int, base: int = _WORD_BASE) -> np.ndarray:
    """A hash of every run of ``size`` consecutive units (none if there are fewer)."""
    count = max(0, len(units) - size + 1)
    total, down = _running_sums(units, base)
    return mix((total[size:size + count] - total[:count]) * down[:count])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a key."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64."""
    if base not in _POWERS or len(_POWERS[base][0]) < count:
        length = count + count // 4
        ups = []
        for factor in (base, pow(base, -1, 1 << 64)):
            row = np.full(length, factor, dtype=np.uint64)
            row[0] = 1
            ups.append(np.cumprod(row, dtype=np.uint64))
        _POWERS[base] = ups[0], ups[1]
    return _POWERS[base]


def _running_sums(units: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the units before each place, weighted by powers of the base, and the inverse powers."""
    up, down = _powers(base, len(units) + 1)
    total = np.zeros(len(units) + 1, dtype=np.uint64)
    np.cumsum(units * up[:len(units)], dtype=np.uint64, out=total[1:])
    return total, down


def range_hashes(units: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BYTE_BASE) -> np.ndarray:
    """Polynomial hashes of unit ranges, from differences of one running sum."""
    total, down = _running_sums(units, base)
    return (total[ends] - total[starts]) * down[starts]


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a work table to the shared checkpoint folder and read it back, so
    that later steps neither repeat the work nor depend on any one executor."""
    spark: SparkSession = frame.sparkSession
    path = work_path(spark, name, unique=True)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
