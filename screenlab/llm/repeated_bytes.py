"""Removing byte strings that an earlier document already has.

A suffix array puts equal beginnings next to each other; what has to be known is
where neighbours agree for at least ``STRING_BYTES`` bytes.  That comes from the
Burrows-Wheeler transform: intervals of suffixes that begin alike are extended
backwards by one byte at a time, all of one length before the next, and the
search ends at the minimum length.  Intervals of a single suffix are dropped on
the way, as no other place begins like them.

Only strings near a shared shorter run reach a suffix array.  They are dealt by
that run, so all places of one string meet in one part.  A run with very many
different surroundings would fill its part, so strings near such a run are cut
out one by one and dealt by their own hash.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlab.llm.shared_keys import (KEYS, anchors, contains, covered, gather, into_blocks, least_runs, narrow,
                                       pack_keys, repeated_keys, with_replies)
from screenlab.llm.texts import map_slices, range_hashes, text_bytes, window_hashes
from screenlab.sources.tables import read_table

STRING_BYTES = 50
RUN_BYTES = 20
WIDTH = STRING_BYTES - RUN_BYTES + 1
# Runs in more different pieces than this are hot, as counted on one text in SAMPLED.
HOT_PIECES, SAMPLED = 16_000, 64
# Never part of UTF-8 text.
SEPARATOR = 0xFF
# Suffix arrays are built over texts of about this size, which fit a processor's cache.
TEXT_BYTES = 65_536

PIECES = "part long, block long, docs binary, runs binary, sizes binary, bytes binary"
VERDICTS = "block long, keys binary, sizes binary, earlier binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


@dataclass
class Pieces:
    """Stretches of neighbouring strings of one document that share their least run."""

    data: np.ndarray
    offsets: np.ndarray
    least: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    owner: np.ndarray
    keys: np.ndarray


def cut_pieces(texts: pa.ChunkedArray, hot: np.ndarray) -> Pieces:
    """Strings at the sorted ``hot`` runs are pieces of their own."""
    data, offsets = text_bytes(texts.combine_chunks())
    units = data + np.uint64(1)
    runs = window_hashes(units, RUN_BYTES)
    least = least_runs(runs, WIDTH) if len(data) >= STRING_BYTES else runs[:0]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = owner[:len(least)] == owner[len(owner) - len(least):]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | (least[1:] != least[:-1]) | (owner[1:len(least)] != owner[:max(0, len(least) - 1)])
    if len(hot):
        opens |= inside & contains(hot, least)
    starts = np.flatnonzero(opens)
    groups = np.cumsum(opens)[inside] - 1
    sizes = np.bincount(groups, minlength=len(starts))
    keys = range_hashes(units, starts, starts + sizes + STRING_BYTES - 1)
    return Pieces(data, offsets, least[inside], starts, sizes, owner[starts], keys)


def runs_of(pieces: Pieces) -> np.ndarray:
    """The run that each piece's strings share."""
    return pieces.least[np.cumsum(pieces.sizes) - pieces.sizes]


def hot_runs(documents: DataFrame) -> np.ndarray:
    """Runs with many different surroundings, sorted.  They only decide where strings
    are compared, so an estimate from a sample does not affect the result."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = cut_pieces(pa.chunked_array([batch.column("text")]), np.zeros(0, np.uint64))
        return pa.RecordBatch.from_arrays([pa.array(runs_of(found).view(np.int64)), pa.array(found.keys.view(np.int64))], ["run", "piece"])

    sample = documents.select("text").where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0)
    counts = map_slices(sample, work, "run long, piece long").distinct().groupBy("run").count()
    rows = counts.where(F.col("count") > HOT_PIECES / SAMPLED).select("run").collect()
    return np.sort(np.array([row.run for row in rows], dtype=np.int64).view(np.uint64))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places in the given ranges, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def by_beginning(text: np.ndarray, length: int) -> np.ndarray:
    """The places of a text, sorted by at least ``length`` bytes from there on."""
    padded = np.r_[text, np.full(8, SEPARATOR, np.uint8)]
    eight = np.lib.stride_tricks.as_strided(padded, (len(text), 8), (1, 1))
    keys, known = np.ascontiguousarray(eight).view(">u8").ravel().astype(np.uint64), 8
    while True:
        order = np.argsort(keys)
        if known >= length:
            return order
        # Places that agree so far are told apart by what follows.
        ranked = keys[order]
        rank = np.empty(len(text), dtype=np.uint64)
        rank[order] = np.cumsum(np.r_[True, ranked[1:] != ranked[:-1]])
        following = np.r_[rank[known:], np.zeros(min(known, len(text)), np.uint64)]
        keys, known = rank << np.uint64(32) | following, 2 * known


def alike(text: np.ndarray, length: int) -> np.ndarray:
    """For every place in ``text`` the number of its group: places have the same one
    if the ``length`` bytes from there are equal and free of separators.  A place
    without an equal has -1.  The text begins with a separator."""
    order = by_beginning(text, length)
    # 32 bits are mostly enough, as a part is a few blocks long.
    kind = np.int32 if len(text) < 1 << 31 else np.int64
    rank = np.empty(len(text), dtype=kind)
    rank[order] = np.arange(len(text), dtype=kind)
    transform = text[order - 1]
    before = rank[order - 1]
    # All suffixes that begin with the same byte form the first intervals.
    active = np.flatnonzero(text[order] != SEPARATOR)
    group = text[order][active].astype(np.int64)
    label = np.empty(len(text), dtype=np.int64)
    for _ in range(length - 1):
        letter = transform[active]
        extend = letter != SEPARATOR
        places = before[active[extend]]
        label[places] = group[extend] * 256 + letter[extend]
        active = np.sort(places)
        group = label[active]
        opens = np.r_[True, group[1:] != group[:-1]] if len(group) else np.zeros(0, bool)
        alone = opens & np.r_[opens[1:], True] if len(group) else opens
        active, group = active[~alone], np.cumsum(opens)[~alone]
    out = np.full(len(text), -1, dtype=np.int64)
    out[order[active]] = group
    return out


def first_documents(pieces: np.ndarray, sizes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The first document of each string in some pieces, given as one text with a separator after each."""
    lengths = sizes + STRING_BYTES
    strings = ranges(np.cumsum(lengths) - lengths + 1, sizes)
    earliest = np.repeat(owner, sizes)
    group = alike(np.r_[np.uint8(SEPARATOR), pieces], STRING_BYTES)[strings]
    shared = group >= 0
    least = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group[shared], earliest[shared])
    earliest[shared] = least[group[shared]]
    return earliest


def _compare(rows: pa.Table) -> pa.Table:
    """Which strings of each piece begin in a document before the piece's own."""
    docs, runs, sizes, data = ([np.frombuffer(raw, kind) for raw in rows[name].to_pylist()]
                               for name, kind in (("docs", "i8"), ("runs", "u8"), ("sizes", "i4"), ("bytes", "u1")))
    owner, run, size, text = (np.concatenate(column) for column in (docs, runs, sizes, data))
    size = size.astype(np.int64)
    lengths = size + STRING_BYTES
    starts = np.cumsum(lengths) - lengths
    every = range_hashes(text + np.uint64(1), starts, starts + lengths - 1)
    # Equal pieces go in once, with their first document, in order of their runs.
    order = np.lexsort((owner, every, run))
    first = np.r_[True, every[order][1:] != every[order][:-1]]
    chosen = order[first]
    piece = np.empty(len(every), dtype=np.int64)
    piece[order] = np.cumsum(first) - 1
    chosen_sizes, ends = size[chosen], np.cumsum(size[chosen])
    earliest = np.repeat(owner[chosen], chosen_sizes)
    # Equal strings have equal runs, so only pieces with the same run are compared.
    opens = np.r_[True, run[chosen][1:] != run[chosen][:-1]]
    group = np.cumsum(opens) - 1
    several = np.flatnonzero(np.bincount(group)[group] > 1)
    if len(several):
        before = np.cumsum(lengths[chosen[several]]) - lengths[chosen[several]]
        _, begins, inverse = np.unique(group[several], return_index=True, return_inverse=True)
        text_number = before[begins][inverse] // TEXT_BYTES
        for some in np.split(several, np.flatnonzero(np.diff(text_number)) + 1):
            pieces = text[ranges(starts[chosen[some]], lengths[chosen[some]])]
            earliest[ranges(ends[some] - chosen_sizes[some], chosen_sizes[some])] = first_documents(pieces, chosen_sizes[some], owner[chosen[some]])
    at = np.cumsum(chosen_sizes) - chosen_sizes
    found = earliest[ranges(at[piece], size)] < np.repeat(owner, size)
    cuts = np.cumsum([own.sum() for own in sizes])[:-1]
    keys = np.split(every, np.cumsum(list(map(len, sizes)))[:-1])
    return pa.table({"block": rows["block"], "keys": pa.array([own.tobytes() for own in keys], pa.binary()), "sizes": rows["sizes"],
                     "earlier": pa.array([own.tobytes() for own in np.split(found, cuts)], pa.binary())})


def _ids(rows: pa.Table) -> np.ndarray:
    """Document ids; rows without one come last."""
    return rows["doc_id"].combine_chunks().fill_null(np.iinfo(np.int64).max).to_numpy()


def _first_of_each(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each distinct key, sorted, the place where its first document has it."""
    order = np.lexsort((docs, keys))
    return order[np.r_[True, keys[order][1:] != keys[order][:-1]]] if len(order) else order


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """What is left of each document without strings that earlier documents have.

    Reads ``doc_id`` and ``text`` as UTF-8.  A byte is removed when it lies in a
    string of ``STRING_BYTES`` bytes that also begins in a document with a smaller
    id; strings are judged on the texts as given.  ``n_spans`` counts the removed
    stretches, ``kept`` holds the other bytes.  One row per input row; repeated
    rows have equal ids and do not affect each other, rows without an id come after
    all others, and a null text is empty.
    """
    blocks, parts = into_blocks(documents)
    hot = documents.sparkSession.sparkContext.broadcast(hot_runs(documents))

    def send_runs(rows: pa.Table) -> pa.Table:
        data, _ = text_bytes(rows["text"].combine_chunks())
        runs = window_hashes(data + np.uint64(1), RUN_BYTES)
        places = anchors(runs, least_runs(runs, WIDTH) if len(runs) >= WIDTH else runs[:0], WIDTH)
        return pack_keys(rows["block"][0].as_py(), runs[places], parts, "u4")

    def send_pieces(rows: pa.Table, replies: pa.Table) -> pa.Table:
        found = cut_pieces(rows["text"], hot.value)
        run = runs_of(found)
        near = np.flatnonzero(contains(gather(replies, "u4"), narrow(run)))
        docs = _ids(rows)[found.owner]
        near = near[_first_of_each(found.keys[near], docs[near])]
        # A string cut out at a hot run is only equal to its copies, so it counts as its own run.
        run = np.where(contains(hot.value, run), found.keys, run)
        part = (run[near] % np.uint64(parts)).astype(np.int64)
        near, part = near[np.argsort(part, kind="stable")], np.sort(part)
        names, cuts = np.unique(part, return_index=True)
        padded = np.r_[found.data, np.uint8(SEPARATOR)]
        out = []
        for group in np.split(near, cuts[1:]) if len(names) else []:
            lengths = found.sizes[group] + STRING_BYTES
            text = padded[ranges(found.starts[group], lengths)]
            text[np.cumsum(lengths) - 1] = SEPARATOR
            out.append((docs[group].tobytes(), run[group].tobytes(), found.sizes[group].astype("i4").tobytes(), text.tobytes()))
        columns = [pa.array(list(c), pa.binary()) for c in (zip(*out) if out else [[]] * 4)]
        return pa.table([pa.array(names, pa.int64()), pa.array([rows["block"][0].as_py()] * len(names), pa.int64()), *columns],
                        ["part", "block", "docs", "runs", "sizes", "bytes"])

    def remove(rows: pa.Table, replies: pa.Table) -> pa.Table:
        found, docs = cut_pieces(rows["text"], hot.value), _ids(rows)
        keys, sizes, earlier = (np.frombuffer(b"".join(replies[name].to_pylist()), kind)
                                for name, kind in (("keys", "u8"), ("sizes", "i4"), ("earlier", "?")))
        begins = np.cumsum(sizes) - sizes
        order = np.argsort(keys, kind="stable")
        near = np.flatnonzero(contains(keys[order], found.keys))
        reply = order[np.searchsorted(keys[order], found.keys[near])] if len(near) else near
        # The verdict is for the block's first document with the piece; later ones repeat that one.
        _, piece = np.unique(found.keys[near], return_inverse=True)
        firsts = docs[found.owner[near[_first_of_each(found.keys[near], docs[found.owner[near]])]]]
        later = docs[found.owner[near]] > firsts[piece]
        flags = np.repeat(later, found.sizes[near]) | earlier[ranges(begins[reply], found.sizes[near])]
        gone = covered(ranges(found.starts[near], found.sizes[near])[flags], STRING_BYTES, len(found.data))
        out = []
        for start, stop in zip(found.offsets, found.offsets[1:]):
            here = gone[start:stop]
            kept = found.data[start:stop][~here].tobytes()
            spans = int(here[:1].sum() + (here[1:] & ~here[:-1]).sum())
            out.append((stop - start, stop - start - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        return pa.table([rows["doc_id"], *(pa.array(list(c), kind) for c, kind in zip(zip(*out), kinds))],
                        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    near = repeated_keys(blocks.groupBy("block").applyInArrow(send_runs, KEYS), "u4")
    pieces = with_replies(blocks, near, send_pieces, PIECES)
    return with_replies(blocks, pieces.groupBy("part").applyInArrow(_compare, VERDICTS), remove, RESULT)


def documents_without_earlier_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left when strings of earlier documents are cut out."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).drop("kept")
