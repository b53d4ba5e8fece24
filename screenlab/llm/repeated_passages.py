"""Removing passages of words that occur more than once in a corpus.

Every run of ``PASSAGE_WORDS`` words is an edge of a de Bruijn graph.  It leads from
its first words to its last ones, and two edges that follow each other in a text
meet at the node of the words they share.  The work goes in four steps:

1. Only edges near a repeated shorter run can be repeated; no others are sent.
2. Edges from all texts meet.  They learn whether they are repeated, and whether
   every text comes to them from the same edge and goes on to the same edge.
3. Joined back to the texts, repeated edges that nothing branches from compact into
   one path.  As all texts that enter such a path follow it to its end, a path has
   the same words wherever it occurs.
4. The words at all places of a path are compared by a digest of their own, so that
   no text loses words because the hashes of two edges are equal by chance.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from screenlab.llm.shared_keys import (KEYS, anchors, contains, covered, gather, into_blocks, least_runs, narrow, pack_keys,
                                       repeated_keys, with_replies)
from screenlab.llm.texts import Words, find_words, joined_words, mix, text_bytes, window_hashes
from screenlab.sources.tables import read_table

PASSAGE_WORDS = 35
RUN_WORDS = 18
WIDTH = PASSAGE_WORDS - RUN_WORDS + 1

EDGES = "part long, block long, edges binary, ways binary, often binary"
GRAPH = "block long, edges binary, straight binary"
RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, spans array<struct<first: long, words: long>>"


def _inside(words: Words) -> np.ndarray:
    """Which edges lie within one text."""
    owner = words.text_of()
    return owner[:max(0, len(owner) - PASSAGE_WORDS + 1)] == owner[PASSAGE_WORDS - 1:]


def _least_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all short runs, and the least of them in each edge."""
    runs = window_hashes(words.hashes, RUN_WORDS)
    return runs, least_runs(runs, WIDTH) if len(words.hashes) >= PASSAGE_WORDS else runs[:0]


def ways_through(edges: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """For each edge a key, never 0, of the edges before and after it in its text."""
    own = np.where(inside, edges, np.uint64(0))
    before, after = np.r_[np.zeros(1, np.uint64), own[:-1]], np.r_[own[1:], np.zeros(1, np.uint64)]
    return np.maximum(mix(mix(before) + after), np.uint64(1))[:len(edges)]


def pack_edges(block: int, edges: np.ndarray, ways: np.ndarray, parts: int) -> pa.Table:
    """One row per part with a block's distinct edges, the way through each (0 if there
    are several) and whether it occurs more than once."""
    order = np.argsort(edges)
    edges, ways = edges[order], ways[order]
    first = np.flatnonzero(np.r_[True, edges[1:] != edges[:-1]][:len(edges)])
    if len(first):
        least, most = (pick.reduceat(ways, first) for pick in (np.minimum, np.maximum))
        ways = np.where(least == most, least, np.uint64(0))
    often = np.diff(np.r_[first, len(edges)]) > 1
    edges = edges[first]
    part = (edges % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    names, starts = np.unique(part[order], return_index=True)
    groups = np.split(order, starts[1:]) if len(names) else []
    return pa.table({"part": pa.array(names, pa.int64()), "block": pa.array([block] * len(names), pa.int64()),
                     **{name: pa.array([column[g].tobytes() for g in groups], pa.binary())
                        for name, column in (("edges", edges), ("ways", ways), ("often", often))}})


def meet(rows: pa.Table) -> pa.Table:
    """Tell each block which of its edges are repeated, and which of those are straight:
    passed in the same way by all texts."""
    own = [np.frombuffer(raw, np.uint64) for raw in rows["edges"].to_pylist()]
    edges = np.concatenate(own)
    ways, often = (np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in (("ways", np.uint64), ("often", bool)))
    order = np.argsort(edges)
    starts = np.flatnonzero(np.r_[True, edges[order][1:] != edges[order][:-1]])
    counts = np.diff(np.r_[starts, len(edges)])
    least, most = (pick.reduceat(ways[order], starts) for pick in (np.minimum, np.maximum))
    repeated, straight = np.empty(len(edges), bool), np.empty(len(edges), bool)
    repeated[order] = np.repeat((counts > 1) | np.logical_or.reduceat(often[order], starts), counts)
    straight[order] = np.repeat((least == most) & (least > 0), counts)
    cuts = np.cumsum([len(e) for e in own])[:-1]
    found = list(zip(own, np.split(repeated, cuts), np.split(straight, cuts)))
    return pa.table({"block": rows["block"], "edges": pa.array([e[r].tobytes() for e, r, _ in found], pa.binary()),
                     "straight": pa.array([s[r].tobytes() for _, r, s in found], pa.binary())})


def trace_paths(data: np.ndarray, words: Words, graph: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The repeated paths that the texts follow: first word, number of edges, digest of the words."""
    known, straight = (np.frombuffer(b"".join(graph[name].drop_null().to_pylist()), kind)
                       for name, kind in (("edges", np.uint64), ("straight", bool)))
    order = np.argsort(known)
    known, straight = known[order], straight[order]
    edges = window_hashes(words.hashes, PASSAGE_WORDS)
    at = np.flatnonzero(contains(known, edges) & _inside(words))
    if not len(at):
        return at, at, np.zeros(0, np.uint64)
    on = straight[np.searchsorted(known, edges[at])]
    first = np.flatnonzero(np.r_[True, ~((np.diff(at) == 1) & on[1:] & on[:-1])])
    starts, sizes = at[first], np.diff(np.r_[first, len(at)])
    joined, begins, ends = joined_words(data, words)
    raw = joined.tobytes()
    digests = b"".join(hashlib.blake2b(raw[a:b], digest_size=8).digest()
                       for a, b in zip(begins[starts].tolist(), ends[starts + sizes + PASSAGE_WORDS - 2].tolist()))
    return starts, sizes, np.frombuffer(digests, np.uint64)


def cut_paths(rows: pa.Table, replies: pa.Table) -> pa.Table:
    """Cut the confirmed paths out of a block's texts."""
    data, offsets = text_bytes(rows["text"].combine_chunks())
    words = find_words(data, offsets)
    starts, sizes, digests = trace_paths(data, words, replies)
    confirmed = contains(np.sort(np.frombuffer(b"".join(replies["keys"].drop_null().to_pylist()), np.uint64)), digests)
    gone = covered(starts[confirmed], sizes[confirmed] + PASSAGE_WORDS - 1, len(words.hashes))
    out = []
    for start, stop in zip(words.bounds, words.bounds[1:]):
        left = np.flatnonzero(~gone[start:stop]) + start
        kept = b" ".join([data[a:b].tobytes() for a, b in zip(words.starts[left].tolist(), words.ends[left].tolist())])
        edge = np.flatnonzero(np.diff(np.r_[0, gone[start:stop].astype(np.int8), 0]))
        out.append((stop - start, stop - start - len(left), hashlib.sha256(kept).hexdigest(),
                    [{"first": int(a), "words": int(b - a)} for a, b in zip(edge[::2], edge[1::2])]))
    spans = pa.list_(pa.struct([("first", pa.int64()), ("words", pa.int64())]))
    columns = [pa.array(list(c), kind) for c, kind in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), spans))]
    return pa.table([rows["doc_id"], *columns], ["doc_id", "n_words", "n_removed", "kept_sha256", "spans"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """What is left of each document without passages that occur elsewhere.

    Reads ``doc_id`` and ``text``.  A word is removed when it lies in a run of
    ``PASSAGE_WORDS`` words that also begins at another place, in the same
    document or any other; all copies go, the first one too.  ``spans`` are the
    removed stretches, ``kept_sha256`` the hash of the other words joined by
    spaces.  One row per input row; a repeated row repeats all its passages, and
    a null text has no words.
    """
    blocks, parts = into_blocks(documents)

    def send_runs(rows: pa.Table) -> pa.Table:
        words = find_words(*text_bytes(rows["text"].combine_chunks()))
        runs, least = _least_runs(words)
        places = anchors(runs, least, WIDTH)
        used = np.unique(least[_inside(words)])
        return pack_keys(rows["block"][0].as_py(), runs[places][contains(used, runs[places])], parts, "u4")

    def send_edges(rows: pa.Table, replies: pa.Table) -> pa.Table:
        words = find_words(*text_bytes(rows["text"].combine_chunks()))
        inside = _inside(words)
        near = inside & contains(gather(replies, "u4"), narrow(_least_runs(words)[1]))
        edges = window_hashes(words.hashes, PASSAGE_WORDS)
        return pack_edges(rows["block"][0].as_py(), edges[near], ways_through(edges, inside)[near], parts)

    def send_paths(rows: pa.Table, graph: pa.Table) -> pa.Table:
        data, offsets = text_bytes(rows["text"].combine_chunks())
        _, _, digests = trace_paths(data, find_words(data, offsets), graph)
        return pack_keys(rows["block"][0].as_py(), digests, parts)

    near = repeated_keys(blocks.groupBy("block").applyInArrow(send_runs, KEYS), "u4")
    graph = with_replies(blocks, near, send_edges, EDGES).groupBy("part").applyInArrow(meet, GRAPH)
    confirmed = repeated_keys(with_replies(blocks, graph, send_paths, KEYS), "u8")
    return with_replies(blocks, graph.unionByName(confirmed, allowMissingColumns=True), cut_paths, RESULT)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left when passages found elsewhere are cut out."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))
