"""Documents that contain passages of evaluation benchmarks.

Spaced seeds find passages in which words were replaced: a fixed mask looks at
some of the words in a short window and ignores the others, so a replaced word
only hides the seeds that look at it.  Where a document and a benchmark item
share a seed, their words are compared around it.

Benchmarks repeat themselves: many items open with the same instruction, or ask
about the same passage.  A short phrase of many items says nothing about a leak;
words that set an item apart must agree.  A long passage leads to all its items.

The benchmark is the small side.  It is sent to the tasks in blocks of bounded
size, and every document is held against every block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlab.llm.texts import Words, find_words, map_slices, mix, text_bytes, window_hashes
from screenlab.sources.tables import read_table

# Which words of a window each mask looks at.
MASKS = ((0, 1, 2, 4, 7, 8), (0, 2, 3, 6, 7, 10), (0, 1, 4, 5, 9, 11), (0, 1, 2, 3, 4, 5))
WINDOW_WORDS = 16
LEAST_SHARE = 0.7
LEAST_ITEM_WORDS = 8
# Words that this many items share are a stem, unless they make a passage of their own.
STEM_ITEMS = 10
PASSAGE_WORDS = 32
BLOCK_BYTES = 16_000_000
FILTER_BITS = 24
# Words of items that are compared with a text at a time.
WORDS_AT_ONCE = 2_000_000


def seeds(words: Words, mask: tuple[int, ...], salt: int) -> tuple[np.ndarray, np.ndarray]:
    """The mask's hash at every word where it fits into the text, and those words' places."""
    length = len(words.hashes) - mask[-1]
    if length <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(length, salt + 1, dtype=np.uint64)
    for offset in mask:
        total = total * np.uint64(0x9E3779B97F4A7C15) + words.hashes[offset:offset + length]
    owner = words.text_of()
    at = np.flatnonzero(owner[:length] == owner[mask[-1]:])
    return mix(total[at]), at


def all_seeds(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seed, place and mask of every seed."""
    found = [seeds(words, mask, i) for i, mask in enumerate(MASKS)]
    return (np.concatenate([keys for keys, _ in found]), np.concatenate([places for _, places in found]),
            np.repeat(np.arange(len(MASKS)), [len(places) for _, places in found]))


def _distinct(text: np.ndarray, item: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each combination once."""
    order = np.lexsort((diagonal, item, text))
    text, item, diagonal = text[order], item[order], diagonal[order]
    new = np.r_[True, (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(diagonal) != 0)][:len(text)]
    return text[new], item[new], diagonal[new]


class Benchmark:
    """One block of items, with an index from seed to every place that has it.
    ``common`` are the seeds that many items share."""

    def __init__(self, ids: list[int], texts: list[str], common: np.ndarray):
        self.ids = ids
        self.words = find_words(*text_bytes(pa.array(texts, pa.string())), lower=True)
        self.owner = self.words.text_of()
        keys, places, masks = all_seeds(self.words)
        shared = np.isin(keys, common)
        self.own = self._outside_stems(places[shared], masks[shared])
        order = np.lexsort((places, keys))
        self.keys, self.places = keys[order], places[order]
        self.own_places = np.flatnonzero(self.own)
        self.own_bounds = np.searchsorted(self.own_places, self.words.bounds)
        # How many of an item's own words must agree within one window.
        sizes, self.own_words = np.diff(self.words.bounds), np.diff(self.own_bounds)
        self.own_needed = LEAST_SHARE * np.minimum(np.minimum(WINDOW_WORDS, sizes) // 2, self.own_words)
        self.effort = np.r_[0, np.cumsum(1 + self.own_words[self.owner[self.places]])]
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[self.keys >> np.uint64(64 - FILTER_BITS)] = True
        self.short = self._short_items()

    def _outside_stems(self, places: np.ndarray, masks: np.ndarray) -> np.ndarray:
        """Which words are an item's own: those outside short phrases that many items share."""
        stem = np.zeros(len(self.owner) + 1, dtype=bool)
        for i, mask in enumerate(MASKS):
            for offset in mask:
                stem[places[masks == i] + offset] = True
        edge = np.flatnonzero(np.diff(np.r_[False, stem].astype(np.int8)))
        for start, stop in zip(edge[::2], edge[1::2]):
            if stop - start >= PASSAGE_WORDS:
                stem[start:stop] = False
        return ~stem[:-1]

    def _short_items(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Hashes of whole items too short for a window, by length, with the items."""
        sizes = np.diff(self.words.bounds)
        out = {}
        for size in range(1, LEAST_ITEM_WORDS):
            items = np.flatnonzero(sizes == size)
            if len(items):
                hashes, first = np.unique(window_hashes(self.words.hashes, size)[self.words.bounds[items]], return_index=True)
                out[size] = hashes, items[first]
        return out

    def whole_items(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, first word and length wherever a short item stands word by word."""
        owner = words.text_of()
        for size, (hashes, items) in self.short.items():
            runs = window_hashes(words.hashes, size)
            slot = np.searchsorted(hashes, runs).clip(max=len(hashes) - 1)
            for at in np.flatnonzero((hashes[slot] == runs) & (owner[:len(runs)] == owner[len(owner) - len(runs):])).tolist():
                yield int(owner[at]), int(items[slot[at]]), at - int(words.bounds[owner[at]]), size

    def hits(self, words: Words) -> np.ndarray:
        """Distinct (text, item, diagonal) with a common seed and enough of the item's own
        words; the diagonal is the distance between the word's place in the texts and in
        the benchmark."""
        found = [np.zeros((0, 3), dtype=np.int64)]
        owner = words.text_of()
        for i, mask in enumerate(MASKS):
            keys, at = seeds(words, mask, i)
            likely = self.filter[keys >> np.uint64(64 - FILTER_BITS)]
            keys, at = keys[likely], at[likely]
            low, high = (np.searchsorted(self.keys, keys, side=side) for side in ("left", "right"))
            at, low, high = at[high > low], low[high > low], high[high > low]
            # A phrase of many items leads to all of them, so the places are looked at in portions.
            portion = np.cumsum(self.effort[high] - self.effort[low]) // WORDS_AT_ONCE
            for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(portion)) + 1):
                counts = high[part] - low[part]
                word = np.repeat(at[part], counts)
                place = self.places[np.repeat(low[part] - np.cumsum(counts) + counts, counts) + np.arange(len(word))]
                found.append(self._telling(words, *_distinct(owner[word], self.owner[place], word - place)))
        return np.unique(np.concatenate(found), axis=0)

    def _telling(self, words: Words, text: np.ndarray, item: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
        """Those hits on whose diagonal as many of the item's own words agree as a window needs."""
        counts = self.own_words[item]
        hit = np.repeat(np.arange(len(item)), counts)
        place = self.own_places[np.repeat(self.own_bounds[item] - np.cumsum(counts) + counts, counts) + np.arange(len(hit))]
        at = place + diagonal[hit]
        inside = (at >= words.bounds[text][hit]) & (at < words.bounds[text + 1][hit])
        hit, place, at = hit[inside], place[inside], at[inside]
        agree = np.bincount(hit[words.hashes[at] == self.words.hashes[place]], minlength=len(item))
        return np.column_stack([text, item, diagonal])[agree >= self.own_needed[item]]

    def overlap(self, words: Words, text: int, item: int, diagonal: int) -> tuple[int, int, int] | None:
        """The best window on a diagonal, as (first word in the text, words, equal words)."""
        start, stop = self.words.bounds[item:item + 2]
        need = min(WINDOW_WORDS, stop - start)
        start = max(start, words.bounds[text] - diagonal)
        stop = min(stop, words.bounds[text + 1] - diagonal)
        if need < LEAST_ITEM_WORDS or stop - start < need:
            return None
        same = self.words.hashes[start:stop] == words.hashes[start + diagonal:stop + diagonal]
        inside, own_inside = (total[need:] - total[:-need] for total in (
            np.r_[0, np.cumsum(same)], np.r_[0, np.cumsum(same & self.own[start:stop])]))
        inside = np.where(own_inside >= self.own_needed[item], inside, 0)
        best = int(np.argmax(inside))
        if inside[best] < LEAST_SHARE * need:
            return None
        return int(start + diagonal + best - words.bounds[text]), int(need), int(inside[best])


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains a passage of.

    Reads ``doc_id, text`` and ``item_id, text``; other columns are ignored.
    ``first_word`` and ``n_words`` locate the window that agrees best, and
    ``n_equal`` of its words are the item's.  Upper and lower case are alike.
    An item shorter than the window must be found whole, up to the same share of
    replaced words, and one under ``LEAST_ITEM_WORDS`` words word by word; null texts
    match nothing.  Of items with equal texts the smallest id is named; a passage that
    several items share is reported for each of them.  Repeated documents give
    repeated rows.
    """
    text = F.translate("text", ascii_uppercase, ascii_lowercase).alias("text")
    items = benchmark.where("text is not null").groupBy(text).agg(F.min("item_id").cast("long").alias("item_id"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    items = items.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(blocks)))
    common = map_slices(items.select("block", "text"), _seeds_of_items, "block long, seed long").groupBy("seed").agg(
        F.count("*").alias("items"), F.collect_set("block").alias("blocks")).where(F.col("items") >= STEM_ITEMS)
    return reduce(DataFrame.unionByName, (
        _find_in_block(documents, items.where(F.col("block") == block), common.where(F.array_contains("blocks", F.lit(block))))
        for block in range(blocks)))


def _seeds_of_items(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Every seed of each item once."""
    words = find_words(*text_bytes(batch.column("text")), lower=True)
    keys, places, _ = all_seeds(words)
    pairs = np.unique(np.column_stack([words.text_of()[places], keys.view(np.int64)]), axis=0)
    return pa.RecordBatch.from_arrays([batch.column("block").take(pa.array(pairs[:, 0])), pa.array(pairs[:, 1])], ["block", "seed"])


def _find_in_block(documents: DataFrame, items: DataFrame, common: DataFrame) -> DataFrame:
    rows = items.collect()
    stems = common.select("seed").toPandas()["seed"].to_numpy(dtype=np.int64).view(np.uint64)
    content = documents.sparkSession.sparkContext.broadcast(([r.item_id for r in rows], [r.text for r in rows], stems))
    ready: list[Benchmark] = []

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not ready:
            ready.append(Benchmark(*content.value))
        words = find_words(*text_bytes(batch.column("text")), lower=True)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, diagonal in ready[0].hits(words).tolist():
            found = ready[0].overlap(words, text, item, diagonal)
            if found and found[2] > best.get((text, item), (0, 0, 0))[2]:
                best[text, item] = found
        for text, item, first, size in ready[0].whole_items(words):
            best.setdefault((text, item), (first, size, size))
        docs = batch.column("doc_id").to_pylist()
        rows = [(docs[text], ready[0].ids[item], *found) for (text, item), found in best.items()]
        columns = zip(*rows) if rows else [[]] * 5
        return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns],
                                          ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

    return map_slices(documents.select(F.col("doc_id").cast("long"), "text"), work,
                      "doc_id long, item_id long, first_word long, n_words long, n_equal long")


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain benchmark passages, with the passages' places."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
