"""Finding and collapsing passages that repeat themselves at once.

In a periodic run the words equal those ``period`` words before.  Lined up
against itself, a text therefore has a diagonal of matches at that lag.  One pass
over the words keeps the match length of every active lag: the earlier places
where the same few words stand make their lags grow by one, and a lag that does
not grow has ended and is given out at once.

Only lags that can still matter are kept.  A run is at least twice as long as its
period, so its matches go on for at least one period, and for six words at least.
The lags are handled by doubling ranges: for lags from 2t words on, it is enough to
look at every t-th word and at t words from there.  A range then has at most twice
as many matches as the text has words, whatever the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenlab.llm.texts import find_words, map_slices, mix, range_hashes, text_bytes, window_hashes

LEAST_WORDS = 12
LEAST_MATCHES = LEAST_WORDS // 2
RESULT = ("doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
RUN = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
KIND = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])

Diagonal = tuple[int, int, int]


def diagonals(windows: np.ndarray, stride: int, lags: range) -> Iterator[Diagonal]:
    """Stretches of matches as (lag, first place, number of matching places), looking
    at every ``stride``-th place."""
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    group = np.empty(len(windows), dtype=np.int64)
    group[order] = np.cumsum(np.r_[False, ranked[1:] != ranked[:-1]])
    # Sorted by window, then place: the earlier places of a window within some lags lie side by side.
    span = len(windows) + lags.stop
    keys = group[order] * span + order
    places = np.arange(0, len(windows), stride)
    own = group[places] * span + places
    begin = np.searchsorted(keys, own - lags.stop + 1)
    end = np.searchsorted(keys, own - lags.start + 1)
    active: dict[int, int] = {}
    expected = 0
    for i in np.flatnonzero(end > begin).tolist():
        place = i * stride
        if place != expected:
            yield from ((lag, expected - count * stride, count) for lag, count in active.items())
            active = {}
        grown = {lag: active.pop(lag, 0) + 1 for lag in (place - order[begin[i]:end[i]]).tolist()}
        yield from ((lag, place - count * stride, count) for lag, count in active.items())
        active, expected = grown, place + stride
    yield from ((lag, expected - count * stride, count) for lag, count in active.items())


def agreement(units: np.ndarray, left: np.ndarray, right: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many units agree from two places on, forwards or (``step`` -1) backwards, up to ``most``."""
    known, open_end = np.zeros_like(most), most + 1
    while (active := known + 1 < open_end).any():
        middle = (known + open_end) // 2
        ends = [np.sort([at, at + step * middle], axis=0) for at in (left, right)]
        same = range_hashes(units, *ends[0]) == range_hashes(units, *ends[1])
        known, open_end = np.where(active & same, middle, known), np.where(active & ~same, middle, open_end)
    return known


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs of a text as rows of start, length and period, sorted.  ``words``
    holds one number per word, the same for equal words."""
    count, units = len(words), words.astype(np.uint64) + np.uint64(1)
    stretches = []
    low, high, stride, width = 1, LEAST_WORDS, 1, LEAST_MATCHES
    while 2 * low <= count and width <= count:
        found = np.array(list(diagonals(window_hashes(units, width), stride, range(low, high))), dtype=np.int64).reshape(-1, 3)
        if len(found):
            lag, first, places = found.T
            stop = first + (places - 1) * stride + width
            before = agreement(units, first, first - lag, np.minimum(stride, first - lag), -1)
            after = agreement(units, stop, stop - lag, np.minimum(stride, count - stop), 1)
            start, stop = first - before - lag, stop + after
            stretches.append(np.stack([start, stop - start, lag], axis=1)[stop - start >= np.maximum(LEAST_WORDS, 2 * lag)])
        stride = width = high // 2
        low, high = high, 2 * high
    if not stretches:
        return np.zeros((0, 3), dtype=np.int64)
    runs = np.unique(np.concatenate(stretches), axis=0)
    # Multiples of a period have the same stretch; the first row of each has the period itself.
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][:len(runs)]]
    real = [np.array_equal(words[s + p:s + n], words[s:s + n - p]) for s, n, p in runs.tolist()]
    return runs[np.array(real, dtype=bool)]


def may_repeat(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts have the same few words in a row at two places."""
    words = find_words(data, offsets)
    windows = window_hashes(words.hashes, LEAST_MATCHES)
    owner = words.text_of()
    inside = owner[:len(windows)] == owner[len(owner) - len(windows):]
    owner = owner[:len(windows)][inside]
    keys = windows[inside] ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    twice = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(offsets) - 1, dtype=bool)
    found[owner[order[1:][twice]]] = True
    return found


def collapse(words: list[bytes]) -> tuple[list[dict], list[bytes]]:
    """A text's runs, and its words without what follows the first period of each run."""
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64))
    steps = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()
    return [dict(zip(("start", "length", "period"), run)) for run in runs.tolist()], [words[i] for i in kept]


def collapse_periodic_runs(documents: DataFrame) -> DataFrame:
    """Each document's periodic runs and its text with every run cut to one period.

    Reads ``doc_id`` and ``text``; words are separated by ASCII white space.  A run is
    a stretch of words of at least ``LEAST_WORDS`` and two periods that cannot be
    extended; its period is the smallest one.  ``collapsed`` has the words left, with
    one space between them.  One row per input row, also for repeated rows and rows
    without an id; a null or empty text has no words and no runs.
    """
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text")
        out = []
        for text, repeats in zip(texts, may_repeat(*text_bytes(texts))):
            words = (text.as_py() or "").encode().split()
            runs, kept = collapse(words) if repeats else ([], words)
            out.append({"n_words": len(words), "runs": runs, "collapsed": b" ".join(kept).decode()})
        columns = pa.array(out, KIND)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns.flatten()], ["doc_id", *(f.name for f in KIND)])

    return map_slices(documents.select(F.col("doc_id").cast("long"), "text"), work, RESULT)



def summarise_runs(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (of equal ones the first, then
    the one with the smallest period) and digests of all runs and of the collapsed text.
    ``exponent_milli`` is how often the longest run repeats its period, in thousandths."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    found = collapse_periodic_runs(documents).withColumn("longest", longest)
    start, length, period = -F.col("longest.col2"), F.col("longest.length"), -F.col("longest.col3")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
