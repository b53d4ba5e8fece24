"""Language identification for texts that may mix languages.

The corpus's own labelled texts give each language a distribution over letter
trigrams.  A text is read as a mixture of those: expectation-maximisation
estimates its proportions, and languages join the text's set, largest share
first, as long as the likelihood rises by more than a penalty per language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlab.llm.texts import map_slices, mix, slices, text_bytes
from screenlab.session import ship_package
from screenlab.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 1 << 15
# Each byte lies in three trigrams, so their likelihoods count a third each.
OVERLAP = 3
LETTER = regex.compile(r"\p{L}")

# Letters A-Z in lower case; other ASCII characters only separate words.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)],
                 dtype=np.uint64)


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A bucket for every letter with its two neighbours, and each text's range among them."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, dtype=np.int64), offsets
    middle = _FOLD[data]
    left, right = np.r_[middle[:1], middle[:-1]], np.r_[middle[1:], middle[:1]]
    filled = np.diff(offsets) > 0
    left[offsets[:-1][filled]] = 32
    right[offsets[1:][filled] - 1] = 32
    letters = np.flatnonzero(middle != 32)
    codes = mix((left << np.uint64(16) | middle << np.uint64(8) | right)[letters]) % np.uint64(BUCKETS)
    return codes.astype(np.int64), np.searchsorted(letters, offsets)


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The language names in ``lang`` and their trigram probabilities, one column each.

    Every labelled text counts.  Tasks add up their own counts before the
    shuffle, and the driver receives one number per language and bucket.
    """
    ship_package(labelled.sparkSession)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                codes, bounds = trigrams(part.column("text"))
                names = np.array(part.column("lang").to_pylist(), dtype=object)
                owner = np.repeat(np.arange(len(names)), np.diff(bounds))
                for name in set(names):
                    totals.setdefault(name, np.zeros(BUCKETS, dtype=np.int64))
                    totals[name] += np.bincount(codes[(names == name)[owner]], minlength=BUCKETS)
        for name, row in totals.items():
            seen = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(row[seen], pa.int64())],
                ["lang", "bucket", "n"])

    counts = (labelled.where("lang is not null and text is not null").select("lang", "text")
              .mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))).toPandas()
    names = sorted(set(counts["lang"]))
    table = np.ones((BUCKETS, len(names)))
    table[counts["bucket"], np.searchsorted(names, counts["lang"])] += counts["n"]
    return names, table / table.sum(axis=0)


def fit_mixture(likelihood: np.ndarray, weights: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Proportions of the languages (columns) in a text, and the log-likelihood."""
    share = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    if len(share) > 1:
        for _ in range(rounds):
            before = share
            share = share * ((weights / (likelihood @ share)) @ likelihood) / weights.sum()
            if np.abs(share - before).max() < 1e-3:
                break
    return share, float(weights @ np.log(likelihood @ share))


def choose_languages(likelihood: np.ndarray, weights: np.ndarray) -> tuple[list[int], np.ndarray, float]:
    """The language set of a text by penalised likelihood, its proportions, and
    the first one's share when every language is allowed."""
    overall, _ = fit_mixture(likelihood, weights)
    order = np.argsort(-overall, kind="stable")
    penalty = np.log(weights.sum() + 1)
    chosen, best = None, -np.inf
    for size in range(1, len(order) + 1):
        share, fit = fit_mixture(likelihood[:, order[:size]], weights)
        value = fit / OVERLAP - penalty * size
        if value <= best:
            break
        chosen, best = share, value
    ranked = np.argsort(-chosen, kind="stable")
    return order[ranked].tolist(), chosen[ranked], float(overall[order[ranked[0]]])


def identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, the main language ``lang_pred``, its share ``score`` and the
    ``languages`` found with their proportions.

    Only ``doc_id`` and ``text`` of ``documents`` are read, and ``lang`` and
    ``text`` of ``labelled``.  One row per input row, repeated rows included.
    A text that is null or has no letter is ``und`` with score 0, and so is
    every text when there is nothing to learn from.
    """
    names, table = learn_languages(labelled)
    model = documents.sparkSession.sparkContext.broadcast(table)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes, bounds = trigrams(batch.column("text"))
        found = []
        for text, start, stop in zip(batch.column("text").to_pylist(), bounds, bounds[1:]):
            if not names or start == stop or not LETTER.search(text):
                found.append((UNKNOWN, 0.0, []))
                continue
            seen, weights = np.unique(codes[start:stop], return_counts=True)
            chosen, share, score = choose_languages(model.value[seen], weights.astype(float))
            found.append((names[chosen[0]], min(score, 1.0), [(names[c], float(s)) for c, s in zip(chosen, share)]))
        pair = pa.map_(pa.string(), pa.float64())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(column, kind) for column, kind in
                                       zip(zip(*found), (pa.string(), pa.float64(), pair)))],
            ["doc_id", "lang_pred", "score", "languages"])

    return map_slices(documents.select(F.col("doc_id").cast("long"), "text"), work,
                      "doc_id long, lang_pred string, score double, languages map<string, double>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them, by a hash of the id, is never learned from."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
