"""Exact token counts under a byte-level BPE vocabulary.

Texts are cut before every space that opens a pre-token.  Chunks not seen
before are split into pre-tokens, which are merged together in flat arrays;
the counts of short chunks are remembered up to a fixed number of entries.
"""

from __future__ import annotations

import re

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlab.llm.pair_merges import PairMerges, vocabulary_path
from screenlab.llm.texts import map_slices
from screenlab.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
REMEMBERED = 400_000
LONGEST_REMEMBERED = 64

PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
LOOSE_SPACE = re.compile(r" (?!\S)")
OPENING_SPACE = re.compile(r" (?=\S)")


class TokenCounter:
    def __init__(self, description: str):
        self.merges = PairMerges(description)
        self.special = re.compile("|".join(map(re.escape, self.merges.specials)) or r"(?!)")
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special string counts as its one token."""
        rows, extra = [], []
        for text in texts:
            segments = self.special.split(text)
            extra.append(len(segments) - 1)
            rows.append([chunk for segment in segments for chunk in chunks(segment)])
        if len(self.known) > REMEMBERED:
            self.known.clear()
        unseen = set().union(*rows) - self.known.keys()
        self._learn(unseen)
        counts = [more + sum(map(self.known.__getitem__, row)) for more, row in zip(extra, rows)]
        for chunk in unseen:
            if len(chunk) > LONGEST_REMEMBERED:
                del self.known[chunk]
        return counts

    def _learn(self, unseen: set[str]) -> None:
        """Count unseen chunks; letters after one space are a single pre-token."""
        whole = [chunk for chunk in unseen if chunk[1:].isalpha() and chunk[0] == " "]
        split = {chunk: PRE_TOKEN.findall(chunk) for chunk in unseen.difference(whole)}
        parts = list({part for row in split.values() for part in row}.union(whole))
        counts = dict(zip(parts, self.merges.merge([part.encode() for part in parts])[1].tolist()))
        self.known.update((chunk, counts[chunk]) for chunk in whole)
        self.known.update((chunk, sum(map(counts.__getitem__, row))) for chunk, row in split.items())


def chunks(text: str) -> list[str]:
    """Cut a text before every space that opens a pre-token.  The space stays
    with its chunk, as a space at the front changes a word's tokens."""
    parts = OPENING_SPACE.split(text) if LOOSE_SPACE.search(text) else text.split(" ")
    rest = [" " + part for part in parts[1:]]
    return [parts[0], *rest] if parts[0] else rest


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Add up the tokens of every text.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``vocabulary`` is the path of a byte-level BPE description.  One row per
    input row, repeated rows included: ``doc_id, n_bytes, n_tokens``.  A null
    text counts as empty, with zero bytes and tokens.
    """
    with open(vocabulary, encoding="utf-8") as file:
        description = documents.sparkSession.sparkContext.broadcast(file.read())
    counters: list[TokenCounter] = []

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not counters:
            counters.append(TokenCounter(description.value))
        texts = [t or "" for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
             pa.array(counters[0].count(texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return map_slices(documents.select(F.col("doc_id").cast("long"), "text"), work,
                      "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, flagging those over the context limit."""
    counts = count_tokens(read_table(spark, folder, "documents"), vocabulary_path(VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
