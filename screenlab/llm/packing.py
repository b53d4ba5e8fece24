"""Packing of documents into training sequences of a fixed length.

Each source is a queue of documents.  For every sequence each source earns its
share of the tokens; the source that is owed most is served next, and what it
is owed or has overdrawn carries over to the next sequence (deficit round
robin).  Documents are dealt to shards that are packed independently: what the
sources are owed at a shard's start follows from the token counts of the shards
before it, so deficits carry across shards without packing them in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlab.llm.pair_merges import vocabulary_path
from screenlab.llm.texts import map_slices, stored
from screenlab.llm.word_tokens import WordTokens
from screenlab.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 2
SHARD_TOKENS = 500_000
LEAST_TURN = 256

PIECES = ("doc_id long, source string, start long, length long, doc_tokens long, "
          "sequence_id long, offset long, ids binary")


def tokenize(documents: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """``doc_id, source, tokens`` (32-bit little-endian ids in ``ids``), each text
    followed by ``end_id``; a null text is empty."""
    with open(vocabulary, encoding="utf-8") as file:
        description = documents.sparkSession.sparkContext.broadcast(file.read())
    encoders: list[WordTokens] = []

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not encoders:
            encoders.append(WordTokens(description.value))
        width = encoders[0].dtype.itemsize
        end = end_id.to_bytes(width, "little")
        ids = [row + end for row in encoders[0].encode([t or "" for t in batch.column("text").to_pylist()])]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("source"), pa.array([len(row) // width for row in ids], pa.int64()),
             pa.array([width] * len(ids), pa.int32()), pa.array(ids, pa.binary())],
            ["doc_id", "source", "tokens", "width", "ids"])

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source"), F.lit("")).alias("source"), "text")
    return map_slices(rows, work, "doc_id long, source string, tokens long, width int, ids binary")


def pack(documents: DataFrame, vocabulary: str, mixture: dict[str, float] | None = None,
         sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Pack every token of every document into exactly one sequence.

    ``documents`` needs ``doc_id, source, text``; other columns are ignored.  A
    null source is a source of its own, a null text only has its end id, and
    repeated rows are packed as often as they occur.  ``mixture`` gives the
    sources' target weights (a source it does not name has none and fills what
    the others leave); by default the targets are the sources' own shares, so
    that all queues run dry together.

    Returns one row per piece: which tokens of which document lie where in
    which sequence, with their ids as 32-bit little-endian integers.  A shard's
    last tokens form sequences whose lengths are powers of two, so no sequence
    needs padding.  An empty table gives no rows.
    """
    tokens = stored(tokenize(documents, vocabulary, end_id), "tokens")
    total = tokens.agg(F.sum("tokens")).first()[0] or 0
    shards = max(1, total // shard_tokens)
    tokens = tokens.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)))
    return (tokens.groupBy("shard").cogroup(_credits(tokens, total, mixture).groupBy("to_shard"))
            .applyInPandas(lambda docs, credits: pack_shard(docs, credits, sequence_tokens), PIECES))


def _credits(tokens: DataFrame, total: int, mixture: dict[str, float] | None) -> DataFrame:
    """Per shard and source: its target share, and the tokens owed to it so far."""
    counts = tokens.groupBy("shard", "source").agg(F.sum("tokens").alias("n"))
    shards = counts.groupBy("shard").agg(F.sum("n").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("passed"))
    if mixture is None:
        share = F.sum("n").over(Window.partitionBy("source")) / F.lit(float(max(total, 1)))
    else:
        weight = sum(mixture.values())
        share = F.coalesce(F.create_map(*[F.lit(x) for name, w in mixture.items() for x in (name, w / weight)])[
            F.col("source")], F.lit(0.0))
    own = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (counts.withColumn("share", share).withColumn("served", F.coalesce(F.sum("n").over(own), F.lit(0)))
            .join(shards, "shard")
            .select(F.col("shard").alias("to_shard"), F.col("source").alias("name"), F.col("share").alias("share"),
                    (F.col("share") * F.col("passed") - F.col("served")).alias("owed")))


def pack_shard(docs: pd.DataFrame, credits: pd.DataFrame, sequence_tokens: int) -> pd.DataFrame:
    docs = docs.sort_values("doc_id", kind="stable").reset_index(drop=True)
    credits = credits.sort_values("name").reset_index(drop=True)
    queue_of = docs["source"].map({name: i for i, name in enumerate(credits["name"])}).to_numpy()
    lengths = docs["tokens"].to_numpy()
    queues = [np.flatnonzero(queue_of == i).tolist() for i in range(len(credits))]
    pieces = pd.DataFrame(
        deal(queues, lengths.tolist(), credits["share"].to_numpy(), credits["owed"].to_numpy().copy(), sequence_tokens),
        columns=["row", "start", "length", "sequence_id", "offset"], dtype="int64")
    ids = [np.frombuffer(raw, dtype=f"<u{width}").astype("<u4").tobytes() for raw, width in zip(docs["ids"], docs["width"])]
    out = docs.loc[pieces["row"], ["doc_id", "source", "tokens"]].reset_index(drop=True)
    out = out.rename(columns={"tokens": "doc_tokens"}).join(pieces)
    out["sequence_id"] += int(docs["shard"].iloc[0]) << 32
    out["ids"] = [ids[r][4 * s:4 * (s + n)] for r, s, n in zip(pieces["row"], pieces["start"], pieces["length"])]
    return out[["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]]


def deal(queues: list[list[int]], lengths: list[int], share: np.ndarray, owed: np.ndarray,
         sequence_tokens: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Serve the queues by deficit round robin; yields (document, start, length, sequence, offset)."""
    turn = [0] * len(queues)
    start = [0] * len(lengths)
    left, sequence = sum(lengths), 0
    owed[[not queue for queue in queues]] = -np.inf
    while left:
        room = size = min(sequence_tokens, 1 << (left.bit_length() - 1))
        owed += size * share
        while room:
            source = int(np.argmax(owed))
            doc = queues[source][turn[source]]
            take = min(room, lengths[doc] - start[doc], max(LEAST_TURN, int(min(owed[source], size)) + 1))
            yield doc, start[doc], take, sequence, size - room
            start[doc] += take
            room -= take
            owed[source] -= take
            if start[doc] == lengths[doc]:
                turn[source] += 1
                if turn[source] == len(queues[source]):
                    owed[source] = -np.inf
        left -= size
        sequence += 1


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack(read_table(spark, folder, "documents"), vocabulary_path(VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "source")
