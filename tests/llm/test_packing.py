"""Packing must place every token exactly once, gapless, in the target mixture."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from screenlab.llm.packing import VOCABULARY, deal, pack
from screenlab.llm.pair_merges import vocabulary_path
from screenlab.llm.word_tokens import WordTokens

# Made-up texts with odd spacing, scripts, contractions and special strings.
TEXTS = [None, "", " \n ", "It's  THE end.", "Élan ÇA été É İstanbul ΣΑΣ", "12,000 $$ a<|endoftext|>b", "你好 世界 😀",
         "tab\tnbsp em\x1cx", "word " * 3000]


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return vocabulary_path(VOCABULARY)


def library_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    library = Tokenizer.from_file(path)
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_ids_equal_the_library(path, spark, sf_small):
    with open(path, encoding="utf-8") as file:
        encoder = WordTokens(file.read())
    texts = TEXTS[1:] + [r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    got = [np.frombuffer(row, dtype=encoder.dtype).tolist() for row in encoder.encode(texts)]
    assert got == library_ids(path, texts)


def check_pieces(pieces: pd.DataFrame, want: dict[int, list[int]], longest: int) -> None:
    for doc_id, rows in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(rows["ids"]), dtype="<u4").tolist()
        assert ids == want.pop(doc_id) and set(rows["doc_tokens"]) == {len(ids)}
        assert (rows["start"] == rows["length"].cumsum() - rows["length"]).all()
    assert not want
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        total = int(rows["length"].sum())
        assert (rows["offset"] == rows["length"].cumsum() - rows["length"]).all()
        assert total == longest or total < longest and total & (total - 1) == 0


@pytest.mark.parametrize("shard_tokens", [1500, 10**9])
def test_every_token_lies_in_one_sequence(path, spark, shard_tokens):
    rows = [(i, t, [None, "a", "b"][i % 3], 1) for i, t in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, tokens int")
    pieces = pack(frame, path, sequence_tokens=512, shard_tokens=shard_tokens).toPandas()
    check_pieces(pieces, {i: [*ids, 2] for i, ids in enumerate(library_ids(path, TEXTS))}, 512)


def test_empty_table_has_no_pieces(path, spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string, source string"), path).count() == 0


def test_sequences_keep_to_the_mixture():
    lengths = [700] * 300
    queues = [list(range(200)), list(range(200, 280)), list(range(280, 300))]
    share = np.array([200, 80, 20]) / 300
    pieces = pd.DataFrame(deal(queues, lengths, share, np.zeros(3), 4096), columns=["doc", "start", "n", "seq", "at"])
    pieces["source"] = np.searchsorted([200, 280], pieces["doc"], side="right")
    counts = pieces.pivot_table(index="seq", columns="source", values="n", aggfunc="sum", fill_value=0).to_numpy()
    full = counts[counts.sum(axis=1) == 4096]
    drift = np.abs(np.cumsum(full, axis=0) - np.cumsum(np.full(full.shape, 4096), axis=0) * share)
    assert drift.max() <= 2 * 256 + 1
