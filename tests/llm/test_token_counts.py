"""Token counts must equal those of the tokenizer library itself."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from screenlab.llm.pair_merges import vocabulary_path
from screenlab.llm.token_counts import count_tokens

VOCABULARY = "byte_bpe_50k.json"

# Made-up texts with odd spacing, scripts, contractions and special strings.
TEXTS = [
    None, "", " ", "   ", "a  b", "a   b ", "\n \n", "foo\n ", "foo \nbar", "it's we'll  THEY'RE",
    "aaaaaaaaaaaaaaaaaaaaaaaaa", "héllo wörld çа ва 你好 世界", "x<|endoftext|> y<|endoftext|>", "<|endoftext|>",
    "1234567 89,000.5 %%% $$$", "tab\tand nbsp  em", "é combining", "😀😀 emoji🙂", "the " * 500,
    "thountsh" * 300, "\x00\x1f control",
]


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return vocabulary_path(VOCABULARY)


def test_counts_equal_the_library(spark, path):
    frame = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(frame, path).collect()}
    library = Tokenizer.from_file(path)
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
            for i, t in enumerate(TEXTS)}
    assert got == want


def test_documents_equal_the_library(spark, path, sf_small):
    frame = spark.read.parquet(f"{sf_small}/documents.parquet")
    library = Tokenizer.from_file(path)
    want = {r.doc_id: len(library.encode(r.text or "", add_special_tokens=False).ids) for r in frame.collect()}
    assert {r.doc_id: r.n_tokens for r in count_tokens(frame, path).collect()} == want


def test_empty_table_and_clashing_columns(spark, path):
    frame = spark.createDataFrame([(1, "a b", 7)], "doc_id long, text string, n_tokens long")
    assert count_tokens(frame, path).collect()[0].n_tokens == 2
    assert count_tokens(frame.limit(0), path).count() == 0
