"""Near words, forms and roots must equal those found by comparing all words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from screenlab.llm.spelling_variants import group_spellings


def edits(word: str, letters: str) -> set[str]:
    out = {word[:i] + word[i + 1:] for i in range(len(word))}
    for letter in letters:
        out |= {word[:i] + letter + word[i:] for i in range(len(word) + 1)}
        out |= {word[:i] + letter + word[i + 1:] for i in range(len(word))}
    return out - {word}


def brute_force(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in found.items() if len(w) >= 6 and c >= 5}
    letters = "".join(sorted(set("".join(n))))
    near = {w: [v for v in edits(w, letters) if v in n] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def result(spark, texts: list[str | None]) -> set[tuple]:
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    rows = [tuple(r) for r in group_spellings(frame).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("alphabet", ["ab", "aeiounst", "abcdefghijklmnopqrstuvwxyzàéÿÀß"])
def test_random_words(spark, alphabet):
    draw = random.Random(len(alphabet))
    stems = ["".join(draw.choices(alphabet, k=draw.randint(5, 12))) for _ in range(40)]
    texts: list[str | None] = [None, "", "  1234 ", "short words only"]
    for _ in range(600):
        word = draw.choice(stems)
        for _ in range(draw.choice([0, 0, 1, 1, 2])):
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice([draw.choice(alphabet), ""]) + word[at + draw.choice([0, 1]):] or "a"
        texts.append(" ".join([word.capitalize()] * draw.choice([1, 5, 30, 200])))
    assert result(spark, texts) == brute_force(texts)


def test_chain_of_forms_and_ties(spark):
    counts = {"letter": 5, "letters": 25, "betters": 125, "bettersx": 625, "bettersxy": 3125, "cetter": 25,
              "a" * 3000: 5, "a" * 3001: 25}
    texts = [f"{word}! " * n for word, n in counts.items()]
    got = result(spark, texts)
    assert got == brute_force(texts)
    assert ("letter", "cetter", "cetter", 5, 2, 25) in got
    assert ("letters", "betters", "bettersxy", 25, 2, 125) in got


def test_documents_and_empty_table(spark, sf_small):
    frame = spark.read.parquet(f"{sf_small}/documents.parquet")
    assert {tuple(r) for r in group_spellings(frame).collect()} == brute_force([r.text for r in frame.collect()])
    assert group_spellings(frame.limit(0)).count() == 0
