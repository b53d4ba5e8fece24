"""Grouping words with their spelling variants.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Such an edit changes how often letters occur by one surplus and one deficit at
most.  Words are therefore arranged in a trie by their counts of successive letter
groups; a search walks down it depth first with a budget of one surplus and one
deficit, and compares letters only in small leaves.

The top levels of the trie (word length and the counts of the first letter groups)
divide it into branches that Spark deals out.  A word is sent to its own branch and to
those above it in order that one edit can reach, so every pair meets in one branch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlab.llm.texts import stored
from screenlab.session import ship_package

LEAST_LETTERS = 6
LEAST_TIMES = 5
# A variant's form is at least this many times as frequent.
FORM_FACTOR = 5

NO_WORD = "[^A-Za-z\\u00C0-\\u00FF]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letter groups, from top to bottom of the trie; all other letters are the last group.
GROUPS = "eaionrtslucdmpghbyfvkw"
BRANCH_GROUPS = 3
LEAF_WORDS = 40
PAIR_BYTES = 8_000_000

NEAR = "word string, n_near long, best struct<less: long, word: string>"


def words_of(text: str | Column) -> Column:
    """The words of a text, with A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), NO_WORD), "")


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` for words that are long and frequent enough to be compared."""
    # A plain explode would have Spark split every text once more, to skip those without words.
    words = texts.select(F.explode_outer(words_of("text")).alias("word")).where(F.length("word") >= LEAST_LETTERS)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_TIMES)


def branches(length: Column, counts: list[Column]) -> Column:
    """The word's own branch, then those after it that one edit can reach."""
    def moved(up: int | None = None, down: int | None = None, longer: int = 0) -> Column:
        return F.array(length + longer, *(c + int(i == up) - int(i == down) for i, c in enumerate(counts)))

    groups = range(len(counts))
    inserted = [moved(up, longer=1) for up in (None, *groups)]
    replaced = [moved(up, down) for up in groups for down in (None, *groups[up + 1:])]
    return F.array(moved(), *inserted, *replaced)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """Per word (a row of letters) how many letters of each group it has."""
    group = np.full(256, len(GROUPS), dtype=np.uint8)
    group[list(GROUPS.encode())] = np.arange(len(GROUPS))
    rows = np.arange(len(letters))[:, None] * (len(GROUPS) + 1)
    flat = np.bincount((group[letters] + rows).ravel(), minlength=len(letters) * (len(GROUPS) + 1))
    return flat.reshape(len(letters), -1)


def leaves(members: np.ndarray, guests: np.ndarray, surplus: int, deficit: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Leaves of the trie as ranges of ``members``, with the guests that reach them.

    Both are letter counts; members are sorted by them.  A guest may have ``surplus``
    letters more and ``deficit`` letters fewer than a member.
    """
    waiting = [(0, len(members), 0, np.arange(len(guests)), np.full(len(guests), surplus), np.full(len(guests), deficit))]
    while waiting:
        low, high, level, who, more, fewer = waiting.pop()
        if high - low <= LEAF_WORDS or level == members.shape[1]:
            yield low, high, who
            continue
        column = members[low:high, level]
        cuts = np.r_[low, low + 1 + np.flatnonzero(np.diff(column)), high]
        own = guests[who, level]
        for start, stop in zip(cuts.tolist(), cuts[1:].tolist()):
            change = own - members[start, level]
            left, missing = more - np.maximum(change, 0), fewer - np.maximum(-change, 0)
            go = (left >= 0) & (missing >= 0)
            if go.any():
                waiting.append((start, stop, level + 1, who[go], left[go], missing[go]))


def one_edit(guests: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Which guests (rows) turn into which members (columns) by one letter replaced, or
    inserted if members are longer."""
    guests = guests[:, None, :]
    if guests.shape[2] == members.shape[1]:
        return np.count_nonzero(guests != members, axis=2) == 1
    before, after = guests != members[:, :-1], guests != members[:, 1:]
    width = guests.shape[2]
    head = np.where(before.any(axis=2), before.argmax(axis=2), width)
    tail = np.where(after.any(axis=2), after[:, :, ::-1].argmax(axis=2), width)
    return head + tail >= width


def near_pairs(members: np.ndarray, guests: np.ndarray, same: bool) -> np.ndarray:
    """Near pairs as (member, guest); with ``same`` both are the same words, and a pair is given once."""
    counts = letter_counts(members)
    order = np.lexsort(counts.T[::-1])
    counts, ordered = counts[order], members[order]
    longer = members.shape[1] - guests.shape[1]
    found = [np.zeros((0, 2), dtype=np.int64)]
    for low, high, who in leaves(counts, letter_counts(guests), 1 - longer, 1):
        step = max(1, PAIR_BYTES // (members.shape[1] * (high - low)))
        for begin in range(0, len(who), step):
            guest, member = np.nonzero(one_edit(guests[who[begin:begin + step]], ordered[low:high]))
            if len(guest):
                found.append(np.stack([order[low + member], who[begin + guest]], axis=1))
    pairs = np.concatenate(found)
    return pairs[pairs[:, 0] < pairs[:, 1]] if same else pairs


def _search(rows: pa.Table) -> pa.Table:
    """Near words within one branch: per word, how many there are and the most frequent."""
    words = np.array([w.encode("latin-1") for w in rows["word"].to_pylist()], dtype=bytes)
    counts, owned = rows["n"].to_numpy(), rows["own"].to_numpy()
    lengths = np.char.str_len(words)
    width = int(rows["branch"][0][0].as_py())

    def letters(chosen: np.ndarray, size: int) -> np.ndarray:
        return np.frombuffer(words[chosen].astype(f"S{size}").tobytes(), np.uint8).reshape(len(chosen), size)

    members = np.flatnonzero(owned)
    pairs = [np.zeros((0, 2), dtype=np.int64)]
    for size, same in ((width, True), (width, False), (width - 1, False)):
        guests = members if same else np.flatnonzero(~owned & (lengths == size))
        if len(members) and len(guests):
            met = near_pairs(letters(members, width), letters(guests, size), same)
            pairs.append(np.stack([members[met[:, 0]], guests[met[:, 1]]], axis=1))
    both = np.concatenate(pairs)
    word, near = np.r_[both[:, 0], both[:, 1]], np.r_[both[:, 1], both[:, 0]]
    rank = np.empty(len(words), dtype=np.int64)
    rank[np.argsort(words)] = np.arange(len(words))
    order = np.lexsort((rank[near], -counts[near], word))
    word, near = word[order], near[order]
    firsts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]][:len(word)])
    texts = rows["word"].combine_chunks()
    best = pa.StructArray.from_arrays([pa.array(-counts[near[firsts]]), texts.take(pa.array(near[firsts]))], ["less", "word"])
    return pa.table({"word": texts.take(pa.array(word[firsts])), "n_near": np.diff(np.r_[firsts, len(word)]), "best": best})


def find_near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best``: for each word with near ones their number and the most frequent of
    them (ties: the first by code points), as ``-n`` and the word.  Reads distinct ``word``s and ``n``."""
    ship_package(words.sparkSession)
    counts = [F.length("word") - F.length(F.translate("word", letter, "")) for letter in GROUPS[:BRANCH_GROUPS]]
    dealt = (words.select("word", "n", F.posexplode(branches(F.length("word"), counts)).alias("at", "branch"))
             .select("branch", "word", "n", (F.col("at") == 0).alias("own")))
    found = dealt.groupBy("branch").applyInArrow(_search, NEAR)
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def follow_forms(words: DataFrame) -> DataFrame:
    """Add ``root``, the last word on the way from form to form.  Every round doubles the
    steps taken; as forms grow in frequency, few rounds reach the end."""
    steps = stored(words.where("form is not null").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(onward, "root", "left")
        if moved.where("next is not null").isEmpty():
            return words.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))
        steps = stored(moved.select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def group_spellings(texts: DataFrame) -> DataFrame:
    """The frequent words of all texts with the words they are variants of.

    Reads ``text``; null and empty texts have no words, repeated rows count again.  A
    word's ``form`` is its most frequent near word, if that is ``FORM_FACTOR`` times as
    frequent as the word itself; ``root`` is reached by following forms to the last.
    ``n_near`` is the number of near words, ``form_n`` how often the form occurs.
    """
    words = stored(count_words(texts), "spelling-words")
    found = words.join(find_near_words(words), "word", "left")
    is_form = -F.col("best.less") >= FORM_FACTOR * F.col("n")
    named = stored(found.select("word", F.when(is_form, F.col("best.word")).alias("form"), "n",
                                F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(is_form, -F.col("best.less")).alias("form_n")), "spelling-forms")
    return follow_forms(named).select("word", "form", "root", "n", "n_near", "form_n")
