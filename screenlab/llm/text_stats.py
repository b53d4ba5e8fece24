"""Counts that describe each text, taken for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from screenlab.llm.texts import find_words, mix, range_hashes, text_bytes, window_hashes

SYMBOLS = b"#*$%&|<>"
END_MARKS = b".?!:;"


def _members(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_CLASSES = {
    "n_symbols": _members(SYMBOLS),
    "n_capitals": _members(bytes(range(65, 91))),
    "n_digits": _members(b"0123456789"),
}
_STARTS_CHARACTER = np.array([b & 0xC0 != 0x80 for b in range(256)])
_END_MARK = _members(END_MARKS)


def _per_range(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def describe_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts per text (null: all zero).

    ``n_words``; ``word_chars``, the characters inside words; symbols, capitals
    and digits; ``n_sentences``, words with an end mark; ``n_lines``, lines with
    a word, and ``n_dup_lines``, those equal to an earlier line of the text;
    ``n_repeat_words``, words inside a three-word run that the text has twice.
    """
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets)
    count = len(offsets) - 1
    out = {"n_words": np.diff(words.bounds)}
    visible = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(_STARTS_CHARACTER[data], out=visible[1:])
    sizes = visible[words.ends] - visible[words.starts]
    out["word_chars"] = np.bincount(words.text_of(), weights=sizes, minlength=count).astype(np.int64)
    for name, table in _CLASSES.items():
        out[name] = _per_range(table[data], offsets)
    out["n_sentences"] = _per_range(_END_MARK[data[words.ends - 1]] if len(data) else np.zeros(0, bool), words.bounds)
    out["n_lines"], out["n_dup_lines"] = _lines(data, offsets, words.starts)
    out["n_repeat_words"] = _repeats(words.hashes, words.text_of(), count)
    return out


def _lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    owner = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, side="right") - 1])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    last = np.r_[owner[1:] != owner[:-1], True] if len(owner) else np.zeros(0, bool)
    ends = np.where(last, offsets[owner + 1], np.r_[starts[1:], 1] - 1) if len(owner) else starts
    worded = np.searchsorted(word_starts, starts) < np.searchsorted(word_starts, ends)
    starts, ends, owner = starts[worded], ends[worded], owner[worded]
    keys = mix(range_hashes(data + np.uint64(1), starts, ends) + mix(owner.astype(np.uint64)))
    first = np.zeros(len(keys), dtype=bool)
    first[np.unique(keys, return_index=True)[1]] = True
    count = len(offsets) - 1
    return np.bincount(owner, minlength=count), np.bincount(owner[~first], minlength=count)


def _repeats(hashes: np.ndarray, owner: np.ndarray, count: int, size: int = 3) -> np.ndarray:
    keys = window_hashes(hashes, size)
    at = np.flatnonzero(owner[:len(keys)] == owner[size - 1:]) if len(keys) else np.zeros(0, np.int64)
    keys = mix(keys[at] + mix(owner[at].astype(np.uint64)))
    _, group, copies = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = at[copies[group] > 1]
    covered = np.zeros(len(hashes), dtype=bool)
    for step in range(size):
        covered[repeated + step] = True
    return np.bincount(owner[covered], minlength=count)
