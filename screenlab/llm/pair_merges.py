"""Byte-pair merging of many short pieces at once, on flat arrays.

All symbols of a batch lie in one array with the number of the piece each
belongs to.  In every round each piece merges all occurrences of its
lowest-ranked pair; a piece without a known pair is finished, and its symbols
are its tokens.  Only pairs next to a merge are looked up again.
"""

from __future__ import annotations

import json
import os

import numpy as np

NO_RANK = np.iinfo(np.int64).max


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> dict[str, int]:
    """The printable character by which byte-level vocabularies write each byte:
    itself where it is printable Latin-1, else the next free one from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class PairMerges:
    """The merge rules of a byte-level vocabulary, from its JSON description."""

    def __init__(self, description: str):
        content = json.loads(description)
        vocabulary, ending = content["model"]["vocab"], content["model"]["end_of_word_suffix"] or ""
        self.specials = [t["content"] for t in content["added_tokens"]]
        self.size = max(vocabulary.values()) + 1
        self.byte_ids, self.last_byte_ids = np.zeros((2, 256), dtype=np.int64)
        for symbol, byte in byte_symbols().items():
            self.byte_ids[byte] = vocabulary[symbol]
            self.last_byte_ids[byte] = vocabulary[symbol + ending]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], dtype=np.int64)
        merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, merged[order]

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = self.keys[at] == key
        return np.where(known, self.ranks[at], NO_RANK), self.merged[at]

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids in order, and how many of them each (non-empty) piece has."""
        if not pieces:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        symbols, last = self.byte_ids[data], np.cumsum(lengths) - 1
        symbols[last] = self.last_byte_ids[data[last]]
        tokens, place = np.full(len(symbols), -1, dtype=np.int64), np.arange(len(symbols))
        owner = np.repeat(np.arange(len(pieces)), lengths)
        counts = np.zeros(len(pieces), dtype=np.int64)
        rank, result = np.full(len(symbols), NO_RANK), np.zeros(len(symbols), dtype=np.int64)
        fresh = np.flatnonzero(owner[1:] == owner[:-1])
        while len(symbols):
            rank[fresh], result[fresh] = self._look_up(symbols[fresh], symbols[fresh + 1])
            heads = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            spans = np.diff(np.r_[heads, len(symbols)])
            best = np.minimum.reduceat(rank, heads)
            done = best == NO_RANK
            counts[owner[heads[done]]] = spans[done]
            finished = np.repeat(done, spans)
            tokens[place[finished]] = symbols[finished]
            hit = alternate((rank == np.repeat(best, spans)) & ~finished)
            symbols = np.where(hit, result, symbols)
            stay = ~finished
            stay[1:] &= ~hit[:-1]
            symbols, owner, place, rank, result, hit = (x[stay] for x in (symbols, owner, place, rank, result, hit))
            changed = hit.copy()
            changed[:-1] |= hit[1:]
            fresh = np.flatnonzero(changed[:-1] & (owner[1:] == owner[:-1]))
            rank[changed] = NO_RANK
        return tokens[tokens >= 0], counts


def alternate(hit: np.ndarray) -> np.ndarray:
    """In runs of overlapping pairs (as in "aaaa") keep the first, third, ... one."""
    if not (hit[1:] & hit[:-1]).any():
        return hit
    index = np.arange(len(hit))
    opened = np.maximum.accumulate(np.where(hit & ~np.r_[False, hit[:-1]], index, 0))
    return hit & ((index - opened) % 2 == 0)
