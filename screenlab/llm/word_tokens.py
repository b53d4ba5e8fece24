"""Token ids of whole texts under a lower-casing word vocabulary.

White space separates words for good in such vocabularies, so the ids of a text
are those of its words in a row.  Ids of short words already seen are remembered
up to a fixed number of entries; unseen words are merged together.
"""

from __future__ import annotations

import re
import unicodedata

import numpy as np
import regex

from screenlab.llm.pair_merges import PairMerges

REMEMBERED = 300_000
LONGEST_REMEMBERED = 64
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


class WordTokens:
    """``dtype`` is the narrowest unsigned type that holds every id."""

    def __init__(self, description: str):
        self.merges = PairMerges(description)
        self.specials = {text: self.merges.size + i for i, text in enumerate(self.merges.specials)}
        self.special = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")
        self.dtype = np.dtype("<u2" if self.merges.size + len(self.specials) <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed."""
        rows = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        unseen = list(set().union(*rows) - self.known.keys())
        self._learn(unseen)
        ids = [b"".join(map(self.known.__getitem__, row)) for row in rows]
        for word in unseen:
            if len(word) > LONGEST_REMEMBERED:
                del self.known[word]
        return ids

    def _learn(self, words: list[str]) -> None:
        pieces: list[bytes] = []
        last = np.zeros(len(words) + 1, dtype=np.int64)
        mixed = []
        for i, word in enumerate(words):
            if "<|" in word and self.special.search(word):
                mixed.append(word)
            else:
                pieces.extend(split_word(word))
            last[i + 1] = len(pieces)
        ids, counts = self.merges.merge(pieces)
        packed = ids.astype(self.dtype).tobytes()
        ends = np.r_[0, np.cumsum(counts)][last] * self.dtype.itemsize
        self.known.update(zip(words, map(packed.__getitem__, map(slice, ends[:-1].tolist(), ends[1:].tolist()))))
        for word in mixed:
            self.known[word] = b"".join(map(self._segment, self.special.split(word)))

    def _segment(self, text: str) -> bytes:
        if text in self.specials:
            return np.array([self.specials[text]], dtype=self.dtype).tobytes()
        return self.merges.merge(split_word(text))[0].astype(self.dtype).tobytes()


def split_word(word: str) -> list[bytes]:
    """The normalised pieces of a word: composed, and lower-cased letter by letter."""
    if word.isascii():
        word = word.lower()
    else:
        word = "".join(map(str.lower, unicodedata.normalize("NFC", word)))
    return [word.encode()] if word.isalpha() else [piece.encode() for piece in PIECE.findall(word)]
