"""Character n-grams of words as hashed features, for linear text models.

A word is written between two boundaries, as in ``<word>``, and all its
n-grams of the chosen lengths are features, so words that are spelled almost
alike share most of theirs.  Whole texts are turned into features with numpy,
a bounded piece at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np

PIECE_CHARS = 200_000
BUCKETS = 1 << 18
STEP = np.uint32(0x9E3779B1)
_LETTERS: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For each code point, whether it is a letter."""
    if not _LETTERS:
        _LETTERS.append(np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)]))
    return _LETTERS[0]


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """The text in pieces of about ``size`` characters, cut at spaces where there are any."""
    at = 0
    while at < len(text):
        end = at + size
        if end < len(text):
            space = text.rfind(" ", at + 1, end)
            end = space if space > at else end
        yield text[at:end]
        at = end


def ngrams(text: str, lengths: tuple[int, ...], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, int]:
    """Buckets of all n-grams of the words of ``text``, the number of the word that each is from, and how many words.

    ``lengths`` start at 2; ``buckets`` is a power of two.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = _is_letter()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    word = np.cumsum(np.r_[False, letter[1:] & ~letter[:-1]], dtype=np.int32)  # of a letter: its word, from 1
    gaps = np.cumsum(~letter, dtype=np.int32)
    found, words, key = [], [], codes
    for n in range(2, max(lengths) + 1):
        size = len(codes) - n + 1
        if size <= 0:
            break
        key = key[:size] * STEP + codes[n - 1:]
        if n in lengths:  # no boundary but at the ends
            at = np.flatnonzero(gaps[n - 2:n - 2 + size] == gaps[:size]) if n > 2 else np.flatnonzero(letter[:-1] | letter[1:])
            mixed = key[at]
            found.append((((mixed ^ (mixed >> np.uint32(15))) * STEP) >> np.uint32(8)).astype(np.int32) & (buckets - 1))
            words.append(word[at + 1] - 1)
    if not found:
        return np.zeros(0, np.int32), np.zeros(0, np.int32), 0
    return np.concatenate(found), np.concatenate(words), int(word[-1])
