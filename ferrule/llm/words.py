"""Words and word shingles of a text, as all text operators here define them.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. ``bytes.split()`` cuts at exactly these six, and
``bytes.lower()`` folds only A-Z, so texts are handled as UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def utf8(column: str) -> Column:
    """The column's text as UTF-8 bytes; null stays null."""
    return F.col(column).cast("string").cast("binary")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (one round of multiply and shift)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    return x ^ (x >> np.uint64(27))


class WordHashes(dict):
    """64-bit hash of each word, equal on every machine. Words are remembered up
    to ``limit``; then the memory is emptied, which changes no hash."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, in text order; empty for shorter texts."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        out = mix(out * _GAMMA + hashes[i:i + n])
    return out


def shingle_set(words: list[bytes], width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct shingles of ``width`` words; a shorter text is one shingle,
    a text without words has none."""
    if not words:
        return np.empty(0, dtype=np.uint64)
    return np.unique(windows(hashes.of(words), min(width, len(words))))
