"""Word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """One hash for each word between ASCII white space, A-Z in lower case."""
    words = text.encode().lower().split()
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of `length` consecutive words."""
    n = len(words) - length + 1
    out = np.full(max(n, 0), length, np.uint64)
    for i in range(length):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n])
    return out


def shingles(text: str, length: int) -> np.ndarray:
    """The sorted distinct shingles; a shorter text is one shingle, an empty
    one has none."""
    words = word_hashes(text)
    return np.unique(runs(words, min(length, len(words)))) if len(words) else words
