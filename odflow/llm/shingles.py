"""Hashed word shingles of a text, as used by the similarity operators inside their tasks."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly: the finishing step of a SplitMix64 generator."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def plain_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_runs(words: list[bytes], size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words, in text order."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - size + 1
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * MULTIPLIER + hashes[k : k + n]
    return mixed(out)


def shingle_set(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct shingles; a shorter text is one shingle of its own, no words give none."""
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(word_runs(words, min(size, len(words))))
