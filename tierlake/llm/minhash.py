"""Word hashes and one-permutation minimum-hash signatures."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(text: bytes) -> list[bytes]:
    """Words of UTF-8 text: A-Z lower-cased, split at ASCII white space only."""
    return text.lower().split()


def hashed(items: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each item."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes, sorted, of every run of ``size`` words.

    A text with fewer words is one shingle; a text without words has none.
    """
    n = len(word_hashes)
    if n == 0:
        return word_hashes
    size = min(size, n)
    out = word_hashes[: n - size + 1].copy()
    for k in range(1, size):
        out = mix(out) + word_hashes[k : n - size + 1 + k]
    return np.unique(mix(out + np.uint64(size)))


@lru_cache(maxsize=4)
def _preferences(slots: int) -> np.ndarray:
    """For each slot, a random order (as priorities) of the slots it may borrow from."""
    cells = np.arange(slots * slots, dtype=np.uint64) + np.uint64(1)
    return mix(cells * np.uint64(0x9E3779B97F4A7C15)).reshape(slots, slots)


def signature(values: np.ndarray, slots: int) -> np.ndarray:
    """One-permutation minimum hashes of a set of 64-bit hashes, densified.

    Each value falls into one slot, which keeps its smallest value.  An empty
    slot borrows from the filled slot that comes first in its own random
    order of slots, so two sets agree in a slot with the probability of their
    Jaccard similarity, however small they are.  An empty set gives all ones.
    """
    out = np.full(slots, _EMPTY)
    if not len(values):
        return out
    slot = ((values >> np.uint64(32)) * np.uint64(slots)) >> np.uint64(32)
    np.minimum.at(out, slot.astype(np.int64), mix(values))
    filled = np.unique(slot.astype(np.int64))
    if len(filled) < slots:
        empty = np.setdiff1d(np.arange(slots), filled, assume_unique=True)
        chosen = filled[_preferences(slots)[np.ix_(empty, filled)].argmin(axis=1)]
        # Mixed with the lender, so that a borrowed value never equals an own one.
        out[empty] = mix(out[chosen] + np.uint64(1))
    return out
