"""Sets of word shingles as sorted hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from qualigate.llm.text_bytes import joined_bytes

_BASE = 0x9E3779B97F4A7C15
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += np.uint64(32)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(max(1, n), _BASE, np.uint64))


def shingle_sets(texts: pa.Array, words: int = 5) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted 64-bit hashes.

    Words are runs without ASCII white space, with A-Z in lower case. A text
    with fewer words has its whole sequence as one shingle, without words none.
    """
    data, ends = joined_bytes(texts)
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    # A text's end closes its last word.
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True
    before = np.r_[True, gap[:-1]] if len(gap) else gap
    starts = np.flatnonzero(~gap & (before | edge[:-1]))
    if not len(starts):
        return [np.empty(0, np.uint64) for _ in range(len(ends) - 1)]
    place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    letters = np.where(gap, np.uint64(0), (_FOLD[data] + np.uint64(1)) * _powers(int(place.max()) + 1)[place])
    hashes = mixed(np.add.reduceat(letters, starts))
    first = np.searchsorted(starts, ends)
    rolled = np.zeros(len(hashes), np.uint64)
    factors = _powers(words)
    for i in range(min(words, len(hashes))):
        rolled[: len(hashes) - i] += hashes[i:] * factors[i]
    rolled = mixed(rolled)
    sets = []
    for a, b in zip(first, first[1:]):
        if b - a >= words:
            x = np.sort(rolled[a : b - words + 1])
            sets.append(x[np.r_[True, x[1:] != x[:-1]]])
        elif b > a:
            short = (hashes[a:b] * factors[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mixed(np.array([short], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
