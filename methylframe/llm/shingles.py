"""Hashed word shingles of many texts at once, with NumPy."""

from __future__ import annotations

import numpy as np

WIDTH = 5
# Random 64-bit values for each byte; A-Z share those of a-z, white space has none.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LETTER = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
LETTER[65:91] = LETTER[97:123]
LETTER[SPACE] = 0
BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value's bits stirred (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base & (1 << 64) - 1, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts ``data[offsets[i]:offsets[i + 1]]``, and n + 1 offsets into them.

    Words are runs of bytes that are not ASCII white space, A-Z lower-cased.
    """
    first = int(offsets[0])
    data, offsets = data[first : int(offsets[-1])], offsets - first
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~SPACE[data]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    starts[begins] = solid[begins]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = solid[last]
    a, b = np.flatnonzero(starts), np.flatnonzero(ends)
    total = np.cumsum(LETTER[data] * _powers(BASE, len(data)), dtype=np.uint64)
    before = np.where(a > 0, total[a - 1], np.uint64(0))
    words = mixed((total[b] - before) * _powers(pow(BASE, -1, 1 << 64), len(data))[a])
    return words, np.searchsorted(a, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = WIDTH) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes.

    A shingle is ``width`` neighbouring words; a text with fewer words has
    its whole sequence as the only one, and a text without words has none.
    """
    words, bounds = hashed_words(data, offsets)
    sets = []
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k, factor in enumerate(_powers(BASE ^ 0x5DEECE66C, width + 1)[1:]):
        rolled += words[k : k + len(rolled)] * factor
    rolled = mixed(rolled)
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:
            short = np.uint64(b - a)
            for word in words[a:b]:
                short = mixed(np.array([short ^ word]))[0]
            sets.append(np.array([short], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
