"""SetSketch registers of shingle sets, and the similarity they tell.

Each register is the least of the exponentially distributed hashes of a set's elements,
kept as the number of its power of ``BASE``.  The registers of a union are the larger ones
of two sets, alike sets share most registers, and the counts of larger, smaller and equal
registers give a likelihood for the similarity of two sets of known sizes.
"""

from __future__ import annotations

import numpy as np

from sensorflow.llm.text import find_words, mix, run_hashes, span_hashes

#: Registers are banded: two sets are compared if all registers of one band agree.  Sets
#: with a similarity of 0.8 share no band in about three of a million pairs.
BANDS, ROWS = 32, 5
#: Close to 1, so that registers of unrelated sets seldom agree by chance.
BASE = 1.01
_OFFSET = 400  # registers count powers from here, so that sets of any size fit 16 bits

REGISTER = np.uint16

_draw = np.random.default_rng(90_001)
_FACTORS = _draw.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_FLIPS = _draw.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)


def shingles(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, firsts)``: each text's distinct runs of ``length`` words, in order of their hashes.

    A text with fewer words has them all as its only run, and one without words has none.
    """
    starts, ends, firsts = find_words(data, bounds)
    words = span_hashes(data, starts, ends)
    runs, sets = run_hashes(words, length), []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= length:
            own = np.sort(runs[a : b - length + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            sets.append(run_hashes(words[a:b], b - a) if b > a else words[:0])
    return np.concatenate([words[:0], *sets]), np.cumsum([0, *map(len, sets)])


def registers(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The registers of each set of hashes, a row for each set; an empty set has zeros."""
    low = (hashes >> np.uint64(32)).astype(np.uint32) ^ hashes.astype(np.uint32)
    least = np.full((len(firsts) - 1, len(_FACTORS)), 2**32 - 1, np.uint32)
    for i, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
        for at in range(a, b, 2048):
            part = (low[at : min(b, at + 2048), None] ^ _FLIPS) * _FACTORS
            np.minimum(least[i], part.min(axis=0), out=least[i])
    exponential = -np.log1p(-(least + 0.5) / 2**32)
    powers = np.clip(np.floor(_OFFSET - np.log(exponential) / np.log(BASE)), 1, 65_535).astype(REGISTER)
    powers[np.diff(firsts) == 0] = 0
    return powers


def band_keys(powers: np.ndarray) -> np.ndarray:
    """One hash for each band of each row of registers."""
    values = powers.reshape(len(powers), BANDS, ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64) + np.uint64(1)
    for row in range(ROWS):
        key = mix((key << np.uint64(1)) + values[:, :, row])
    return key


def similarity(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of each pair of rows of registers, in steps of 0.01."""
    above, below = (a > b).sum(1), (a < b).sum(1)
    equal = a.shape[1] - above - below
    u = sizes_a / np.maximum(1, sizes_a + sizes_b)
    v, best, value = 1 - u, np.full(len(a), -np.inf), np.zeros(len(a))
    chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    for step in np.arange(101) / 100:
        more, less = chance(u - v * step), chance(v - u * step)
        log = lambda p: np.log(np.maximum(p, 1e-12))
        total = above * log(more) + below * log(less) + equal * log(1 - more - less)
        total[step > np.minimum(u, v) / np.maximum(np.maximum(u, v), 1e-12) + 0.01] = -np.inf
        value, best = np.where(total > best, step, value), np.maximum(total, best)
    return value
