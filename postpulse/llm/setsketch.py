"""SetSketch registers of word-shingle sets, and the likelihood estimate of two sets' similarity.

A register holds the least of one pseudo-random exponential value per element,
truncated to a power of a base slightly above 1. Registers of a union are the greater
registers of its parts, and two sets agree in a register about as often as they share
elements, so runs of registers serve as keys that similar sets have in common.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from .words import hash_words, mix, shingles

BASE = 1.001
#: Keeps the register of a one-element set above 0.
_SCALE = 32.0
_LIMIT = (1 << 16) - 1


def registers_of(hashes: np.ndarray, rows: np.ndarray, registers: int) -> np.ndarray:
    """Registers (rows x registers, unsigned 16 bits) of sets given as runs of 64-bit hashes; 0 for an empty set."""
    out = np.zeros((len(rows) - 1, registers), np.uint16)
    full = np.flatnonzero(np.diff(rows))
    if not len(full):
        return out
    starts = rows[:-1][full]
    seeds = mix(np.arange(1, 2 * registers + 1, dtype=np.uint64)).astype(np.uint32)
    halves = (hashes >> np.uint64(32)).astype(np.uint32), hashes.astype(np.uint32)
    greatest = np.empty((len(full), registers), np.uint32)
    for i in range(registers):  # the greatest uniform value belongs to the least exponential one
        greatest[:, i] = np.maximum.reduceat((halves[i % 2] ^ seeds[2 * i]) * (seeds[2 * i + 1] | np.uint32(1)), starts)
    least = -np.log((greatest + 0.5) / 2.0**32)
    out[full] = np.clip(np.floor(1 - np.log(least / _SCALE) / math.log(BASE)), 0, _LIMIT)
    return out


def bands_for(threshold: float, width: int, miss: float = 1e-7) -> int:
    """Bands of ``width`` registers with which a pair at the threshold shares none with probability ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log1p(-threshold**width))


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each pair, from its greater, lesser and equal registers and the set sizes."""
    up, down = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    equal = a.shape[1] - up - down
    u = (size_a / (size_a + size_b))[:, None]
    most = np.minimum(u / (1 - u), (1 - u) / u)  # similarity if the smaller set lies in the larger
    j = most * np.linspace(0, 1, 101)[None, :]
    p = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / math.log(BASE)
    more, less = p(u - (1 - u) * j), p(1 - u - u * j)
    log = lambda x: np.log(np.maximum(x, 1e-12))
    likelihood = up * log(more) + down * log(less) + equal * log(1 - more - less)
    return np.take_along_axis(j, likelihood.argmax(1)[:, None], 1)[:, 0]


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and the number of them before each row (one more than rows)."""
    words, rows = hash_words(column)
    found, before = shingles(words, rows, width)
    sets, counts = [np.zeros(0, np.uint64)], np.zeros(len(before), np.int64)
    for i in np.flatnonzero(np.diff(before)):
        own = np.sort(found[before[i]:before[i + 1]])
        own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        sets.append(own)
        counts[i + 1] = len(own)
    return np.concatenate(sets), np.cumsum(counts)
