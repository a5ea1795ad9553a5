"""Words and word shingles of whole texts as 64-bit hashes, computed on arrays.

A word is a run of characters other than U+0020 and U+0009 to U+000D; the
letters A to Z count as their lower-case forms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * _M1
    h = (h ^ (h >> np.uint64(27))) * _M2
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        made = []
        for base in (_BASE, _INVERSE):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            made.append(np.cumprod(p))
        if size > 1 << 23:  # a single very long text: do not hold on to its tables
            return made[0], made[1]
        _powers = (made[0], made[1])
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each text starts; nulls are empty."""
    arr = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(arr.buffers()[1], np.int64)[arr.offset : arr.offset + len(arr) + 1]
    if not len(arr) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(arr) + 1, np.int64)
    data = np.frombuffer(arr.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


@dataclass
class Words:
    """Hashes of the words of several texts, and the number of the first word of each text."""

    hashes: np.ndarray
    offsets: np.ndarray


def words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    n = len(data)
    if not n:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    space = _SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * down[:n], out=sums[1:])
    return Words(mix((sums[ends] - sums[starts]) * up[starts]), np.searchsorted(starts, offsets))


_PLACES = np.array([pow(_BASE, 2 * i + 3, 1 << 64) for i in range(64)], np.uint64)


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` neighbouring words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out += hashes[i : i + n] * _PLACES[i]
    return mix(out)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    w = words(texts)
    runs = sequence_hashes(w.hashes, size)
    sets = []
    for a, b in zip(w.offsets[:-1].tolist(), w.offsets[1:].tolist()):
        sets.append(np.unique(runs[a : b - size + 1]) if b - a >= size else sequence_hashes(w.hashes[a:b], b - a) if b > a else runs[:0])
    return sets
