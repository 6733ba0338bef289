"""Word shingles of whole texts as arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

#: Words of a shingle.
WORDS = 5

_rng = np.random.default_rng(20240607)
_BYTES = _rng.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _rng.integers(0, 1 << 63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0xD6E8FEB86659FD93
_BLOCK = 1 << 16
_UP = np.cumprod(np.append(np.uint64(1), np.full(_BLOCK - 1, _BASE, np.uint64)), dtype=np.uint64)
_DOWN = np.cumprod(np.append(np.uint64(1), np.full(_BLOCK - 1, pow(_BASE, -1, 1 << 64), np.uint64)), dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    global _UP, _DOWN
    while len(_UP) < n:
        _UP = np.concatenate([_UP, _UP * _UP[-1] * _UP[1]])
        _DOWN = np.concatenate([_DOWN, _DOWN * _DOWN[-1] * _DOWN[1]])
    return _UP[:n], _DOWN[:n]


def word_hashes(text: str) -> np.ndarray:
    """One hash per word between ASCII white space, with A-Z in lower case."""
    data = np.frombuffer(text.encode("utf-8", "replace").lower(), np.uint8)
    inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * up[:-1], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str) -> np.ndarray:
    """The sorted distinct shingles; a text of fewer words is one shingle, one without words has none."""
    words = word_hashes(text)
    n = len(words)
    if not n:
        return words
    size = min(n, WORDS)
    total = np.full(n - size + 1, size, np.uint64)
    for i in range(size):
        total += mix(words[i : n - size + 1 + i] * _PLACES[i])
    return np.unique(mix(total))
