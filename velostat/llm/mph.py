"""Minimal perfect hashing of 64-bit keys with numpy, for one index bucket at a time."""

from __future__ import annotations

import numpy as np

_ODD = 0x9E3779B97F4A7C15


def mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    """A different permutation of the 64-bit keys for every salt."""
    x = (keys.astype(np.uint64) + np.uint64((salt + 1) * _ODD % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def fingerprint(keys: np.ndarray) -> np.ndarray:
    """32 bits that tell a stored key from one that was never indexed."""
    return (mixed(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays for distinct keys: each key sets one bit, on the first level where it hits no other key."""
    levels = []
    while len(keys):
        size = 2 * len(keys) + 64
        place = (mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[place]]
    return levels


def slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's slot, from 0 to the number of indexed keys less one; -1 if it surely wasn't indexed."""
    out = np.full(len(keys), -1, np.int64)
    before = 0
    for n, bits in enumerate(levels):
        rank = np.cumsum(bits) - 1 + before
        place = (mixed(keys, n) % np.uint64(len(bits))).astype(np.int64)
        found = (out < 0) & bits[place]
        out[found] = rank[place[found]]
        before += int(bits.sum())
    return out
