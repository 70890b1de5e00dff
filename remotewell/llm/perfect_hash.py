"""Minimal perfect hashing of integer keys with stored fingerprints.

Keys are hashed into a bit array somewhat larger than their number.  Keys alone
on their bit are placed; the others go on to the next, smaller array.  The slot
of a key is the number of set bits before its own, over all arrays in order, so
n keys fill the slots 0 to n - 1 exactly.
"""

from __future__ import annotations

import numpy as np

#: Bits per remaining key.
ROOM = 2


def scramble(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit mix of integer keys (the splitmix64 finaliser)."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (scramble(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    """Maps each of the keys it was built from to its own slot."""

    def __init__(self, sizes: list[int], bits: np.ndarray) -> None:
        self.sizes, self.bits = sizes, bits
        self.before = np.concatenate([[0], np.cumsum(bits)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct."""
        sizes, levels = [], []
        while len(keys):
            size = ROOM * len(keys) + 1
            place = (scramble(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1, or the slot of another key, for a key it was not built from."""
        out = np.full(len(keys), -1, np.int64)
        base = 0
        for level, size in enumerate(self.sizes):
            open_ = np.flatnonzero(out < 0)
            if not len(open_):
                break
            place = base + (scramble(keys[open_], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[place]
            out[open_[hit]] = self.before[place[hit]]
            base += size
        return out
