"""A minimal perfect hash function over digests (Limasset et al., SEA 2017).

Each level is a bit array. A key sets its bit in the first level where it does not collide with
another remaining key, and its slot is that bit's rank (the number of set bits before it). The
function uses about three bits per key and maps n keys onto slots 0 to n - 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from rowtide.llm.arrays import hash_uint64

BITS_PER_KEY_AND_LEVEL = 2


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash over rows of uint64 words. `bits` stores all levels, bit-packed."""

    level_sizes: Sequence[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for one or more distinct keys."""
        levels = []
        while len(keys):
            size = BITS_PER_KEY_AND_LEVEL * len(keys)
            positions = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            if not levels[-1].any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("the keys of a perfect hash must be distinct")
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            np.packbits(np.concatenate(levels)).tobytes(),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot for each key. Unknown keys map to an arbitrary slot."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.zeros(len(keys), np.int64)
        pending, level_offset = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_sizes):
            positions = level_offset + _hash_to_slots(keys[pending], level, size)
            found = bits[positions]
            slots[pending[found]] = ranks[positions[found]]
            pending = pending[~found]
            level_offset = level_offset + size
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.zeros(len(keys), np.uint64)
    for word in keys.T:
        hashes = hash_uint64(hashes ^ word, level)
    return (hashes % np.uint64(size)).view(np.int64)
