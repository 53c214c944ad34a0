"""A minimal perfect hash function backed by bit arrays (BBHash; Limasset et al. 2017).

Each level hashes the remaining keys into twice as many bits and sets the bits hit by exactly one key. A key's slot
is the rank of its bit (the number of set bits before it), so ``n`` keys map to slots ``0`` to ``n - 1``. The keys
themselves are not stored, and a lookup probes fewer than two levels on average.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from vecspark.llm.batches import hash_rows, lengths_to_offsets

_BITS_PER_KEY = 2

# Each level resolves about 60% of the remaining keys, so only duplicate keys reach this limit.
_MAX_LEVELS = 200


@dataclass(frozen=True)
class PerfectHash:
    """Perfect hash of composite keys given as 64-bit columns. ``ranks`` counts set bits before each word of ``bits``."""

    level_bits: np.ndarray
    bits: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: Sequence[np.ndarray]) -> PerfectHash:
        levels = []
        while len(keys[0]) or not levels:
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash function must differ")
            num_bits = 64 * (_BITS_PER_KEY * len(keys[0]) // 64 + 1)
            positions = _places(keys, len(levels), num_bits)
            levels.append(np.bincount(positions, minlength=num_bits) == 1)
            keys = [column[~levels[-1][positions]] for column in keys]
        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls(
            np.array([len(level) for level in levels]),
            bits,
            lengths_to_offsets(np.bitwise_count(bits))[:-1],
        )

    def slots(self, keys: Sequence[np.ndarray]) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to -1 or to another key's slot."""
        slots = np.full(len(keys[0]), -1)
        pending, bit_offset = np.arange(len(slots)), 0
        for level, num_bits in enumerate(self.level_bits.tolist()):
            if not len(pending):
                break
            word, shift = np.divmod(
                bit_offset
                + _places([column[pending] for column in keys], level, num_bits),
                64,
            )
            mask = np.uint64(1) << shift.astype(np.uint64)
            is_set = self.bits[word] & mask != 0
            rank = self.ranks[word].astype(np.int64) + np.bitwise_count(
                self.bits[word] & (mask - np.uint64(1))
            )
            slots[pending[is_set]] = rank[is_set]
            pending, bit_offset = pending[~is_set], bit_offset + num_bits
        return slots


def _places(keys: Sequence[np.ndarray], level: int, num_bits: int) -> np.ndarray:
    return (hash_rows(keys, seed=level + 1) % np.uint64(num_bits)).astype(np.int64)
