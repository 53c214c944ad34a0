"""Shingle sets and their MinHash LSH keys, using tensored banding (Andoni and Indyk 2006; Christiani 2019)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from vecspark.llm.batches import (
    TokenizedTexts,
    hash_rows,
    hash_strings,
    splitmix64,
    lengths_to_offsets,
    ranges,
    run_offsets,
)


@dataclass(frozen=True)
class TensoredBanding:
    """LSH banding with ``halves`` half keys of ``half_rows`` minhashes each; every pair forms the key of one table.

    The number of minhashes therefore grows only with the square root of the number of hash tables.
    """

    halves: int
    half_rows: int = 4

    @classmethod
    def tuned(cls, threshold: float, max_miss_rate: float) -> TensoredBanding:
        """Return the smallest banding whose false negative rate at ``threshold`` is at most ``max_miss_rate``."""
        return next(
            banding
            for banding in map(cls, count(2))
            if banding.miss_rate(threshold) <= max_miss_rate
        )

    @property
    def tables(self) -> int:
        return self.halves * (self.halves - 1) // 2

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets match on fewer than two half keys and so collide in no table."""
        match_prob = similarity**self.half_rows
        return (1 - match_prob) ** self.halves + self.halves * match_prob * (
            1 - match_prob
        ) ** (self.halves - 1)

    def half_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of half keys per set, or zeros for an empty set. Keys in different columns do not collide."""
        sizes = np.array([len(shingles) for shingles in sets])
        keys = np.zeros((len(sets), self.halves), np.uint64)
        if sizes.any():
            starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
            shingles = np.concatenate(sets).astype(np.uint32)
            permuted = np.empty_like(shingles)
            factors = (
                splitmix64(np.arange(self.halves * self.half_rows)) | np.uint64(1)
            ).astype(np.uint32)
            for key_index, key_factors in enumerate(factors.reshape(self.halves, -1)):
                minhashes = (
                    np.minimum.reduceat(np.multiply(shingles, factor, permuted), starts)
                    for factor in key_factors
                )
                keys[sizes > 0, key_index] = hash_rows(
                    (minhash.astype(np.uint64) for minhash in minhashes), seed=key_index
                )
        return keys.view(np.int64)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A non-empty text with fewer than ``width`` words yields one shingle.
    """
    tokens = TokenizedTexts.of(texts)
    offsets = lengths_to_offsets(np.maximum(tokens.per_text, width))
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[ranges(offsets[:-1], tokens.per_text)] = hash_strings(tokens.distinct)[
        tokens.codes
    ]
    hashes = hash_rows(padded[shift : shift - width] for shift in range(width))
    counts = np.maximum(tokens.per_text - width + 1, tokens.per_text > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + size])
        for start, size in zip(offsets.tolist(), counts.tolist())
    )
    return [shingles[run_offsets(shingles)[:-1]] for shingles in sorted_hashes]
