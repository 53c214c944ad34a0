"""Deep-shallow suffix sorting (Manzini and Ferragina 2004), vectorized across buckets.

Multikey quicksort orders suffixes by their first few bytes. Groups that are still tied are likely to share long
prefixes, so each is inserted into a blind trie: a Patricia trie that stores only the positions at which its suffixes
branch. A lookup inspects only those positions and does a full comparison only against the leaf it reaches.
Every step processes all groups at once using array operations.
"""

from __future__ import annotations

import numpy as np

from vecspark.llm.batches import lengths_to_offsets

SHALLOW_BYTES = 16

_KEY_BYTES = 8
_COMPARISON_BATCH_SIZE = 1 << 10


def suffix_ranks(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's rank when sorted by bucket and then by its first ``depth`` bytes.

    Tied suffixes all get the lowest rank of their group. Every suffix must have at least ``depth`` bytes, and
    buckets must be numbered from 0.
    """
    ranks = np.zeros(len(starts), np.int64)
    if len(starts):
        # Randomize the order so that the last member of each group is a random pivot.
        permutation = np.random.default_rng(0).permutation(len(starts))
        starts = starts[permutation]
        shallow = _multikey_quicksort(
            data, starts, buckets[permutation], min(SHALLOW_BYTES, depth) // _KEY_BYTES
        )
        is_tied = np.bincount(shallow) > 1
        tied = np.flatnonzero(is_tied[shallow])
        if len(tied):
            shallow[tied] += _BlindTries(
                data, starts[tied], (np.cumsum(is_tied) - 1)[shallow[tied]], depth
            ).ranks()
        ranks[permutation] = shallow
    return ranks


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, n_keys: int
) -> np.ndarray:
    """Rank suffixes by their first ``n_keys`` keys. Only the partition equal to the pivot advances to the next key."""
    offsets = lengths_to_offsets(np.bincount(groups))[:-1]
    ranks = offsets[groups]
    if n_keys == 0:
        return ranks
    key_at = np.ndarray(len(data) - _KEY_BYTES + 1, ">u8", data, strides=(1,)).astype(
        np.uint64
    )
    active = np.arange(len(starts))
    positions = starts
    key_depths = np.zeros(len(offsets), np.int64)
    while len(active):
        key = key_at[positions]
        pivots = np.empty(len(offsets), np.uint64)
        pivots[groups] = key
        pivot = pivots[groups]
        is_equal = key == pivot
        partitions = 3 * groups + (is_equal + (key > pivot) * np.uint8(2))
        sizes = np.bincount(partitions, minlength=3 * len(offsets))
        offsets = np.repeat(offsets, 3)
        key_depths = np.repeat(key_depths, 3)
        offsets[1::3] += sizes[0::3]
        offsets[2::3] += sizes[0::3] + sizes[1::3]
        key_depths[1::3] += 1
        needs_sort = (sizes > 1) & (key_depths < n_keys)
        is_pending = needs_sort[partitions]
        done = np.flatnonzero(~is_pending)
        pending = np.flatnonzero(is_pending)
        ranks[active[done]] = offsets[partitions[done]]
        active = active[pending]
        positions = positions[pending] + is_equal[pending] * np.uint8(_KEY_BYTES)
        groups = (np.cumsum(needs_sort) - 1)[partitions[pending]]
        offsets = offsets[needs_sort]
        key_depths = key_depths[needs_sort]
    return ranks


class _BlindTries:
    """A forest of binary blind tries, one per group.

    An *edge* points to internal node ``n``, encoded as ``n``, or to the leaf of suffix ``s``, encoded as ``~s``. The
    edge array holds the roots first, followed by two edges per internal node.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
    ) -> None:
        self._data = data
        self._starts = starts
        self._end = 8 * depth
        self._prefixes = np.lib.stride_tricks.sliding_window_view(data, depth)
        self._roots = int(groups.max()) + 1
        self._nodes = 0
        self._edges = np.zeros(self._roots + 2 * len(starts), np.int64)
        self._branch_bit = np.zeros(len(starts), np.int64)
        self._leaf_of = np.arange(len(starts))
        self._edges[groups] = ~self._leaf_of
        pending = np.flatnonzero(self._edges[groups] != ~self._leaf_of)
        self._insert(pending, groups[pending])

    def _insert(self, pending: np.ndarray, edges: np.ndarray) -> None:
        """Insert the pending suffixes, one per edge in each pass. Others that split the same edge retry from there."""
        suffix_by_edge = np.zeros(len(self._edges), np.int64)
        while len(pending):
            leaves = ~self._edges[
                self._descend(pending, edges, np.full(len(pending), self._end))
            ]
            bits = self._first_difference(pending, leaves)
            differs = bits < self._end
            self._leaf_of[pending[~differs]] = leaves[~differs]
            pending, bits = pending[differs], bits[differs]
            edges = self._descend(pending, edges[differs], bits)
            suffix_by_edge[edges] = pending
            is_selected = suffix_by_edge[edges] == pending
            self._split(edges[is_selected], pending[is_selected], bits[is_selected])
            pending = pending[~is_selected]
            edges = edges[~is_selected]

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self._data[self._starts[suffixes] + (bits >> 3)] >> (7 - (bits & 7)) & 1

    def _descend(
        self, suffixes: np.ndarray, edges: np.ndarray, stop_bits: np.ndarray
    ) -> np.ndarray:
        """Return the first edge on each suffix's path to a leaf or to a node that branches at or after its stop bit."""
        edges = edges.copy()
        active = np.arange(len(suffixes))
        while len(active):
            nodes = self._edges[edges[active]]
            can_descend = (nodes >= 0) & (self._branch_bit[nodes] < stop_bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            edges[active] = (
                self._roots
                + 2 * nodes
                + self._bit(suffixes[active], self._branch_bit[nodes])
            )
        return edges

    def _first_difference(
        self, left_suffixes: np.ndarray, right_suffixes: np.ndarray
    ) -> np.ndarray:
        """Return the first differing bit position for each pair of suffixes, or the prefix length in bits if equal."""
        left = self._starts[left_suffixes]
        right = self._starts[right_suffixes]
        offsets = np.empty(len(left), np.int64)
        for start in range(0, len(left), _COMPARISON_BATCH_SIZE):
            batch = slice(start, start + _COMPARISON_BATCH_SIZE)
            offsets[batch] = (
                self._prefixes[left[batch]] != self._prefixes[right[batch]]
            ).argmax(axis=1)
        difference = self._data[left + offsets] ^ self._data[right + offsets]
        return np.where(
            difference > 0,
            8 * offsets + 8 - np.frexp(difference.astype(np.float32))[1],
            self._end,
        )

    def _split(self, edges: np.ndarray, suffixes: np.ndarray, bits: np.ndarray) -> None:
        nodes = self._nodes + np.arange(len(edges))
        side = self._bit(suffixes, bits)
        self._branch_bit[nodes] = bits
        self._edges[self._roots + 2 * nodes + side] = ~suffixes
        self._edges[self._roots + 2 * nodes + 1 - side] = self._edges[edges]
        self._edges[edges] = nodes
        self._nodes += len(edges)

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank within its trie: the number of suffixes in leaves to the left of its own."""
        edges = self._edges[: self._roots + 2 * self._nodes]
        levels, frontier = [], np.arange(self._roots)
        while len(internal := frontier[edges[frontier] >= 0]):
            left = self._roots + 2 * edges[internal]
            levels.append((internal, left))
            frontier = np.concatenate([left, left + 1])
        leaf_edges = np.flatnonzero(edges < 0)
        subtree_sizes = np.zeros(len(edges), np.int64)
        offsets = np.zeros(len(edges), np.int64)
        subtree_sizes[leaf_edges] = np.bincount(self._leaf_of)[~edges[leaf_edges]]
        for internal, left in reversed(levels):
            subtree_sizes[internal] = subtree_sizes[left] + subtree_sizes[left + 1]
        for internal, left in levels:
            offsets[left], offsets[left + 1] = (
                offsets[internal],
                offsets[internal] + subtree_sizes[left],
            )
        ranks = np.zeros(len(self._starts), np.int64)
        ranks[~edges[leaf_edges]] = offsets[leaf_edges]
        return ranks[self._leaf_of]
