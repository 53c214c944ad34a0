"""Per-task top-k accumulation: track each query's best hits over a stream of record batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vecspark.functions.matrices import (
    MAX_BLOCK_ENTRIES,
    SENTINEL_DISTANCE,
    augment_sources,
    augment_targets,
    rank_within_runs,
    iter_row_blocks,
    to_binary,
    find_nonzero,
    factorize,
    add_error_margin,
)
from vecspark.operators.scope import EncodedRange, Scope, compute_range_mask
from vecspark.operators.space import Space
from vecspark.plans.buckets import Bucket

# Duplicate points all tie, so groups of at least this size are pruned to each query's k lowest ids.
_MIN_DUPLICATE_GROUP_SIZE = 16


class TopKAccumulator:
    """A running top-k. A matrix product selects candidate pairs, and exact costs are computed only for those."""

    def __init__(
        self, queries: pa.Table, space: Space, scope: Scope, carry: Sequence[str]
    ) -> None:
        self.queries = queries
        self.space = space
        self.scope = scope
        self.carry = carry
        self.points = space.points(queries["query_vector"])
        self.sources = augment_sources(self.points)
        self.k = queries["k"].to_numpy()
        self.bound = queries["bound"].to_numpy().copy()
        # All probe rows of a query share the hit list and cost bound of its first row, the owner.
        _, first_rows, inverse = np.unique(
            factorize(queries["query_id"]), return_index=True, return_inverse=True
        )
        self.owner = first_rows[inverse]
        self.held: list[pa.Table] = []

    def update(
        self, records: pa.Table, buckets: list[Bucket]
    ) -> Iterator[pa.RecordBatch]:
        """Process a batch of records. Hits are emitted early only when the buffer exceeds its size limit."""
        points = self._record_points(records)
        pairs, num_pairs = [], 0
        for candidates in self._shortlists(records, points, buckets):
            pairs.append(candidates)
            num_pairs += len(candidates[0])
            if num_pairs > MAX_BLOCK_ENTRIES:
                yield from self._merge(records, points, *np.hstack(pairs))
                pairs, num_pairs = [], 0
        if num_pairs:
            yield from self._merge(records, points, *np.hstack(pairs))

    def flush(self) -> Iterator[pa.RecordBatch]:
        """Emit the buffered hits as ``query_id``, ``k``, ``cost``, ``record_id`` and the passthrough columns."""
        while self.held:
            hits = self.held.pop()
            queries = self.queries.select(["query_id", "k"]).take(hits["_owner"])
            hits = hits.drop_columns("_owner")
            yield from pa.table(
                queries.columns + hits.columns, queries.column_names + hits.column_names
            ).to_batches()

    def _record_points(self, records: pa.Table) -> np.ndarray:
        return self.space.points(records["vector"])

    def _targets(self, points: np.ndarray) -> np.ndarray:
        return augment_targets(points)

    def _estimates(self, query_rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Estimate the squared distances from the given queries to the records, one per column of ``targets``."""
        return self.sources[query_rows] @ targets

    def _costs(self, query_points: np.ndarray, record_points: np.ndarray) -> np.ndarray:
        return self.space.costs(query_points, record_points)

    def _shortlists(
        self, records: pa.Table, points: np.ndarray, buckets: list[Bucket]
    ) -> Iterator[Bucket]:
        """Yield candidate pairs of query rows and record rows, a superset of all possible hits."""
        targets = self._targets(points)
        ranges = self.scope.ranges(self.queries, records)
        limits = np.minimum(
            self.space.reach(self.bound[self.owner]) ** 2, SENTINEL_DISTANCE
        )
        for query_rows, record_rows in buckets:
            duplicate_groups = []
            if min(len(query_rows), len(record_rows)) >= _MIN_DUPLICATE_GROUP_SIZE:
                duplicate_groups = _find_duplicate_groups(
                    points[record_rows], records["record_id"].take(record_rows)
                )
            if duplicate_groups and not ranges:
                redundant = np.concatenate(
                    [group[self.k[query_rows].max() :] for group in duplicate_groups]
                )
                record_rows, duplicate_groups = np.delete(record_rows, redundant), []
            bucket_targets = targets[record_rows].T
            for block in iter_row_blocks(len(query_rows), len(record_rows)):
                block_rows = query_rows[block]
                is_candidate = self._near_enough(
                    block_rows, record_rows, bucket_targets, ranges, limits[block_rows]
                )
                for group in duplicate_groups:
                    tied = np.ix_(
                        np.flatnonzero(is_candidate[:, group].any(axis=1)), group
                    )
                    is_candidate[tied] &= (
                        np.cumsum(is_candidate[tied], axis=1)
                        <= self.k[block_rows[tied[0]]]
                    )
                query_indices, record_indices = find_nonzero(is_candidate)
                yield block_rows[query_indices], record_rows[record_indices]

    def _near_enough(
        self,
        query_rows: np.ndarray,
        record_rows: np.ndarray,
        targets: np.ndarray,
        ranges: list[EncodedRange],
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of pairs that pass the range filters and may be within the query's distance limit and top k."""
        sources = self.sources[query_rows]
        k = np.minimum(self.k[query_rows], len(record_rows))
        estimates = self._estimates(query_rows, targets)
        if ranges:
            estimates = np.where(
                compute_range_mask(ranges, query_rows, record_rows), estimates, np.inf
            )
        is_candidate = estimates <= add_error_margin(limits, sources)[:, None]
        if np.count_nonzero(is_candidate) <= 2 * k.sum():
            return is_candidate
        return (
            estimates
            <= add_error_margin(
                np.minimum(_approx_kth_smallest(estimates, k), limits), sources
            )[:, None]
        )

    def _merge(
        self,
        records: pa.Table,
        points: np.ndarray,
        query_rows: np.ndarray,
        record_rows: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        costs = np.empty(len(query_rows))
        for block in iter_row_blocks(len(costs), 8 * points.shape[1]):
            costs[block] = self._costs(
                self.points[query_rows[block]], points[record_rows[block]]
            )
        owners = self.owner[query_rows]
        within_bound = costs <= self.bound[owners]
        new_hits = records.select(["record_id", *self.carry]).take(
            record_rows[within_bound]
        )
        new_hits = new_hits.add_column(
            0, "_owner", pa.array(owners[within_bound])
        ).add_column(1, "cost", pa.array(costs[within_bound]))

        hits = pa.concat_tables([*self.held, new_hits]).combine_chunks()
        order = pc.sort_indices(
            hits, [(name, "ascending") for name in ("_owner", "cost", "record_id")]
        ).to_numpy()
        owners = hits["_owner"].to_numpy()[order]
        ids = hits["record_id"].to_numpy()[order]
        # Deduplicate: a record can match the same query in several buckets, as in a forest index.
        is_distinct = (rank_within_runs(owners) == 0) | (rank_within_runs(ids) == 0)
        order = order[is_distinct]
        owners = owners[is_distinct]
        remaining_slots = self.k[owners] - rank_within_runs(owners) - 1
        self.bound[owners[remaining_slots == 0]] = hits["cost"].to_numpy()[
            order[remaining_slots == 0]
        ]
        self.held = [hits.take(order[remaining_slots >= 0])]
        if self.held[0].num_rows > MAX_BLOCK_ENTRIES:
            yield from self.flush()


def _approx_kth_smallest(values: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Return an upper bound, usually tight, on each row's k-th smallest value. ``k`` is given per row.

    Selecting among the minima of column groups is much cheaper than selecting among all entries.
    """
    num_groups = 16 * k.max()
    if values.shape[1] >= 2 * num_groups:
        num_grouped_cols = values.shape[1] // num_groups * num_groups
        values = np.hstack(
            [
                values[:, :num_grouped_cols]
                .reshape(len(k), -1, num_groups)
                .min(axis=1),
                values[:, num_grouped_cols:],
            ]
        )
    smallest = np.sort(np.partition(values, k.max() - 1)[:, : k.max()])
    return smallest[np.arange(len(k)), k - 1]


def _find_duplicate_groups(
    points: np.ndarray, ids: pa.ChunkedArray
) -> list[np.ndarray]:
    """Return the row indices of each large group of identical points, sorted by ascending id."""
    codes = factorize(to_binary(points))
    groups = [
        np.flatnonzero(codes == code)
        for code in np.flatnonzero(np.bincount(codes) >= _MIN_DUPLICATE_GROUP_SIZE)
    ]
    return [group[pc.sort_indices(ids.take(group)).to_numpy()] for group in groups]
