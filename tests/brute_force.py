"""Brute-force NumPy reference implementations for the vector search tests."""

import math

import numpy as np
import pyarrow.parquet as pq


def is_usable(vector, dim, cosine=False):
    if (
        vector is None
        or len(vector) != dim
        or any(x is None or not math.isfinite(x) for x in vector)
    ):
        return False
    return any(vector) or not cosine


class Points:
    """Valid vectors from (id, vector) pairs, sorted by id and L2-normalized if ``cosine`` is set."""

    def __init__(self, pairs, dim, cosine=False):
        valid_vectors = {
            key: vector for key, vector in pairs if is_usable(vector, dim, cosine)
        }
        self.ids = sorted(valid_vectors)
        self.cosine = cosine
        self.matrix = (
            np.array([valid_vectors[key] for key in self.ids], np.float32)
            .astype(float)
            .reshape(-1, dim)
        )
        if cosine:
            self.matrix /= np.linalg.norm(self.matrix, axis=1, keepdims=True)
        self.place = {key: idx for idx, key in enumerate(self.ids)}

    @classmethod
    def read(cls, folder, table_name, column, dim, cosine=False):
        table = pq.read_table(f"{folder}/{table_name}.parquet")
        return cls(
            zip(table.column(0).to_pylist(), table[column].to_pylist()), dim, cosine
        )

    def distances(self, point):
        differences = self.matrix - point
        return np.sqrt(np.einsum("ij,ij->i", differences, differences))

    def nearest(self, point, k, allowed=lambda key: True):
        """Return the k nearest neighbors as (id, distance) pairs, breaking ties by lower id."""
        distances = self.distances(point)
        sorted_indices = (
            idx
            for idx in np.argsort(np.round(distances, 12), kind="stable")
            if allowed(self.ids[idx])
        )
        return [
            (self.ids[idx], distances[idx]) for idx, _ in zip(sorted_indices, range(k))
        ]


def recall(
    hits, queries, records, k, similarity=False, allowed=None, exclude_self=False
):
    """Compute recall@k for (query, record, rank, score) rows.

    Also asserts that each query's results are complete, sorted and correctly scored.
    """
    hits_by_query = {}
    for query, record, rank, score in hits:
        hits_by_query.setdefault(query, []).append((rank, record, score))
    assert set(hits_by_query) <= set(queries.ids)
    correct = total = 0
    for query, point in zip(queries.ids, queries.matrix):
        distances = records.distances(point)
        mask = np.ones(len(distances), bool) if allowed is None else allowed(query)
        if exclude_self:
            mask[records.place[query]] = False
        query_hits = sorted(hits_by_query.get(query, []))
        indices = [records.place[record] for _, record, _ in query_hits]
        assert [rank for rank, _, _ in query_hits] == list(
            range(1, min(k, mask.sum()) + 1)
        )
        assert len(set(indices)) == len(indices) and mask[indices].all()
        true_scores = (
            1 - distances[indices] ** 2 / 2 if similarity else distances[indices]
        )
        assert np.allclose(
            [score for _, _, score in query_hits], true_scores, rtol=1e-9, atol=1e-9
        )
        sort_keys = [
            (-score if similarity else score, record) for _, record, score in query_hits
        ]
        assert sort_keys == sorted(sort_keys)
        if indices:
            kth_distance = np.partition(distances[mask], len(indices) - 1)[
                len(indices) - 1
            ]
            correct += np.count_nonzero(distances[indices] <= kth_distance + 1e-12)
            total += len(indices)
    return correct / total if total else 1.0


def box_tree(points, leaf_size, node_id=1, members=None):
    """Build a k-d tree using median splits and return its nodes keyed by node id."""
    members = list(range(len(points.ids))) if members is None else members
    if not members:
        return {}
    low = points.matrix[members].min(axis=0)
    high = points.matrix[members].max(axis=0)
    box = {"members": len(members), "low": low.tolist(), "high": high.tolist()}
    if len(members) <= leaf_size:
        return {
            node_id: box
            | {
                "split_position": None,
                "ids": sorted(points.ids[idx] for idx in members),
            }
        }
    split_dim = int(np.argmax(high - low))
    mid = len(members) // 2
    sorted_members = sorted(
        members, key=lambda idx: (points.matrix[idx, split_dim], idx)
    )
    left = box_tree(points, leaf_size, 2 * node_id, sorted_members[:mid])
    right = box_tree(points, leaf_size, 2 * node_id + 1, sorted_members[mid:])
    return (
        {node_id: box | {"split_position": split_dim + 1, "ids": None}} | left | right
    )
