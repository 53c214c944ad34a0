"""Conversions between Arrow columns and NumPy matrices, and blockwise matrix operations for executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of entries in a temporary matrix.
MAX_BLOCK_ENTRIES = 1 << 19

# Squared distance assigned to missing points: larger than any real distance, but finite.
SENTINEL_DISTANCE = 1e300

ArrowColumn = pa.Array | pa.ChunkedArray


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(vectors: ArrowColumn, dim: int) -> np.ndarray:
    """Convert a list column to a float64 matrix. Null elements, null lists and wrong-length lists become NaN."""
    vectors = to_contiguous_array(vectors)
    matches_dim = pc.list_value_length(vectors).fill_null(-1).to_numpy() == dim
    if matches_dim.all():
        return (
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .astype(np.float64)
            .reshape(len(vectors), dim)
        )
    matrix = np.full((len(vectors), dim), np.nan)
    matrix[matches_dim] = (
        vectors.filter(matches_dim)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(matches_dim.sum(), dim)
    )
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_ragged_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def to_ragged_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(values)
    )


def to_byte_matrix(codes: ArrowColumn, width: int) -> np.ndarray:
    """Convert a binary column to a matrix with one row of ``width`` bytes per value."""
    if len(codes) == 0:
        return np.empty((0, width), np.uint8)
    fixed_width = to_contiguous_array(codes).cast(pa.binary(width))
    return np.frombuffer(
        fixed_width.buffers()[1],
        np.uint8,
        len(fixed_width) * width,
        fixed_width.offset * width,
    ).reshape(-1, width)


def to_binary(matrix: np.ndarray) -> pa.Array:
    """Pack the bytes of each matrix row into one binary value."""
    buffer = pa.py_buffer(matrix.tobytes())
    fixed_width = pa.Array.from_buffers(
        pa.binary(matrix.shape[1] * matrix.itemsize), len(matrix), [None, buffer]
    )
    return fixed_width.cast(pa.binary())


def factorize(column: ArrowColumn) -> np.ndarray:
    """Encode each distinct value, including null, as a zero-based integer in order of first appearance."""
    return (
        pc.dictionary_encode(to_contiguous_array(column), null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def group_positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct integer with the positions where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    unique_values, group_starts = np.unique(values[order], return_index=True)
    return zip(unique_values.tolist(), np.split(order, group_starts[1:]))


def rank_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each sorted value within its run of equal values."""
    positions = np.arange(len(sorted_values))
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return positions - np.maximum.accumulate(positions * is_run_start)


def iter_row_blocks(num_rows: int, columns: int) -> Iterator[slice]:
    """Yield row slices sized for ``MAX_BLOCK_ENTRIES`` at ``columns`` entries per row, with at least one row each."""
    block_size = max(1, MAX_BLOCK_ENTRIES // max(1, columns))
    return (
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    )


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products. Unlike a matrix product, equal rows always give bitwise-identical results."""
    return np.einsum("ij,ij->i", left, right)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Positive multiples give bitwise-identical results; all-zero rows become NaN."""
    with np.errstate(invalid="ignore"):
        scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt(rowwise_dot(scaled, scaled))[:, None]


def augment_sources(points: np.ndarray) -> np.ndarray:
    """Augment points so that ``augment_sources(a) @ augment_targets(b).T`` estimates pairwise squared distances."""
    return np.column_stack(
        [-2 * points, np.ones(len(points)), rowwise_dot(points, points)]
    )


def augment_targets(points: np.ndarray) -> np.ndarray:
    """Augment points for use with ``augment_sources``. Rows with NaN are ``SENTINEL_DISTANCE`` from every source."""
    targets = np.column_stack(
        [points, rowwise_dot(points, points), np.ones(len(points))]
    )
    is_missing = ~np.isfinite(targets[:, -2])
    targets[is_missing] = 0
    targets[is_missing, -2] = SENTINEL_DISTANCE
    return targets


def add_error_margin(squared_distances: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Pad each source's squared distance by a margin that exceeds the rounding error of the matrix product."""
    relative_error = 16 * sources.shape[1] * np.finfo(np.float64).eps
    return squared_distances + relative_error * (
        np.abs(squared_distances) + sources[:, -1]
    )


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray, k: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact distances of each point's ``k`` nearest centres, breaking ties by lowest index."""
    k = min(k, len(centres))
    nearest_indices = np.empty((len(points), k), np.int64)
    distances = np.empty((len(points), k))
    targets = augment_targets(centres)
    for block in iter_row_blocks(len(points) if k else 0, len(centres)):
        sources = augment_sources(points[block])
        estimates = sources @ targets.T
        kth_estimate = (
            estimates.min(axis=1)
            if k == 1
            else np.partition(estimates, k - 1)[:, k - 1]
        )
        point_indices, centre_indices = find_nonzero(
            estimates <= add_error_margin(kth_estimate, sources)[:, None]
        )
        exact_distances = np.empty(len(point_indices))
        for chunk in iter_row_blocks(len(point_indices), points.shape[1]):
            differences = (
                points[block][point_indices[chunk]] - centres[centre_indices[chunk]]
            )
            exact_distances[chunk] = np.sqrt(rowwise_dot(differences, differences))
        if len(point_indices) > len(sources):
            top_k = np.lexsort((exact_distances, point_indices))[
                rank_within_runs(point_indices) < k
            ]
            centre_indices = centre_indices[top_k]
            exact_distances = exact_distances[top_k]
        nearest_indices[block], distances[block] = centre_indices.reshape(
            -1, k
        ), exact_distances.reshape(-1, k)
    return nearest_indices, distances


def group_by_proximity(
    centres: np.ndarray, sizes: np.ndarray, max_group_size: int
) -> list[np.ndarray]:
    """Group the indices of nearby centres. A group's ``sizes`` sum to at most ``max_group_size`` unless it has one centre."""
    groups, stack = [], [np.arange(len(centres))]
    while stack:
        indices = stack.pop()
        if len(indices) > 1 and sizes[indices].sum() > max_group_size:
            is_above = _split_two_means(centres[indices])
            stack += [indices[is_above], indices[~is_above]]
        elif (
            groups and sizes[groups[-1]].sum() + sizes[indices].sum() <= max_group_size
        ):
            groups[-1] = np.append(groups[-1], indices)
        else:
            groups.append(indices)
    return groups


def _split_two_means(points: np.ndarray, max_iterations: int = 10) -> np.ndarray:
    """Return a 2-means cluster mask, seeded by a median split on the highest-variance dimension. Neither cluster is empty."""
    is_above = np.zeros(len(points), bool)
    is_above[
        np.argsort(points[:, points.var(axis=0).argmax()], kind="stable")[
            len(points) // 2 :
        ]
    ] = True
    for _ in range(max_iterations):
        upper_centre = points[is_above].mean(axis=0)
        lower_centre = points[~is_above].mean(axis=0)
        is_nearer_upper = (points - (upper_centre + lower_centre) / 2) @ (
            upper_centre - lower_centre
        ) > 0
        if (
            is_nearer_upper.all()
            or not is_nearer_upper.any()
            or (is_nearer_upper == is_above).all()
        ):
            break
        is_above = is_nearer_upper
    return is_above


def find_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of true entries. Much faster than ``np.nonzero`` for sparse masks."""
    return np.divmod(np.flatnonzero(mask), max(1, mask.shape[1]))
