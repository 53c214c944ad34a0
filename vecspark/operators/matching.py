"""Match equal records, comparing vectors within a tolerance.

Approximate equality is not transitive, so rounding cannot produce a join key. Instead, vectors are bucketed on a
grid scaled to the tolerance. Rows on one side are assigned to their own grid cell, and rows on the other are
replicated to every cell that could contain a close vector (at most 16). There are no false negatives.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnan,
    lit,
)

from vecspark.functions.ids import fingerprint
from vecspark.functions.matrices import (
    group_positions_by_value,
    to_ragged_list_array,
    iter_row_blocks,
    to_matrix,
    to_contiguous_array,
)
from vecspark.functions.predicates import all_of
from vecspark.functions.vectors import (
    ABSOLUTE_TOLERANCE,
    RELATIVE_TOLERANCE,
    dimension,
    has_no_null_or_nan,
)
from vecspark.plans.buckets import BucketMatches, map_buckets
from vecspark.plans.shared import checkpoint_with_metrics
from vecspark.schema import Field

_GRID_AXES = 4
# Grid cell width, as a multiple of the maximum per-axis difference between close vectors.
_CELL_WIDTH = 16


def count_equal(
    rows: DataFrame,
    others: DataFrame,
    fields: Sequence[Field],
    eligible: Column | None = None,
    tolerance_of_rows: bool = False,
) -> DataFrame:
    """Count the ``matches`` in ``others`` for each ``row_id`` in ``rows``; ``first_match`` is the lowest matching id.

    Both DataFrames need a unique integer ``row_id`` and all ``fields``. Null equals null and NaN equals nothing.
    Vectors match if they have the same length and all elements are close. The tolerance is relative to the
    elements of ``others``, or to those of ``rows`` if ``tolerance_of_rows`` is set. Rows on either side that fail
    the ``eligible`` predicate never match.
    """
    eligible = lit(True) if eligible is None else eligible
    probes = _comparable(rows.filter(eligible), fields).withColumn(
        "grid", explode(_grid_cells(reach=1.01))
    )
    distinct_others = (
        _comparable(others.filter(eligible), fields)
        .withColumn("grid", explode(_grid_cells(reach=0)))
        .groupBy("exact_part", "grid", "elements")
        .agg(count("*").alias("copies"), F.min("row_id").alias("first_id"))
    )

    def count_matches(
        left: pa.Table, bucket_matches: BucketMatches
    ) -> Iterator[pa.RecordBatch]:
        left_elements = _ElementVectors(left)
        matches = np.zeros(left.num_rows, np.int64)
        min_ids = np.full(left.num_rows, np.iinfo(np.int64).max)
        for right, buckets in bucket_matches:
            right_elements = _ElementVectors(right)
            counts = right["copies"].to_numpy()
            ids = right["first_id"].to_numpy()
            for left_rows, right_rows in buckets:
                right_rows = right_rows[np.argsort(ids[right_rows])]
                right_matrix = right_elements.matrix(right_rows)
                for block in iter_row_blocks(len(left_rows), len(right_rows) // 8):
                    block_rows = left_rows[block]
                    is_close = _pairwise_is_close(
                        left_elements.matrix(block_rows),
                        right_matrix,
                        tolerance_of_rows,
                    )
                    matches[block_rows] += is_close @ counts[right_rows]
                    block_min_ids = np.where(
                        is_close.any(axis=1),
                        ids[right_rows[is_close.argmax(axis=1)]],
                        min_ids[block_rows],
                    )
                    min_ids[block_rows] = np.minimum(min_ids[block_rows], block_min_ids)
        result = pa.record_batch(
            [to_contiguous_array(left["row_id"]), matches, min_ids],
            ["row_id", "matches", "first_match"],
        )
        yield result.filter(matches > 0)

    schema = "row_id long, matches long, first_match long"
    partial_counts = map_buckets(
        checkpoint_with_metrics(probes),
        distinct_others,
        ["exact_part", "grid"],
        count_matches,
        schema,
    )
    zero_counts = rows.select(
        "row_id", lit(0).alias("matches"), lit(None).alias("first_match")
    )
    aggregations = [
        F.sum("matches").alias("matches"),
        F.min("first_match").alias("first_match"),
    ]
    return partial_counts.union(zero_counts).groupBy("row_id").agg(*aggregations)


def _comparable(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Drop rows that can never match; project the rest to an exact-match hash and concatenated vector elements."""
    exact_columns, elements, predicates = [], [], []
    for field in fields:
        column = col(field.name)
        if field.is_vector:
            elements.append(coalesce(column, array()))
            predicates.append(column.isNull() | has_no_null_or_nan(column))
            column = dimension(column)
        elif field.kind == "float":
            predicates.append(~isnan(column))
        exact_columns.append(column)
    return rows.filter(all_of(predicates)).select(
        col("row_id").cast("long"),
        fingerprint(*exact_columns).alias("exact_part"),
        concat(array().cast("array<float>"), *elements).alias("elements"),
    )


def _grid_cells(reach: float) -> Column:
    """Return the hashes of the grid cells within ``reach`` times the tolerance of each row's elements."""

    @arrow_udf("array<long>")
    def grid_cells(elements: pa.Array) -> pa.Array:
        position = np.empty((len(elements), _GRID_AXES))
        for length, rows in group_positions_by_value(
            pc.list_value_length(elements).to_numpy()
        ):
            position[rows] = _grid_position(to_matrix(elements.take(rows), length))
        low, high = (
            np.floor(position + sign * reach / _CELL_WIDTH).astype(np.int64)
            for sign in (-1, 1)
        )
        offsets = np.array(list(itertools.product((0, 1), repeat=_GRID_AXES)))
        in_range = (offsets[None] <= (high - low)[:, None]).all(axis=2)
        hash_multipliers = (
            np.random.default_rng(0).integers(1 << 62, size=_GRID_AXES) | 1
        )
        return to_ragged_list_array(
            in_range.sum(axis=1),
            ((low @ hash_multipliers)[:, None] + offsets @ hash_multipliers)[in_range],
        )

    return grid_cells("elements")


def _grid_position(matrix: np.ndarray) -> np.ndarray:
    """Return grid coordinates in cell widths, using a log scale on which close values differ by at most 1."""
    magnitudes = np.minimum(np.abs(matrix), 1e300)
    scaled = (
        np.sign(matrix)
        * np.log1p(magnitudes * (RELATIVE_TOLERANCE / ABSOLUTE_TOLERANCE))
        / RELATIVE_TOLERANCE
    )
    # Each element contributes to one axis with its own weight, so permutations of a vector get different positions.
    length = matrix.shape[1]
    weights = np.zeros((length, _GRID_AXES))
    weights[np.arange(length), np.arange(length) % _GRID_AXES] = np.random.default_rng(
        0
    ).uniform(0.5, 1, length)
    return scaled @ (weights / np.maximum(weights.sum(axis=0), 0.5) / _CELL_WIDTH) + 0.5


class _ElementVectors:
    """NumPy accessor for a table's ``elements`` column. All vectors in a bucket have the same length."""

    def __init__(self, table: pa.Table) -> None:
        list_array = to_contiguous_array(table["elements"])
        self.offsets = list_array.offsets.to_numpy()
        self.values = list_array.values.to_numpy(zero_copy_only=False)

    def matrix(self, rows: np.ndarray) -> np.ndarray:
        length = self.offsets[rows[0] + 1] - self.offsets[rows[0]]
        return self.values[self.offsets[rows, None] + np.arange(length)].astype(
            np.float64
        )


def _pairwise_is_close(
    left: np.ndarray, right: np.ndarray, relative_to_left: bool
) -> np.ndarray:
    """Return a boolean matrix marking the pairs of ``left`` and ``right`` vectors that are equal within tolerance."""

    def elements_close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        tolerance = ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * np.abs(
            a if relative_to_left else b
        )
        with np.errstate(invalid="ignore"):
            return (np.abs(a - b) <= np.where(np.isinf(tolerance), -1, tolerance)) | (
                a == b
            )

    if len(left) * len(right) <= 1024:
        return elements_close(left[:, None], right[None]).all(axis=2)
    # In a dense cell each dimension has low cardinality, so compare distinct values and AND the results as bitmasks.
    bitmask = np.packbits(np.ones((len(left), len(right)), bool), axis=1)
    for left_values, right_values in zip(left.T, right.T):
        a, left_inverse = np.unique(left_values, return_inverse=True)
        b, right_inverse = np.unique(right_values, return_inverse=True)
        bitmask &= np.packbits(
            elements_close(a[:, None], b).take(right_inverse, axis=1), axis=1
        )[left_inverse]
    return np.unpackbits(bitmask, axis=1, count=len(right)).view(bool)
