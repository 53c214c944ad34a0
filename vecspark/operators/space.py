"""Decoding, distance computation and scoring for a vector field."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, when

from vecspark.functions import vectors
from vecspark.functions.ids import fingerprint
from vecspark.functions.matrices import (
    ArrowColumn,
    rowwise_dot,
    to_matrix,
    normalize_rows,
)
from vecspark.schema import Field

DISTANCE_METRICS = ("euclidean", "squared_euclidean", "cosine", "angular")


@dataclass(frozen=True)
class Space:
    """A ``dim``-dimensional vector space with a distance metric.

    Every metric ranks records in the same order as the Euclidean distance between *points*: the raw vectors, or
    the L2-normalized vectors for ``cosine`` and ``angular``. Searches sort by ascending *cost*, which is the
    score, negated for cosine similarity. ``decode`` allows binary codes to be used in place of vectors.
    """

    dim: int
    measure: str = "euclidean"
    decode: Callable[[ArrowColumn], np.ndarray] | None = None

    def __post_init__(self) -> None:
        if self.measure not in DISTANCE_METRICS:
            raise ValueError(
                f"Unknown measure {self.measure!r}; expected one of {DISTANCE_METRICS}"
            )

    @classmethod
    def of(cls, field: Field) -> Space:
        return cls(field.dim, field.metric)

    @property
    def ignores_length(self) -> bool:
        return self.measure in ("cosine", "angular")

    @property
    def least_cost(self) -> float:
        """The minimum cost, reached when two points are identical."""
        return -1.0 if self.measure == "cosine" else 0.0

    def usable(self, column: str) -> Column:
        """Return a predicate that is true where the column contains a valid vector for this space."""
        if self.decode:
            return col(column).isNotNull()
        return vectors.is_usable(col(column), self.dim, nonzero=self.ignores_length)

    def identity(self, column: str) -> Column:
        """Return a fingerprint shared by vectors that map to the same point, or null for invalid vectors."""
        canonical = (
            vectors.scale_by_max_abs(col(column))
            if self.ignores_length and not self.decode
            else col(column)
        )
        return when(self.usable(column), fingerprint(canonical))

    def score(self, cost: Column) -> Column:
        """Convert a cost to a distance or similarity score, or null if the record has no valid vector."""
        return when(
            cost < vectors.INFINITY, 0.0 - cost if self.measure == "cosine" else cost
        )

    def cost(self, left: str, right: str) -> Column:
        """Compute the cost between two vector columns, bitwise identical to the cost computed by a search."""

        @arrow_udf("double")
        def pair_cost(a: pa.Array, b: pa.Array) -> pa.Array:
            return pa.array(self.costs(self.points(a), self.points(b)))

        # Mark the UDF nondeterministic so that Spark does not evaluate it twice when filtering on the cost.
        return pair_cost.asNondeterministic()(left, right)

    def points(self, column: ArrowColumn) -> np.ndarray:
        """Convert vectors to a matrix with one point per row. Invalid vectors become all-NaN rows."""
        matrix = (
            self.decode(column)
            if pa.types.is_binary(column.type)
            else to_matrix(column, self.dim)
        )
        if self.ignores_length:
            return normalize_rows(matrix)
        matrix[~np.isfinite(matrix).all(axis=1)] = np.nan
        return matrix

    def costs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute row-wise costs. The cost is infinite if a point is missing and exact for identical points."""
        if self.measure == "cosine":
            cosines = rowwise_dot(left, right) / np.sqrt(
                rowwise_dot(left, left) * rowwise_dot(right, right)
            )
            costs = -np.clip(cosines, -1, 1)
        else:
            differences = left - right
            squared_distances = rowwise_dot(differences, differences)
            costs = (
                squared_distances
                if self.measure == "squared_euclidean"
                else np.sqrt(squared_distances)
            )
        return np.where(np.isnan(costs), np.inf, costs)

    def reach(self, costs: np.ndarray) -> np.ndarray:
        """Convert each cost to a search radius: an upper bound on the distance between points within that cost."""
        if self.measure == "cosine":
            return np.sqrt(2 + 2 * costs + 16 * self.dim * np.finfo(np.float64).eps)
        return np.sqrt(costs) if self.measure == "squared_euclidean" else costs
