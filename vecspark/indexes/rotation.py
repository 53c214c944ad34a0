"""Optimized product quantization: learn a rotation that reduces quantization error (Ge, He, Ke and Sun, 2013).

Training starts from the better of two rotations: the identity, or the principal axes allocated to subspaces so that
variance is roughly balanced. It then alternates between optimizing the rotation for the codewords and optimizing the
codewords for the rotated points. One scan computes the sums for both, and neither step increases the error.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from vecspark.functions.matrices import find_nearest_centres
from vecspark.indexes.codecs import PrincipalAxes, ProductCodec, RotatedCodec, rotate
from vecspark.indexes.stored import select_indexable_records
from vecspark.operators.space import Space
from vecspark.plans.bounded import sum_over_batches
from vecspark.plans.shared import run_concurrently

_log = logging.getLogger(__name__)


@dataclass(frozen=True, kw_only=True, eq=False)
class _RotatedSpace(Space):
    """A vector space that applies a rotation to the points of a ``base`` space."""

    base: Space
    rotation: np.ndarray

    def usable(self, column: str) -> Column:
        return self.base.usable(column)

    def points(self, column: pa.Array) -> np.ndarray:
        return rotate(self.base.points(column), self.rotation)


class _FitState(NamedTuple):
    """A model and its statistics per subspace and codeword: point count, squared error and sum of unrotated points."""

    rotation: np.ndarray
    books: list[np.ndarray]
    sums: np.ndarray

    @property
    def error(self) -> float:
        return self.sums[:, :, 1].sum()


def train_rotated_codec(
    records: DataFrame,
    space: Space,
    baseline: ProductCodec,
    max_iter: int = 3,
    tolerance: float = 0.015,
    seed: int = 0,
) -> RotatedCodec:
    """Train a rotated codec with the code length of ``baseline`` (trained on the same records) and no higher error.

    Runs up to ``max_iter`` iterations, stopping early when the relative error reduction falls below ``tolerance``.
    """
    num_subspaces = len(baseline.codewords)
    vectors = select_indexable_records(records, space).select("vector")

    def train_codebooks(
        rotation: np.ndarray, initial_books: list[np.ndarray] | None = None
    ) -> ProductCodec:
        rotated_space = _RotatedSpace(space.dim, base=space, rotation=rotation)
        return ProductCodec.train(
            records, rotated_space, num_subspaces, tolerance, seed, initial_books
        )

    def init_from_pca() -> _FitState:
        rotation = _balance_axes(
            PrincipalAxes.train(records, space, space.dim), num_subspaces
        )
        return _compute_fit(vectors, space, rotation, train_codebooks(rotation).books)

    initializers = [
        partial(_compute_fit, vectors, space, np.eye(space.dim), baseline.books),
        init_from_pca,
    ]
    fit = min(
        run_concurrently(records.sparkSession, initializers),
        key=lambda candidate: candidate.error,
    )
    if not fit.error:
        return RotatedCodec.of(fit.rotation, ProductCodec.of(fit.books))
    for _ in range(max_iter):
        previous_error = fit.error
        fit = _compute_fit(vectors, space, *_update_rotation_and_codebooks(fit))
        _log.info(
            "Rotation step: squared error from %g to %g", previous_error, fit.error
        )
        if previous_error - fit.error < tolerance * previous_error:
            break
    return RotatedCodec.of(fit.rotation, train_codebooks(fit.rotation, fit.books))


def _balance_axes(pca: PrincipalAxes, num_subspaces: int) -> np.ndarray:
    """Assign each axis, by descending variance, to the non-full subspace with the smallest product of variances."""
    variance_floor = max(
        pca.variances[-1], 1e-12 * pca.variances[0], np.finfo(float).tiny
    )
    subspace_axes = [[] for _ in range(num_subspaces)]
    loads = np.zeros(num_subspaces)
    for axis, variance in zip(pca.axes, pca.variances):
        target = loads.argmin()
        subspace_axes[target].append(axis)
        loads[target] += (
            np.log1p(variance / variance_floor)
            if len(subspace_axes[target]) * num_subspaces < len(axis)
            else np.inf
        )
    return np.vstack(subspace_axes)


def _compute_fit(
    vectors: DataFrame, space: Space, rotation: np.ndarray, books: list[np.ndarray]
) -> _FitState:
    shape = len(books), max(map(len, books)), 2 + space.dim

    def summarize(batch: pa.RecordBatch) -> np.ndarray:
        points = space.points(batch["vector"])
        sums = np.zeros(shape)
        columns = np.ascontiguousarray(points.T)
        for book_sums, book, subvectors in zip(
            sums, books, np.hsplit(rotate(points, rotation), len(books))
        ):
            codes, distances = (
                values.ravel() for values in find_nearest_centres(subvectors, book)
            )
            book_sums += np.column_stack(
                [
                    np.bincount(codes, weights, len(book_sums))
                    for weights in (None, distances**2, *columns)
                ]
            )
        return sums

    return _FitState(rotation, books, sum_over_batches(vectors, summarize, shape))


def _update_rotation_and_codebooks(
    fit: _FitState,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Solve the orthogonal Procrustes problem for the current codes, then set each codeword to its cluster mean."""
    cross_covariance = np.vstack(
        [book.T @ sums[: len(book), 2:] for book, sums in zip(fit.books, fit.sums)]
    )
    u, _, vt = np.linalg.svd(cross_covariance)
    rotation = u @ vt
    nonempty_sums = [sums[sums[:, 0] > 0] for sums in fit.sums]
    return rotation, [
        sums[:, 2:] / sums[:, :1] @ rows.T
        for sums, rows in zip(nonempty_sums, np.vsplit(rotation, len(nonempty_sums)))
    ]
