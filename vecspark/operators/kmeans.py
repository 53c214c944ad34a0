"""Distributed k-means over a whole collection, for cell centroids and product quantization codebooks.

Centroids are initialized from a bounded sample, then refined with Lloyd iterations over all records until they
converge. Each iteration is a single scan that returns only per-cluster sums.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from vecspark.functions.matrices import (
    find_nearest_centres,
    rowwise_dot,
    to_binary,
    to_list_array,
    to_matrix,
    factorize,
)
from vecspark.operators.space import Space
from vecspark.plans.bounded import sum_over_batches, training_sample
from vecspark.plans.ranking import top_n_per_group
from vecspark.plans.shared import checkpoint

_log = logging.getLogger(__name__)

_SAMPLE_PER_CLUSTER = 32
_MIN_SAMPLE = 8192
_SAMPLE_PASSES = 12

# Iterations over a sample run as Spark jobs when they need more point-centroid comparisons than this.
MAX_LOCAL_COMPARISONS = 20_000_000


def train_centroids(
    records: DataFrame,
    rows: int,
    space: Space,
    clusters: int,
    slices: int = 1,
    tolerance: float = 0.005,
    max_passes: int = 1000,
    seed: int = 0,
    start: list[np.ndarray] | None = None,
) -> list[np.ndarray]:
    """Train centroids for each of ``slices`` equal-width subspaces, given at most ``rows`` usable records.

    Each subspace gets ``clusters`` non-empty clusters, or one per distinct value if there are fewer.
    Training converges when moving the centroids to their cluster means would reduce the squared error by a fraction
    of at most ``tolerance``. Raises RuntimeError if that takes more than ``max_passes`` iterations. If ``start`` is
    given, training resumes from those centroids.
    """
    if clusters < 1 or space.dim % slices:
        raise ValueError(
            f"Cannot learn {clusters} centres for {slices} equal slices of {space.dim} numbers"
        )
    records, codebooks = records.select("record_id", "vector"), start
    if codebooks is None:
        sample = training_sample(
            records,
            ["record_id"],
            rows,
            max(_MIN_SAMPLE, _SAMPLE_PER_CLUSTER * clusters),
            seed,
        )
        subspaces = np.hsplit(space.points(sample["vector"]), slices)
        codebooks = [
            fit_kmeans_on_sample(
                subvectors, clusters, tolerance / 2, records.sparkSession
            )
            for subvectors in subspaces
        ]
    if not len(codebooks[0]):
        return codebooks
    for _ in range(max_passes):
        sums = _distributed_residual_sums(records, space, codebooks, clusters)
        sums = [
            codebook_sums[: len(codebook)]
            for codebook, codebook_sums in zip(codebooks, sums)
        ]
        codebooks = [
            codebook[codebook_sums[:, 0] > 0]
            for codebook, codebook_sums in zip(codebooks, sums)
        ]
        steps = [
            _lloyd_step(codebook_sums[codebook_sums[:, 0] > 0])
            for codebook_sums in sums
        ]
        gain = sum(step.gain for step in steps)
        error = sum(step.error for step in steps)
        _log.info(
            "K-means pass: squared error %g, of which moving the centres saves %g",
            error,
            gain,
        )
        missing_counts = [
            clusters - len(codebook) if step.error > 0 else 0
            for codebook, step in zip(codebooks, steps)
        ]
        if any(missing_counts):
            codebooks = [
                np.vstack(pair)
                for pair in zip(
                    codebooks,
                    _find_farthest_points(records, space, codebooks, missing_counts),
                )
            ]
        elif gain > tolerance * error:
            codebooks = [
                codebook + step.shift for codebook, step in zip(codebooks, steps)
            ]
        else:
            return codebooks
    raise RuntimeError(
        f"The centres did not settle within {max_passes} passes; allow more, or a higher tolerance"
    )


def fit_kmeans_on_sample(
    points: np.ndarray,
    clusters: int,
    tolerance: float = 0.005,
    spark: SparkSession | None = None,
) -> np.ndarray:
    """Fit centroids to a bounded, randomly ordered sample, initializing from its first distinct points.

    The algorithm is the same for every sample size. If ``spark`` is given, expensive iterations run as Spark jobs.
    """
    points = points + 0.0
    _, first_indices = np.unique(factorize(to_binary(points)), return_index=True)
    centres = points[first_indices[:clusters]]
    should_distribute = (
        spark is not None and len(points) * len(centres) > MAX_LOCAL_COMPARISONS
    )
    compute_sums = (
        _make_distributed_sum_fn(spark, points)
        if should_distribute
        else partial(_residual_sums, points)
    )
    for _ in range(_SAMPLE_PASSES):
        step = _lloyd_step(compute_sums(centres))
        centres = centres + step.shift
        if step.gain <= tolerance * step.error:
            break
    return centres


def _make_distributed_sum_fn(
    spark: SparkSession, points: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    points_df = spark.createDataFrame(pa.table({"vector": to_list_array(points)}))
    repartitioned = checkpoint(
        points_df.repartition(spark.sparkContext.defaultParallelism, "vector")
    )
    return lambda centres: _distributed_residual_sums(
        repartitioned, Space(points.shape[1]), [centres], len(centres)
    )[0]


def _residual_sums(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each cluster's point count, squared error and sum of residuals."""
    assignments, distances = (
        values.ravel() for values in find_nearest_centres(points, centres)
    )
    terms = np.column_stack(
        [np.ones(len(assignments)), distances**2, points - centres[assignments]]
    )
    return np.column_stack(
        [np.bincount(assignments, term, len(centres)) for term in terms.T]
    )


class _LloydStep(NamedTuple):
    """Each centroid's shift to its cluster mean, the resulting drop in squared error, and the error before it."""

    shift: np.ndarray
    gain: float
    error: float


def _lloyd_step(sums: np.ndarray) -> _LloydStep:
    counts = sums[:, :1]
    errors = sums[:, 1]
    residuals = sums[:, 2:]
    shift = residuals / np.maximum(counts, 1)
    return _LloydStep(shift, rowwise_dot(shift, residuals).sum(), errors.sum())


def _distributed_residual_sums(
    records: DataFrame, space: Space, codebooks: list[np.ndarray], clusters: int
) -> np.ndarray:
    shape = (len(codebooks), clusters, 2 + space.dim // len(codebooks))

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros(shape)
        for codebook_sums, codebook, subvectors in zip(
            sums, codebooks, np.hsplit(space.points(batch["vector"]), len(codebooks))
        ):
            codebook_sums[: len(codebook)] = _residual_sums(subvectors, codebook)
        return sums

    return sum_over_batches(records.select("vector"), aggregate_batch, shape)


def _find_farthest_points(
    records: DataFrame, space: Space, codebooks: list[np.ndarray], counts: list[int]
) -> list[np.ndarray]:
    """For each subspace, return the requested number of distinct subvectors farthest from their nearest centroid."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, subvectors in enumerate(
                np.hsplit(space.points(batch["vector"]) + 0.0, len(codebooks))
            ):
                subvectors = (
                    np.unique(subvectors, axis=0) if counts[index] else subvectors[:0]
                )
                distances = find_nearest_centres(subvectors, codebooks[index])[
                    1
                ].ravel()
                farthest = np.argsort(-distances, kind="stable")[
                    : min(counts[index], np.count_nonzero(distances))
                ]
                columns = [
                    np.full(len(farthest), index),
                    distances[farthest],
                    to_list_array(subvectors[farthest]),
                ]
                yield pa.record_batch(columns, ["slice", "distance", "point"])

    candidates = records.select("vector").mapInArrow(
        find_candidates, "slice long, distance double, point array<double>"
    )
    farthest = top_n_per_group(
        candidates.distinct(), ["slice"], [desc("distance"), "point"], max(counts)
    )
    farthest = farthest.toArrow().sort_by("rank")
    points = to_matrix(farthest["point"], space.dim // len(codebooks))
    return [
        points[farthest["slice"].to_numpy() == index][:count]
        for index, count in enumerate(counts)
    ]
