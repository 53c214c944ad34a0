"""The only operations that collect rows to the driver. Each has a size limit that is independent of the input size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

# Maximum number of tasks for a scan that emits one partial result per task. This bounds the size of the merge.
MAX_PARTIAL_RESULTS = 20_000

_HASH_RANGE = 1 << 53


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect the DataFrame as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def hash_fraction(seed: int, *keys: str | Column) -> Column:
    """Hash the seed and keys to a deterministic value in [0, 1), independent of partitioning and row order."""
    return pmod(xxhash64(lit(seed), *keys), lit(_HASH_RANGE)) / float(_HASH_RANGE)


def training_sample(
    df: DataFrame, keys: Sequence[str], estimated_rows: int, sample_size: int, seed: int
) -> pa.Table:
    """Collect a deterministic uniform sample of at most ``sample_size`` rows, in pseudorandom order.

    ``estimated_rows`` must be an upper bound on the row count. The DataFrame is counted only if the estimate
    turns out to be far too high.
    """

    def collect_sample(num_rows: int) -> pa.Table:
        sample_hash = hash_fraction(seed, *keys)
        return (
            df.filter(sample_hash < 1.25 * sample_size / max(num_rows, 1))
            .orderBy(sample_hash, *keys)
            .limit(sample_size)
            .toArrow()
        )

    sample = collect_sample(estimated_rows)
    return (
        collect_sample(df.count())
        if 2 * sample.num_rows < sample_size < estimated_rows
        else sample
    )


def sum_over_batches(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``aggregate_batch`` to each record batch and sum the resulting arrays, all of the given ``shape``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(map(aggregate_batch, batches), np.zeros(shape)).ravel()
        positions = np.flatnonzero(total)
        yield pa.record_batch({"position": positions, "value": total[positions]})

    sums = (
        df.coalesce(MAX_PARTIAL_RESULTS)
        .mapInArrow(compute_partial_sums, "position long, value double")
        .groupBy("position")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    result = np.zeros(shape)
    result.flat[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return result
