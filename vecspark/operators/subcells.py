"""Second-level partitioning for joins and indexes where the centroids that fit on an executor leave oversized cells.

Each first-level cell gets its own centroids. They are fitted in tasks and stored in a table with one row per cell,
which is shuffle-joined with that cell's records and queries. Subcells do not change search results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, xxhash64

from vecspark.functions.matrices import iter_row_blocks, to_list_array
from vecspark.operators.bucket_search import Search
from vecspark.operators.cells import (
    SAMPLES_PER_CELL,
    Cells,
    ProbeSelector,
    Probes,
    collect_probes,
    max_cells,
)
from vecspark.operators.kmeans import fit_kmeans_on_sample
from vecspark.operators.outwards import (
    replicate_to_blocks,
    make_probe_selector,
    run_expanding_search,
)
from vecspark.operators.space import Space
from vecspark.plans.bounded import hash_fraction
from vecspark.plans.buckets import BucketMatches, buckets_per_tile, map_buckets
from vecspark.plans.shared import CheckpointedFrame, checkpoint, checkpoint_with_metrics
from vecspark.plans.skew import join_null_safe

SUBCELL = "_subcell"


@dataclass(frozen=True)
class Subcells:
    """Subcell centroids (``centres``) for each bucket of records, grouped by ``keys``.

    In a ``stored`` index, subcell labels differ across buckets so that scans can prune on the label alone.
    """

    space: Space
    keys: tuple[str, ...]
    centres: CheckpointedFrame
    block_cells: int = 1
    stored: bool = False

    @classmethod
    def fit(
        cls,
        records: DataFrame,
        space: Space,
        keys: Sequence[str],
        rows_per_cell: int,
        seed: int,
    ) -> Subcells:
        sample_hash = hash_fraction(seed + 1, "record_id")
        bucket_sizes = checkpoint_with_metrics(
            records.groupBy(*keys).agg(count("*").alias("_size"))
        )
        candidates = records.filter(
            (sample_hash < SAMPLES_PER_CELL / rows_per_cell) & space.usable("vector")
        )
        # The second filter caps the sample size per bucket, regardless of how large the bucket is.
        sample = join_null_safe(candidates, bucket_sizes.for_join(), keys)
        sample = sample.filter(
            sample_hash < SAMPLES_PER_CELL * max_cells(space.dim) / col("_size")
        )
        # Add a null-vector placeholder row per bucket so that buckets with an empty sample still get a centroid.
        sample = sample.select(*keys, "vector", sample_hash.alias("_draw"))
        sample = sample.unionByName(
            bucket_sizes.frame.drop("_size"), allowMissingColumns=True
        )

        def fit_bucket(table: pa.Table) -> pa.Table:
            points = space.points(table.sort_by("_draw")["vector"].drop_null())
            num_centroids = len(points) // SAMPLES_PER_CELL
            centroids = (
                fit_kmeans_on_sample(points, num_centroids)
                if num_centroids > 1
                else np.zeros(space.dim)
            )
            return (
                table.select(keys)
                .slice(0, 1)
                .append_column("_centres", to_list_array(centroids.reshape(1, -1)))
            )

        schema = sample.select(
            *keys, lit(None).cast("array<double>").alias("_centres")
        ).schema
        centroids = checkpoint_with_metrics(
            sample.groupBy(*keys).applyInArrow(fit_bucket, schema),
            numbers=F.max(size("_centres")),
        )
        return cls(space, tuple(keys), centroids, buckets_per_tile(rows_per_cell))

    def assign(self, records: DataFrame) -> DataFrame:
        """Assign each record to its nearest subcell and checkpoint. Invalid vectors get an arbitrary subcell."""

        def select_nearest(cells: Cells, points: np.ndarray, _: np.ndarray) -> Probes:
            return cells.visits(cells.nearest(np.nan_to_num(points), 1))

        return checkpoint(self._place(records, "vector", select_nearest))

    def search(self, spec: Search, probes: DataFrame, records: DataFrame) -> DataFrame:
        """Search the candidate subcells and return an unranked superset of the top hits for each bucket probe."""
        equality_columns = tuple(dict.fromkeys([*spec.scope.same, *self.keys]))
        spec = replace(spec, scope=replace(spec.scope, same=equality_columns))
        records = replicate_to_blocks(records, SUBCELL, self.block_cells)

        def probe_subcells(
            queries: DataFrame, num_probed: int, probe_limit: int
        ) -> DataFrame:
            routed_queries = self._place(
                queries,
                "query_vector",
                make_probe_selector(
                    self.space, num_probed, probe_limit, self.block_cells
                ),
            )
            return spec.in_buckets(
                routed_queries, records, SUBCELL, thinned=not self.stored
            )

        max_subcells = (self.centres.metrics["numbers"] or 0) // self.space.dim
        return run_expanding_search(checkpoint(probes), probe_subcells, max_subcells)

    def _place(
        self,
        materialized_df: DataFrame,
        vector_column: str,
        select_probes: ProbeSelector,
    ) -> DataFrame:
        """Emit one copy of each row for every subcell returned by ``select_probes``."""
        space = self.space
        has_bounds = vector_column == "query_vector"

        def route_to_subcells(
            centroids: pa.Table, matches: BucketMatches
        ) -> Iterator[pa.RecordBatch]:
            for rows, buckets in matches:
                bucket_cells = (
                    (
                        Cells.around(
                            centroids["_centres"][centroid_row]
                            .values.to_numpy()
                            .reshape(-1, space.dim)
                        ),
                        member_indices,
                    )
                    for (centroid_row,), member_indices in buckets
                )
                bounds = (
                    rows["bound"].to_numpy()
                    if has_bounds
                    else np.full(rows.num_rows, np.inf)
                )
                row_indices, labels = collect_probes(
                    bucket_cells,
                    space.points(rows[vector_column]),
                    bounds,
                    select_probes,
                )
                for block in iter_row_blocks(len(row_indices), space.dim):
                    yield from rows.take(row_indices[block]).append_column(
                        SUBCELL, pa.array(labels[block])
                    ).to_batches()

        schema = materialized_df.withColumn(SUBCELL, lit(0).cast("long")).schema
        routed = map_buckets(
            self.centres,
            materialized_df,
            self.keys,
            route_to_subcells,
            schema,
            right_is_stored=True,
        )
        return (
            routed.withColumn(SUBCELL, xxhash64(*self.keys, SUBCELL))
            if self.stored
            else routed
        )
