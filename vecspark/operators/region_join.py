"""Spatially partitioned join that compares each query only with nearby records."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, lit

from vecspark.functions.matrices import group_positions_by_value, find_nearest_centres
from vecspark.operators.bucket_search import Search
from vecspark.operators.cells import SAMPLES_PER_CELL, Cells, max_cells
from vecspark.operators.kmeans import fit_kmeans_on_sample
from vecspark.operators.outwards import make_probe_selector, run_expanding_search
from vecspark.operators.regions import BUNDLE, BUNDLES, Regions
from vecspark.operators.subcells import Subcells
from vecspark.plans.bounded import training_sample
from vecspark.plans.buckets import (
    PrepartitionedBundles,
    build_in_filter,
    rows_per_bundle,
)
from vecspark.plans.shared import (
    CheckpointedFrame,
    checkpoint,
    checkpoint_with_metrics,
    union_all,
)
from vecspark.plans.skew import join_null_safe

ROWS_PER_CELL = 1024

# Split cells into subcells when their average size exceeds ROWS_PER_CELL by more than this factor.
MAX_CELL_SIZE_FACTOR = 16

_MAX_SAMPLED_DUPLICATES = 4

# Bundles must end on cell boundaries, so target only this fraction of a tile to leave headroom.
_BUNDLE_FILL_FACTOR = 2 / 3


def choose_cell_count(num_rows: int, dim: int) -> int:
    """Target ``ROWS_PER_CELL`` rows per cell, clamping the count to balance cell lookup and search costs."""
    balanced_count = np.clip(
        num_rows / ROWS_PER_CELL, math.sqrt(num_rows) / 4, math.sqrt(num_rows) * 4
    )
    return int(np.clip(balanced_count, 1, max_cells(dim)))


def needs_subcells(num_rows: int, num_cells: int) -> bool:
    return num_rows > num_cells * ROWS_PER_CELL * MAX_CELL_SIZE_FACTOR


@dataclass(frozen=True)
class RegionJoin:
    """A search over ``records`` partitioned into ``regions``.

    If ``thinned`` is set, the records are checkpointed and excess duplicates have been removed. Without
    ``subcells``, duplicates were removed only from ``thinned_cells``.
    """

    search: Search
    regions: Regions
    records: DataFrame
    thinned: bool = False
    subcells: Subcells | None = None
    thinned_cells: tuple[int, ...] = ()

    @classmethod
    def divide(
        cls, spec: Search, records: DataFrame, k: int, seed: int = 0, prefix: str = "_"
    ) -> RegionJoin:
        """Fit regions and assign each record to a cell, for searches returning at most ``k`` hits."""
        regions = Regions(spec.space, {}, spec.scope.same, prefix)
        usable_records = records.filter(spec.space.usable("vector")).select(
            "record_id", "vector", regions.group_key()
        )
        num_rows = usable_records.count()
        num_cells = choose_cell_count(num_rows, spec.space.dim)
        sample = training_sample(
            usable_records,
            ["record_id", "group_key"],
            num_rows,
            SAMPLES_PER_CELL * num_cells,
            seed,
        )
        regions, cells_with_duplicates = _fit_regions(
            regions, sample, records.sparkSession
        )

        # Records without a usable vector can go in any cell: a query that needs them is unbounded and probes all cells.
        records = checkpoint(
            regions.assign(records).fillna(
                0, [regions.cell_column, regions.distance_column]
            )
        )
        if needs_subcells(num_rows, num_cells):
            records = checkpoint(spec.without_spare_copies(records, k))
            subcells = Subcells.fit(
                records,
                spec.space,
                [*regions.group, regions.cell_column],
                ROWS_PER_CELL,
                seed,
            )
            return cls(
                spec,
                regions.measured(records),
                subcells.assign(records),
                thinned=True,
                subcells=subcells,
            )
        records = _drop_excess_duplicates(
            spec, records, regions.cell_column, cells_with_duplicates, k
        )
        return cls(
            spec,
            regions.measured(records),
            records,
            thinned=True,
            thinned_cells=tuple(cells_with_duplicates),
        )

    def search_cells(self, probes: DataFrame) -> DataFrame:
        """Return unranked hits, given one row per query and probed cell."""
        if self.subcells:
            return self.subcells.search(self.search, probes, self.records)
        return self.search.in_buckets(
            probes, self.records, self.regions.cell_column, self.thinned
        )

    def search_outwards(
        self, queries: DataFrame, initial_probes: int = 1, effort: float = 1.0
    ) -> DataFrame:
        """Return unranked hits for prepared queries from all candidate cells; exact when ``effort`` is 1.

        A query may probe most cells, so it is not replicated per cell. Small query sets are broadcast. Otherwise,
        each record is shuffled in the first pass that probes its cell, and later passes reuse that partitioning.
        """
        cell_column = self.regions.cell_column
        bundled_cells = set()
        bundle_searches = []

        def run_pass(pending: DataFrame, probe_start: int, probe_end: int) -> DataFrame:
            queries = self.regions.with_visits(
                pending,
                make_probe_selector(
                    self.search.space, probe_start, probe_end, 1, effort
                ),
            )
            if self.subcells:
                return self.search_cells(
                    queries.withColumn(cell_column, explode(cell_column))
                )
            query_probes = checkpoint_with_metrics(
                self.regions.with_short_labels(queries), largest_k=F.max("k")
            )
            if query_probes.is_small:
                return self.search.scan(query_probes.frame, self.records, cell_column)
            # Safe to collect: the number of labels is bounded by max_cells.
            probed_cells = (
                query_probes.frame.select(explode(cell_column))
                .distinct()
                .toArrow()[0]
                .to_pylist()
            )
            if not probed_cells:
                return self.search.scan(
                    query_probes.frame.limit(0), self.records, cell_column
                )
            if new_cells := sorted(set(probed_cells) - bundled_cells):
                bundled_cells.update(new_cells)
                bundle_searches.append(self._bundled(new_cells, query_probes))
            return union_all(search(query_probes.frame) for search in bundle_searches)

        return run_expanding_search(
            queries, run_pass, self.regions.most_cells, initial_probes
        )

    def _bundled(
        self, labels: list[int], query_probes: CheckpointedFrame
    ) -> Callable[[DataFrame], DataFrame]:
        """Build a search over the given cells, reusable across passes for any query in ``query_probes``.

        Records with the same equality key are partitioned into bundles of nearby cells, and each query is shuffled
        once per bundle that it probes.
        """
        spec = self.search
        regions = self.regions
        cell_column = self.regions.cell_column
        join_keys = self.search.scope.same
        records = spec.needed(
            self.records.filter(build_in_filter(cell_column, pa.array(labels))),
            cell_column,
        )
        if (
            join_keys
            and (
                query_keys := checkpoint_with_metrics(
                    query_probes.frame.select(*join_keys).distinct()
                )
            ).is_small
        ):
            records = join_null_safe(
                records, query_keys.for_join(), join_keys, "left_semi"
            )
        group_sizes = checkpoint_with_metrics(
            records.groupBy(*join_keys).agg(count("*").alias(BUNDLES)),
            records=F.sum(BUNDLES),
        )
        num_rows = group_sizes.metrics["records"] or 0
        tile_rows = rows_per_bundle(records, num_rows, spec.space.dim)
        if not self.thinned:
            oversized_cells = [
                label
                for cells in regions.cells.values()
                for label in cells.labels[cells.sizes > tile_rows]
            ]
            records = _drop_excess_duplicates(
                spec,
                records,
                cell_column,
                oversized_cells,
                query_probes.metrics["largest_k"],
            )
        bundle_counts = group_sizes.frame.withColumn(
            BUNDLES, ceil(col(BUNDLES) / (_BUNDLE_FILL_FACTOR * tile_rows))
        )
        split_groups = (
            checkpoint_with_metrics(bundle_counts.filter(col(BUNDLES) > 1)).for_join()
            if join_keys
            else None
        )

        def with_bundle_count(df: DataFrame) -> DataFrame:
            if join_keys:
                return join_null_safe(df, split_groups, join_keys, "left").fillna(
                    1, [BUNDLES]
                )
            return df.withColumn(
                BUNDLES,
                lit(math.ceil(num_rows / (_BUNDLE_FILL_FACTOR * tile_rows))).cast(
                    "long"
                ),
            )

        bundles = PrepartitionedBundles.of(
            regions.bundled_records(with_bundle_count(records)),
            num_rows,
            [*join_keys, BUNDLE],
            cell_column,
            tile_rows,
        )
        return lambda queries: spec.in_bundles(
            regions.bundled_visits(with_bundle_count(queries), labels), bundles
        )


def _drop_excess_duplicates(
    spec: Search, records: DataFrame, cell_column: str, labels: list[int], k: int
) -> DataFrame:
    """Within the given cells, drop duplicates that a top-``k`` search does not need."""
    if not labels:
        return records
    needs_dedup = build_in_filter(cell_column, pa.array(labels))
    return records.filter(~needs_dedup).unionByName(
        checkpoint(spec.without_spare_copies(records.filter(needs_dedup), k))
    )


def _fit_regions(
    regions: Regions, sample: pa.Table, spark: SparkSession
) -> tuple[Regions, list[int]]:
    """Fit cells in proportion to group size; return the regions and the labels of cells with many duplicates.

    Any set of duplicates as large as a cell appears in the sample, so other cells can skip the deduplication shuffle.
    """
    points = regions.space.points(sample["vector"])
    cells = {}
    cells_with_duplicates = []
    for key, indices in group_positions_by_value(sample["group_key"].to_numpy()):
        if len(indices) >= 2 * SAMPLES_PER_CELL:
            cells[key] = Cells.around(
                fit_kmeans_on_sample(
                    points[indices], len(indices) // SAMPLES_PER_CELL, spark=spark
                )
            )
            unique_points, counts = np.unique(
                points[indices], axis=0, return_counts=True
            )
            cells_with_duplicates += (
                find_nearest_centres(
                    unique_points[counts > _MAX_SAMPLED_DUPLICATES], cells[key].centres
                )[0]
                .ravel()
                .tolist()
            )
    return replace(regions, cells=cells), cells_with_duplicates
