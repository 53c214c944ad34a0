"""DataFrame operations for assigning records to cells and selecting the cells that each query probes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, lit, xxhash64

from vecspark.functions.matrices import (
    group_positions_by_value,
    find_nearest_centres,
    rank_within_runs,
    to_ragged_list_array,
    iter_row_blocks,
)
from vecspark.functions.vectors import INFINITY
from vecspark.operators.cells import Cells, ProbeSelector, Probes, collect_probes
from vecspark.operators.space import Space

# Column names for the bundle id and bundle count. A bundle is a set of nearby cells that are shuffled together.
BUNDLE, BUNDLES = "_bundle", "_bundles"


@dataclass(frozen=True)
class Regions:
    """Cells for each large group of records, keyed by the hash of the ``group`` columns.

    Small groups have no entry and use a single cell with label 0. Without group columns the key is 0.
    ``prefix`` is prepended to the names of the added columns.
    """

    space: Space
    cells: dict[int, Cells]
    group: tuple[str, ...] = ()
    prefix: str = ""

    @classmethod
    def single(cls, space: Space, cells: Cells) -> Regions:
        return cls(space, {0: cells})

    @property
    def cell_column(self) -> str:
        return f"{self.prefix}cell"

    @property
    def distance_column(self) -> str:
        return f"{self.prefix}distance"

    @property
    def most_cells(self) -> int:
        return max([len(cells.labels) for cells in self.cells.values()], default=1)

    def group_key(self) -> Column:
        return (xxhash64(*self.group) if self.group else lit(0).cast("long")).alias(
            "group_key"
        )

    def assign(self, records: DataFrame) -> DataFrame:
        """Add each record's cell and distance to its centre; both are null without a usable vector or a cell."""

        @arrow_udf("cell long, distance double")
        def assign_cell(keys: pa.Array, vectors: pa.Array) -> pa.Array:
            points = self.space.points(vectors)
            labels = np.zeros(len(points), np.int64)
            distances = np.full(len(points), np.nan)
            for cells, rows in self._split(keys):
                rows = rows[~np.isnan(points[rows, 0])]
                centre_indices, centre_distances = find_nearest_centres(
                    points[rows], cells.centres
                )
                labels[rows], distances[rows] = (
                    cells.labels[centre_indices[:, 0]],
                    centre_distances[:, 0],
                )
            fields = [
                pa.array(values, mask=np.isnan(distances))
                for values in (labels, distances)
            ]
            return pa.StructArray.from_arrays(fields, ["cell", "distance"])

        assigned_records = records.withColumn(
            "_place", assign_cell(self.group_key(), "vector")
        )
        columns = {
            self.cell_column: col("_place.cell"),
            self.distance_column: col("_place.distance"),
        }
        return assigned_records.withColumns(columns).drop("_place")

    def measured(self, assigned_records: DataFrame) -> Regions:
        """Return regions with cell sizes and radii computed. Skipped when grouped, as the group count is unbounded."""
        if self.group:
            return self
        cells = self.cells.get(0, self._one_cell())
        return replace(
            self,
            cells={
                0: cells.measured(
                    assigned_records, self.cell_column, self.distance_column
                )
            },
        )

    def cells_in_group(self) -> Column:
        """Return the number of cells in each row's group."""

        @arrow_udf("long")
        def count_cells(keys: pa.Array) -> pa.Array:
            counts = np.zeros(len(keys), np.int64)
            for cells, rows in self._split(keys):
                counts[rows] = len(cells.labels)
            return pa.array(counts)

        return count_cells(self.group_key())

    def nearest_cells(
        self, vector_column: str, num_probes: int, min_records: int = 0
    ) -> Column:
        """Return each vector's nearest cells, omitting empty ones; see ``Cells.nearest``."""
        if num_probes < 1:
            raise ValueError(f"At least one cell must be probed, got {num_probes}")

        def select_probes(cells: Cells, points: np.ndarray, _: np.ndarray) -> Probes:
            return cells.visits(cells.nearest(points, num_probes, min_records))

        return self._chosen_cells(select_probes, vector_column, lit(INFINITY))

    def nearest_visits(
        self, queries: DataFrame, num_probes: int, min_records: int = 0
    ) -> DataFrame:
        """Explode each query into one row per cell in its ``nearest_cells``."""
        return queries.withColumn(
            self.cell_column,
            explode(self.nearest_cells("query_vector", num_probes, min_records)),
        )

    def with_visits(
        self, queries: DataFrame, select_probes: ProbeSelector
    ) -> DataFrame:
        """Add an array of the cell labels that ``select_probes`` returns for each query."""
        return queries.withColumn(
            self.cell_column,
            self._chosen_cells(select_probes, "query_vector", col("bound")),
        )

    def with_short_labels(self, queries: DataFrame) -> DataFrame:
        """Downcast the ``with_visits`` labels to smallint if all fit, since probe lists grow with the cell count."""
        int16_range = np.iinfo(np.int16)
        if any(
            ((cells.labels < int16_range.min) | (cells.labels > int16_range.max)).any()
            for cells in self.cells.values()
        ):
            return queries
        return queries.withColumn(
            self.cell_column, col(self.cell_column).cast("array<smallint>")
        )

    def bundled_records(self, records: DataFrame) -> DataFrame:
        """Add the ``BUNDLE`` id of each record's cell, given the bundle count in ``BUNDLES``."""
        get_bundle_ids = self._bundle_of

        @arrow_udf("long")
        def assign_bundle(
            keys: pa.Array, labels: pa.Array, bundle_counts: pa.Array
        ) -> pa.Array:
            return pa.array(
                get_bundle_ids(
                    keys.to_numpy(), labels.to_numpy(), bundle_counts.to_numpy()
                )
            )

        return records.withColumn(
            BUNDLE, assign_bundle(self.group_key(), self.cell_column, BUNDLES)
        ).drop(BUNDLES)

    def bundled_visits(self, queries: DataFrame, cell_labels: list[int]) -> DataFrame:
        """Split the ``with_visits`` probe lists into one row per query and bundle, keeping only ``cell_labels``."""
        get_bundle_ids = self._bundle_of
        cell_column = self.cell_column
        target_labels = np.array(cell_labels, np.int64)
        passthrough_columns = queries.drop(cell_column, BUNDLES).columns

        def split_by_bundle(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in (
                batch[rows]
                for batch in batches
                for rows in iter_row_blocks(len(batch), self.most_cells)
            ):
                query_indices = pc.list_parent_indices(batch[cell_column]).to_numpy()
                labels = batch[cell_column].flatten().to_numpy()
                is_target = np.isin(labels, target_labels)
                query_indices = query_indices[is_target]
                labels = labels[is_target]
                bundle_ids = get_bundle_ids(
                    batch["group_key"].to_numpy()[query_indices],
                    labels,
                    batch[BUNDLES].to_numpy()[query_indices],
                )
                order = np.lexsort((bundle_ids, query_indices))
                bundle_ids = bundle_ids[order]
                run_starts = np.flatnonzero(
                    (rank_within_runs(query_indices) == 0)
                    | (rank_within_runs(bundle_ids) == 0)
                )
                probe_lists = to_ragged_list_array(
                    np.diff(run_starts, append=len(order)), labels[order]
                )
                probes = (
                    batch.select(passthrough_columns)
                    .take(query_indices[run_starts])
                    .append_column(cell_column, probe_lists)
                )
                yield probes.append_column(BUNDLE, pa.array(bundle_ids[run_starts]))

        schema = queries.select(
            *passthrough_columns, cell_column, col(BUNDLES).alias(BUNDLE)
        ).schema
        return queries.select("*", self.group_key()).mapInArrow(split_by_bundle, schema)

    @cached_property
    def _bundle_of(self) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
        cell_orderings = {
            key: (cells.labels, cells.lined_up()) for key, cells in self.cells.items()
        }

        def get_bundle_ids(
            keys: np.ndarray, labels: np.ndarray, bundle_counts: np.ndarray
        ) -> np.ndarray:
            bundle_ids = np.zeros(len(keys), np.int64)
            for key, rows in group_positions_by_value(keys):
                if key in cell_orderings:
                    group_labels, relative_positions = cell_orderings[key]
                    bundle_ids[rows] = (
                        relative_positions[group_labels.searchsorted(labels[rows])]
                        * bundle_counts[rows]
                    )
            return bundle_ids

        return get_bundle_ids

    def _chosen_cells(
        self, select_probes: ProbeSelector, vector_column: str, bound: Column
    ) -> Column:
        @arrow_udf("array<long>")
        def build_probe_lists(
            keys: pa.Array, vectors: pa.Array, bounds: pa.Array
        ) -> pa.Array:
            rows, labels = collect_probes(
                self._split(keys),
                self.space.points(vectors),
                bounds.to_numpy(),
                select_probes,
            )
            return to_ragged_list_array(np.bincount(rows, minlength=len(keys)), labels)

        return build_probe_lists(self.group_key(), vector_column, bound)

    def _split(self, keys: pa.Array) -> list[tuple[Cells, np.ndarray]]:
        """Return a (cells, row indices) pair per group in a batch, merging all small groups into one."""
        keys = keys.to_numpy()
        in_large_group = np.isin(keys, list(self.cells))
        large_group_rows = np.flatnonzero(in_large_group)
        groups = [
            (self.cells[key], large_group_rows[rows])
            for key, rows in group_positions_by_value(keys[large_group_rows])
        ]
        groups.append((self._one_cell(), np.flatnonzero(~in_large_group)))
        return [
            (cells, rows) for cells, rows in groups if len(rows) and len(cells.labels)
        ]

    def _one_cell(self) -> Cells:
        return Cells.around(np.zeros((1, self.space.dim)))
