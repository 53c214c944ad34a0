"""An inverted-file (IVF) index: each record is stored in the partition of its nearest centroid.

If this produces very large cells, each gets a second level of centroids. These are kept in a table, so their number
can scale with the record count, and a cell's files are sorted by subcell so that a search can skip distant subcells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, size

from vecspark.functions.matrices import to_list_array, to_matrix
from vecspark.indexes.stored import SearchIndex, select_indexable_records
from vecspark.operators import region_join
from vecspark.operators.bucket_search import Search
from vecspark.operators.cells import Cells, max_cells
from vecspark.operators.kmeans import train_centroids
from vecspark.operators.region_join import RegionJoin, needs_subcells
from vecspark.operators.regions import Regions
from vecspark.operators.scope import Scope
from vecspark.operators.space import Space
from vecspark.operators.subcells import SUBCELL, Subcells
from vecspark.plans.bounded import collect_if_small
from vecspark.plans.buckets import build_in_filter
from vecspark.plans.shared import (
    CheckpointedFrame,
    checkpoint,
    run_concurrently,
    checkpoint_with_metrics,
)
from vecspark.sources.skipping import KeyedTable
from vecspark.sources.snapshots import STAMP, Draft, Snapshot, with_stamp

_BYTES_PER_WRITE_TASK = 256 << 20

# A filtered search also probes the cells within this fraction of the distance to a query's last hit.
_FILTERED_EFFORT = 0.5


class CellIndex(SearchIndex):
    """An IVF index of records with their ``cell`` and ``distance`` to its centroid, plus cell sizes and radii.

    Additional record columns are also stored and can be filtered on. Records without a valid vector
    are stored separately.
    """

    @classmethod
    def build(
        cls,
        records: DataFrame,
        space: Space,
        path: str,
        cells: int | None = None,
        tolerance: float = 0.05,
        seed: int = 0,
        pivots: DataFrame | None = None,
    ) -> CellIndex:
        """Build the index with centroids trained on the records (see ``train_cells``), unless ``pivots`` are given."""
        if pivots is not None:
            return cls.over_pivots(records, space, path, pivots)
        return cls._create(
            records, space, path, train_cells(records, space, cells, tolerance, seed)
        )

    @classmethod
    def over_pivots(
        cls, records: DataFrame, space: Space, path: str, pivots: DataFrame
    ) -> CellIndex:
        """Build the index with the given pivots as centroids; see ``build_pivot_cells``."""
        return cls._create(records, space, path, build_pivot_cells(pivots, space))

    @classmethod
    def _create(
        cls, records: DataFrame, space: Space, path: str, cells: Cells
    ) -> CellIndex:
        snapshot = cls._start(records.sparkSession, path, space)
        append_by_cell(
            snapshot,
            cells,
            checkpoint_with_metrics(Regions.single(space, cells).assign(records)),
            space,
        )
        return cls(snapshot.publish())

    @cached_property
    def cells(self) -> Cells:
        return read_cells(self.snapshot, self.space)

    def cell_table(self) -> DataFrame:
        """Return each ``cell`` with its ``centre``, ``size`` and ``radius``."""
        return self.snapshot.read("cells")

    def unindexed(self) -> DataFrame:
        return self.snapshot.unmarked("unindexed").drop(STAMP)

    def is_empty(self) -> bool:
        return not self.cells.sizes.any()

    def ids(self) -> DataFrame:
        return super().ids().union(self.unindexed().select("record_id"))

    def search(
        self,
        queries: DataFrame,
        k: int,
        probe_cells: int = 8,
        fill: bool = True,
        carry: Sequence[str] = (),
        scope: Scope = Scope(),
    ) -> DataFrame:
        """Return the top ``k`` records in each query's ``probe_cells`` nearest cells, reading only those cells.

        With ``fill``, more cells are probed if these hold fewer than ``k`` records. With a ``scope``, probing expands
        outwards as far as needed to reach a query's matches.
        """
        search = Search(self.space, scope, tuple(carry))
        queries, records = search.prepare(queries, self.records(), k)
        join = build_stored_region_join(self.snapshot, search, self.cells, records)
        if scope != Scope():
            return search.ranked(
                join.search_outwards(queries, probe_cells, _FILTERED_EFFORT), k
            )
        return search.ranked(
            join.search_cells(
                join.regions.nearest_visits(queries, probe_cells, k if fill else 0)
            ),
            k,
        )

    def search_pruned(
        self, queries: DataFrame, k: int, scope: Scope = Scope(), effort: float = 1.0
    ) -> DataFrame:
        """Search within each query's ``scope``, pruning cells by their distance bounds.

        An ``effort`` of 1 gives exact results. Lower values also prune cells that could hold only a marginally
        better hit. Result lists are filled to ``k`` at any effort, however selective the scope.
        """
        search = Search(self.space, scope)
        return search.ranked(
            self.pruned_hits(search, queries, self.records(), k, effort), k
        )

    def pruned_hits(
        self,
        search: Search,
        queries: DataFrame,
        records: DataFrame,
        k: int | Column,
        effort: float,
    ) -> DataFrame:
        """Return the unranked hits of ``search_pruned`` over rows derived from this index's ``records``."""
        if not 0 <= effort <= 1:
            raise ValueError(f"The effort must lie between 0 and 1, got {effort}")
        queries, records = search.prepare(queries, records, k)
        return build_stored_region_join(
            self.snapshot, search, self.cells, records
        ).search_outwards(queries, 2, effort)

    def _add(self, records: DataFrame) -> None:
        cells = read_cells(self.snapshot, self.space)
        append_by_cell(
            self.snapshot,
            cells,
            checkpoint_with_metrics(Regions.single(self.space, cells).assign(records)),
            self.space,
        )

    def _delete(self, ids: DataFrame) -> None:
        """Soft-delete records and recompute their cells' statistics. Compact once most stored records are deleted."""
        snapshot, ids = self.snapshot, checkpoint(ids)
        affected_cells = (
            self._by_id.fetch(ids).select("cell").distinct().toArrow()["cell"]
        )
        run_concurrently(
            snapshot.spark,
            [
                partial(snapshot.mark, name, ids, snapshot.version)
                for name in ("records", "unindexed")
            ],
        )
        updated_cells = self.cells.emptied(affected_cells.to_numpy()).measured(
            self.records().filter(build_in_filter("cell", affected_cells))
        )
        snapshot.properties["marked"] = snapshot.properties.get("marked", 0) + int(
            self.cells.sizes.sum() - updated_cells.sizes.sum()
        )
        if snapshot.properties["marked"] > updated_cells.sizes.sum():
            self._rewrite()
        else:
            _write_cells(snapshot, updated_cells)

    def _tidy(self) -> None:
        self._by_id.summarize(lazily=True)

    @property
    def _by_id(self) -> KeyedTable:
        return KeyedTable(self.snapshot, "records", ("record_id",))

    def _rewrite(self) -> None:
        cells = self.cells.emptied()
        all_records = checkpoint_with_metrics(
            self.records()
            .drop(SUBCELL)
            .unionByName(self.unindexed(), allowMissingColumns=True)
        )
        self.snapshot.tables, self.snapshot.properties["marked"] = {}, 0
        append_by_cell(self.snapshot, cells, all_records, self.space)


def default_cell_count(row_count: int, space: Space) -> int:
    """Scale the first-level cell count with the square root of the row count, capped at what executors can hold."""
    return min(max_cells(space.dim), math.ceil(math.sqrt(row_count + 1) / 4))


def train_cells(
    records: DataFrame,
    space: Space,
    count: int | None = None,
    tolerance: float = 0.05,
    seed: int = 0,
) -> Cells:
    """Train k-means centroids on the valid records. ``count`` defaults to ``default_cell_count``."""
    valid_records = select_indexable_records(records, space)
    row_count = records.count()
    cell_limit = max_cells(space.dim)
    if count is None:
        count = default_cell_count(row_count, space)
    elif count > cell_limit:
        raise ValueError(
            f"An index of {space.dim} dimensions takes at most {cell_limit} cells"
        )
    return Cells.around(
        train_centroids(
            valid_records, row_count, space, count, tolerance=tolerance, seed=seed
        )[0]
    )


def build_pivot_cells(pivots: DataFrame, space: Space) -> Cells:
    """Build one cell per valid pivot, labelled with the pivot's id. Pivots use the same schema as records."""
    cell_limit = max_cells(space.dim)
    table = collect_if_small(select_indexable_records(pivots, space), cell_limit)
    if table is None:
        raise ValueError(
            f"An index of {space.dim} dimensions takes at most {cell_limit} pivots"
        )
    table = table.sort_by("record_id")
    return Cells(
        space.points(table["vector"]), table["record_id"].cast(pa.int64()).to_numpy()
    )


def append_by_cell(
    snapshot: Draft, cells: Cells, assigned: CheckpointedFrame, space: Space
) -> None:
    """Append assigned records, whose ``vector`` lies in ``space``, to their cell partitions and update the cell table.

    Range partitioning on (cell, id) keeps the file count per cell low while spreading a hot cell across many tasks.
    """
    spark = snapshot.spark
    parallel_writes = min(len(cells.labels), spark.sparkContext.defaultParallelism)
    num_partitions = max(1, parallel_writes, assigned.bytes // _BYTES_PER_WRITE_TASK)
    indexed = assigned.frame.filter("cell IS NOT NULL")
    unindexed = assigned.frame.filter("cell IS NULL").drop("cell", "distance")
    is_first_write = "records" not in snapshot.tables
    if (
        is_first_write
        and len(cells.labels)
        and needs_subcells(assigned.rows, len(cells.labels))
    ):
        _write_subcells(snapshot, cells, indexed, space)
    if subcells := _read_subcells(snapshot, space):
        sort_columns = "cell", SUBCELL, "record_id"
        partitioned = (
            subcells.assign(indexed)
            .repartitionByRange(num_partitions, *sort_columns)
            .sortWithinPartitions(*sort_columns)
        )
    else:
        partitioned = indexed.repartitionByRange(num_partitions, "cell", "record_id")
    run_concurrently(
        spark,
        [
            partial(
                snapshot.append,
                "records",
                with_stamp(partitioned, snapshot.version),
                "cell",
            ),
            partial(
                snapshot.append,
                "unindexed",
                with_stamp(unindexed, snapshot.version).hint("rebalance"),
            ),
            lambda: _write_cells(snapshot, cells.measured(indexed)),
        ],
    )


def build_stored_region_join(
    snapshot: Snapshot, search: Search, cells: Cells, records: DataFrame
) -> RegionJoin:
    """Build a region join over records written by ``append_by_cell``, using their subcells if present."""
    subcells = _read_subcells(snapshot, search.space)
    return RegionJoin(
        search, Regions.single(search.space, cells), records, subcells=subcells
    )


def _write_subcells(
    snapshot: Draft, cells: Cells, indexed: DataFrame, space: Space
) -> None:
    """Fit and write the subcell centroids. Empty cells also get one, since records may be assigned to them later."""
    all_cells = snapshot.spark.createDataFrame(pa.table({"cell": cells.labels}))
    training_rows = indexed.select("record_id", "vector", "cell").unionByName(
        all_cells, allowMissingColumns=True
    )
    snapshot.replace(
        "subcells",
        Subcells.fit(
            training_rows, space, ["cell"], region_join.ROWS_PER_CELL, 0
        ).centres.frame,
    )


def _read_subcells(snapshot: Snapshot, space: Space) -> Subcells | None:
    if "subcells" not in snapshot.tables:
        return None
    return Subcells(
        space,
        ("cell",),
        checkpoint_with_metrics(
            snapshot.read("subcells"), numbers=F.max(size("_centres"))
        ),
        stored=True,
    )


def read_cells(snapshot: Snapshot, space: Space) -> Cells:
    table = snapshot.read("cells").toArrow().sort_by("cell")
    labels, sizes, radii = (
        table[name].to_numpy() for name in ("cell", "size", "radius")
    )
    return Cells(to_matrix(table["centre"], space.dim), labels, sizes, radii)


def with_cell_sizes(index: CellIndex) -> DataFrame:
    """Return the indexed records joined with their cell's ``cell_size`` and ``cell_radius``."""
    cells = index.cell_table().selectExpr(
        "cell", "size AS cell_size", "radius AS cell_radius"
    )
    # Safe to broadcast: the cell table is bounded by max_cells.
    return index.records().join(broadcast(cells), "cell")


def _write_cells(snapshot: Draft, cells: Cells) -> None:
    columns = {
        "cell": cells.labels,
        "centre": to_list_array(cells.centres),
        "size": cells.sizes,
        "radius": cells.radii,
    }
    snapshot.replace(
        "cells", snapshot.spark.createDataFrame(pa.table(columns)).coalesce(1)
    )
