"""Graph nodes partitioned into blocks of nearby cells. Blocks stay in their partitions across a job's iterations.

Most edges are local to a block. Data that a block needs from a remote node, such as its vector, is shuffled to the
block once, regardless of how many of its paths reach that node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vecspark.functions.matrices import (
    ArrowColumn,
    group_positions_by_value,
    group_by_proximity,
    iter_row_blocks,
    to_contiguous_array,
)
from vecspark.operators.space import Space
from vecspark.plans.blocks import RowBlocks, shuffle_into_blocks, concat_arrow_tables
from vecspark.plans.bounded import sum_over_batches

# Approximate per-block limits on the number of nodes and the total number of vector elements.
BLOCK_NODES = 65_536
BLOCK_NUMBERS = 1 << 21

# Blocks are not made smaller than this just to increase parallelism.
_FEW_NODES = 2048


@dataclass(frozen=True)
class BlockPartitioner:
    """Assigns nodes to ``count`` blocks. Each cell is hash-partitioned by id over a span of blocks, usually one."""

    cells: np.ndarray
    firsts: np.ndarray
    spans: np.ndarray
    count: int
    block_nodes: int

    @classmethod
    def fit(cls, nodes: DataFrame, space: Space) -> BlockPartitioner:
        """Fit a partitioner to stored nodes with ``cell`` and ``vector``. ``max_cells`` bounds the number of cells."""
        cell_counts = nodes.groupBy("cell").count().toArrow().sort_by("cell")
        cells = cell_counts["cell"].to_numpy()
        sizes = cell_counts["count"].to_numpy()
        nodes_per_core = max(
            _FEW_NODES,
            int(sizes.sum()) // nodes.sparkSession.sparkContext.defaultParallelism,
        )
        max_nodes = max(1, min(BLOCK_NODES, BLOCK_NUMBERS // space.dim, nodes_per_core))
        if sizes.sum() <= max_nodes:
            return cls(np.array([0]), np.array([0]), np.array([1]), 1, max_nodes)

        def sum_by_cell(batch: pa.RecordBatch) -> np.ndarray:
            sums = np.zeros((len(cells), space.dim))
            np.add.at(
                sums,
                cells.searchsorted(batch["cell"].to_numpy()),
                space.points(batch["vector"]),
            )
            return sums

        centroids = (
            sum_over_batches(
                nodes.select("cell", "vector"), sum_by_cell, (len(cells), space.dim)
            )
            / sizes[:, None]
        )
        first_blocks = np.zeros_like(cells)
        spans = -(-sizes // max_nodes)
        num_blocks = 0
        for group in group_by_proximity(centroids, sizes, max_nodes):
            first_blocks[group], num_blocks = num_blocks, num_blocks + int(
                spans[group].max()
            )
        return cls(cells, first_blocks, spans, num_blocks, max_nodes)

    def narrowed(self, cells: np.ndarray, sizes: np.ndarray) -> BlockPartitioner:
        """Return a partitioner for a subset of nodes, where cells span only as many blocks as their ``sizes`` need."""
        spans = self.spans.copy()
        cell_indices = self._places(cells[sizes > 0])
        spans[cell_indices] = np.minimum(
            spans[cell_indices], -(-sizes[sizes > 0] // self.block_nodes)
        )
        return replace(self, spans=spans)

    def of(self, nodes: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return each node's block id, based on its ``record_id`` and ``cell``."""
        cell_indices = self._places(nodes["cell"].to_numpy())
        hashes = pd.util.hash_array(
            nodes["record_id"].to_numpy(zero_copy_only=False)
        ) >> np.uint64(1)
        return (
            self.firsts[cell_indices]
            + hashes.astype(np.int64) % self.spans[cell_indices]
        )

    def holding(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each position in ``cells`` with every block that the cell spans."""
        cell_indices = self._places(cells)
        return expand_ranges(self.firsts[cell_indices], self.spans[cell_indices])

    def _places(self, cells: np.ndarray) -> np.ndarray:
        return np.minimum(self.cells.searchsorted(cells), len(self.cells) - 1)


@dataclass(frozen=True)
class NodeBlocks(RowBlocks):
    """Blocks of nodes, with the partitioner (``homes``) that locates each node's block."""

    homes: BlockPartitioner

    @classmethod
    def of(cls, nodes: DataFrame, partitioner: BlockPartitioner) -> NodeBlocks:
        """Shuffle stored rows into blocks by ``record_id`` and ``cell``."""
        return cls(
            shuffle_into_blocks(nodes, partitioner.of, partitioner.count), partitioner
        )

    def sent(self) -> NodeBlocks:
        """Shuffle each row to the block in its ``peer`` column. In the result, ``peer`` holds the source block."""

        def route_rows(item: tuple[int, pa.Table]) -> Iterator[tuple[int, pa.Table]]:
            block_id, table = item
            outgoing = table.drop_columns("peer").append_column(
                "peer", pa.array(np.full(len(table), block_id))
            )
            yield block_id, outgoing.schema.empty_table()
            for peer, rows in group_positions_by_value(table["peer"].to_numpy()):
                yield peer, outgoing.take(rows)

        received = self.tables.flatMap(route_rows).groupByKey(
            self.tables.getNumPartitions()
        )
        return replace(
            self, tables=received.mapValues(lambda tables: concat_arrow_tables(*tables))
        )

    def fetch(
        self, requested: NodeBlocks, projection: Callable[[pa.Table], pa.Table]
    ) -> NodeBlocks:
        """Fetch a ``projection`` of the remote rows that each block has ``requested`` by id and cell."""
        partitioner = self.homes

        def build_requests(item: tuple[int, pa.Table]) -> tuple[int, pa.Table]:
            block_id = item[0]
            nodes = deduplicate_nodes(item[1])
            peers = partitioner.of(nodes)
            return block_id, pa.table(
                {"record_id": nodes["record_id"], "peer": peers}
            ).filter(peers != block_id)

        def build_responses(_: int, table: pa.Table, requests: pa.Table) -> pa.Table:
            rows = find_positions(requests["record_id"], table["record_id"])
            return (
                projection(table)
                .take(rows[rows >= 0])
                .append_column("peer", requests["peer"].filter(rows >= 0))
            )

        requests = replace(
            requested,
            tables=requested.tables.map(build_requests, preservesPartitioning=True),
        ).sent()
        return self.map(build_responses, requests).sent()


def deduplicate_nodes(nodes: pa.Table) -> pa.Table:
    return nodes.group_by(["record_id", "cell"], use_threads=False).aggregate([])


def select_node_vectors(nodes: pa.Table) -> pa.Table:
    return nodes.select(["record_id", "cell", "vector"])


def get_node_points(nodes: pa.Table, space: Space) -> np.ndarray:
    """Apply ``Space.points`` in chunks to avoid large temporary matrices."""
    points = np.empty((len(nodes), space.dim))
    for rows in iter_row_blocks(len(nodes), space.dim):
        points[rows] = space.points(nodes["vector"][rows])
    return points


def find_positions(ids: ArrowColumn, lookup_ids: ArrowColumn) -> np.ndarray:
    """Return the position of each id in ``lookup_ids``, or -1 if it is missing."""
    return (
        pc.index_in(ids, to_contiguous_array(lookup_ids))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def elements(lists: ArrowColumn) -> np.ndarray:
    return to_contiguous_array(lists).flatten().to_numpy(zero_copy_only=False)


def get_list_offsets(lists: ArrowColumn) -> np.ndarray:
    """Return each list's start offset in the flattened ``elements``, followed by the last list's end offset."""
    return np.append(
        0, np.cumsum(pc.list_value_length(lists).to_numpy(), dtype=np.int64)
    )


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges of consecutive integers into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return range_ids, np.arange(len(range_ids)) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
