"""Compute subtree sums over a forest of parent pointers using centroid decomposition.

A *component* is a connected part of a tree, identified by its root (``top``). A node's ``weight`` is the weight of its
subtree within the component. Nodes with more than half the root's weight form a path from the root to the *centroid*.
Each split sums the values in the centroid's subtree, adds that total to every node on the path, and removes the
centroid. Each remaining component has at most half the weight, so the number of splits is logarithmic in the weight,
regardless of depth or fan-out. A value is added to each ancestor exactly once, in the split that separates them.

Large components are split with distributed joins. Small ones are batched and solved within tasks by the same algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when, xxhash64

from vecspark.functions.matrices import to_contiguous_array
from vecspark.plans.buckets import rebatch_by_tile
from vecspark.plans.groups import GroupedTable
from vecspark.plans.scratch import ScratchDir
from vecspark.plans.shared import union_all
from vecspark.plans.skew import join_many_to_one, broadcast_or_salted_join

# Maximum weight, and therefore node count, of a component processed within a single task.
TASK_WEIGHT = 100_000


def subtree_sums(
    space: ScratchDir,
    nodes: DataFrame,
    heaviest: int,
    paths: DataFrame,
    values: Sequence[str],
) -> DataFrame:
    """Return ``nodes`` with each integer column in ``values`` replaced by its sum over the node's subtree.

    Each row has a unique ``node``, its ``parent``, its ``depth``, its tree's root (``top``), a ``path`` containing it,
    and a ``weight`` that exceeds the sum of its children's weights and is at most ``heaviest``. ``paths`` lists each
    ``path``'s edges from the root down as ``parent`` and ``node``. ``top`` and ``weight`` are dropped from the result.
    """
    pending = nodes.withColumns(
        {_carry_column_name(name): lit(0).cast("long") for name in values}
    )
    small_dfs = []
    while heaviest > TASK_WEIGHT:
        large_roots = pending.filter(
            (col("node") == col("top")) & (col("weight") > TASK_WEIGHT)
        )
        weighted = GroupedTable.written(
            space, large_roots.selectExpr("top", "weight AS members"), "top"
        )
        weighted = space.write(
            weighted.join(pending, "node", how="left").withColumnRenamed(
                "members", "_whole"
            )
        )
        small_dfs.append(weighted.filter("_whole IS NULL").select(pending.columns))
        split_nodes = _split(
            space, weighted.filter("_whole IS NOT NULL"), paths, values
        )
        split_nodes = space.table(
            split_nodes.select(pending.columns), heaviest=F.max("weight")
        )
        pending = split_nodes.frame
        heaviest = split_nodes.metrics["heaviest"]

    output_schema = nodes.drop("top", "weight").schema

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_tile(batches):
            parents = pc.index_in(table["parent"], to_contiguous_array(table["node"]))
            parents = pc.if_else(
                pc.equal(table["node"], table["top"]), -1, parents
            ).to_numpy()
            sums = local_subtree_sums(
                parents,
                table["weight"].to_numpy(),
                np.column_stack(table.select(values).columns),
            )
            totals = {
                name: total + table[_carry_column_name(name)].to_numpy()
                for name, total in zip(values, sums.T)
            }
            yield from pa.table(
                {name: totals.get(name, table[name]) for name in output_schema.names}
            ).to_batches()

    components = union_all([*small_dfs, pending]).withColumn("tile", xxhash64("top"))
    return (
        components.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(sum_partition, output_schema.toNullable())
    )


def local_subtree_sums(
    parents: np.ndarray, weights: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute subtree sums of ``values`` in memory. ``parents`` holds each row's parent index, or -1 for a root."""
    sums = np.zeros_like(values)
    rows = np.arange(len(parents))
    while len(rows):
        roots = _tops(parents)
        on_path = 2 * weights > weights[roots]
        is_centroid = on_path.copy()
        is_centroid[parents[on_path & (parents >= 0)]] = False
        centroid_by_root = np.zeros_like(roots)
        centroid_by_root[roots[is_centroid]] = np.flatnonzero(is_centroid)
        centroids = centroid_by_root[roots]

        totals = np.zeros((len(rows), values.shape[1]), values.dtype)
        np.add.at(totals, _tops(np.where(is_centroid, -1, parents)), values[rows])
        sums[rows[on_path]] += totals[centroids[on_path]]

        keep_mask = ~is_centroid
        weights = (weights - on_path * weights[centroids])[keep_mask]
        parents = np.where(
            (parents >= 0) & keep_mask[parents], (np.cumsum(keep_mask) - 1)[parents], -1
        )[keep_mask]
        rows = rows[keep_mask]
    return sums


def _tops(parents: np.ndarray) -> np.ndarray:
    """Find each node's root by pointer doubling."""
    roots = np.where(parents < 0, np.arange(len(parents)), parents)
    while ((next_roots := roots[roots]) != roots).any():
        roots = next_roots
    return roots


def _split(
    space: ScratchDir, nodes: DataFrame, paths: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Split each component (of weight ``_whole``) at its centroid, which becomes a singleton with zeroed values."""
    on_path = 2 * col("weight") > col("_whole")
    is_centroid = col("node") == col("_centroid")
    path_ends = (
        nodes.filter(on_path)
        .groupBy("top")
        .agg(max_by("node", "depth"), F.max("depth"))
    )
    centroids = space.table(path_ends.toDF("top", "_centroid", "_centroid_depth"))
    branches = broadcast_or_salted_join(
        paths.selectExpr("path", "parent AS _centroid", "node"),
        centroids,
        ["_centroid"],
    )
    nodes = broadcast_or_salted_join(nodes, centroids, ["top"])
    deeper_nodes = nodes.filter("depth > _centroid_depth").select("node", "path", "top")
    descendants = join_many_to_one(
        deeper_nodes,
        branches.selectExpr("path", "top", "node AS _branch"),
        ["path", "top"],
    )
    nodes_with_branch = space.write(
        nodes.join(descendants.select("node", "_branch"), "node", "left")
    )

    sum_exprs = [F.sum(name).alias(f"_cut_{name}") for name in values]
    centroid_subtrees = nodes_with_branch.filter(
        is_centroid | col("_branch").isNotNull()
    )
    totals = space.table(
        centroid_subtrees.groupBy("top").agg(
            F.max("weight").alias("_cut_weight"), *sum_exprs
        )
    )
    path_flag = on_path.cast("long")
    return broadcast_or_salted_join(nodes_with_branch, totals, ["top"]).withColumns(
        {
            "top": when(is_centroid, col("node")).otherwise(coalesce("_branch", "top")),
            "weight": when(is_centroid, 1).otherwise(
                col("weight") - path_flag * col("_cut_weight")
            ),
            **{name: when(is_centroid, 0).otherwise(col(name)) for name in values},
            **{
                _carry_column_name(name): col(_carry_column_name(name))
                + path_flag * col(f"_cut_{name}")
                for name in values
            },
        }
    )


def _carry_column_name(name: str) -> str:
    """Return the name of the column that accumulates a node's partial sum from earlier splits."""
    return f"_gained_{name}"
