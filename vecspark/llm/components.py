"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, when

from vecspark.plans.groups import GroupedTable
from vecspark.plans.scratch import ScratchDir
from vecspark.plans.shared import CheckpointedFrame


def connected_components(
    scratch_dir: ScratchDir, edges: DataFrame
) -> CheckpointedFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by the component's smallest node.

    The smallest node of each component has no row of its own. The edge count never grows, the number of iterations is
    polylogarithmic even on long chains, and high-degree nodes are salted to avoid skew.
    """
    node = col("node")
    neighbour = col("other")
    min_neighbour = col("least")
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("component")
    )
    while True:
        checkpointed = scratch_dir.table(
            oriented_edges.filter(node != col("component")).distinct()
        )
        if not checkpointed.rows:
            return checkpointed
        forward_edges = checkpointed.frame.toDF("node", "other")
        reverse_edges = forward_edges.select(
            neighbour.alias("node"), node.alias("other")
        )
        agg_exprs = count("*").alias("members"), F.min("other").alias("least")
        # At convergence each component is a star, so any node with a smaller neighbour has degree 1.
        num_unconverged = count_if((min_neighbour < node) & (col("members") > 1))
        node_stats = GroupedTable.written(
            scratch_dir,
            forward_edges.union(reverse_edges).groupBy("node").agg(*agg_exprs),
            "node",
            unsettled=num_unconverged,
        )
        if not node_stats.table.metrics["unsettled"]:
            return checkpointed
        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        large_star = (
            node_stats.join(reverse_edges, "other")
            .select(neighbour, least(min_neighbour, node), node)
            .toDF("node", "other", "via")
        )
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        small_star = GroupedTable.of(
            scratch_dir, large_star, "node", F.min("other").alias("least")
        ).join(large_star, "via")
        oriented_edges = small_star.select(
            when(neighbour == min_neighbour, node).otherwise(neighbour).alias("node"),
            min_neighbour.alias("component"),
        )
