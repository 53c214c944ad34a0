"""Incremental maintenance of a bounding-box tree: recompute boxes above changed leaves and find subtrees to rebuild.

The tree is kept balanced by partial rebuilding (Overmars, 1983): a subtree is rebuilt only after a fraction of its
records has been inserted or deleted, so each change moves an amortized logarithmic number of records. Node n has
children 2n and 2n + 1, so ancestors and siblings can be derived from a node ID without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnull, lit, shiftright

from vecspark.plans.shared import CheckpointedFrame, checkpoint_with_metrics
from vecspark.plans.skew import broadcast_or_salted_join


def get_path_nodes_and_siblings(leaves_df: DataFrame) -> DataFrame:
    """Return each ``node`` on the paths from the root to these leaves, flagged as ``touched``, plus its sibling."""
    path_nodes_df = leaves_df.select(
        _explode_path("node").alias("node"), lit(True).alias("touched")
    )
    siblings_df = path_nodes_df.filter("node > 1").selectExpr("node ^ 1", "false")
    return (
        path_nodes_df.union(siblings_df)
        .groupBy("node")
        .agg(F.max("touched").alias("touched"))
    )


def recompute_boxes(nodes_df: DataFrame, points_df: DataFrame, dim: int) -> DataFrame:
    """Recompute bounding boxes and member counts for the stored nodes selected by ``get_path_nodes_and_siblings``.

    ``points_df`` holds the current points of the touched leaves. Every touched node is an aggregate of touched
    leaves and untouched siblings, so no other records are read.
    """
    point_boxes_df = points_df.selectExpr(
        "node", "1L AS members", "point AS low", "point AS high"
    )
    base_boxes_df = _merge_boxes(point_boxes_df, dim).union(
        nodes_df.filter("NOT touched").select(point_boxes_df.columns)
    )
    recomputed_df = _merge_boxes(
        base_boxes_df.withColumn("node", _explode_path("node")), dim
    )
    return (
        nodes_df.select("node", "touched", "split_position")
        .join(recomputed_df, "node", "left")
        .fillna(0, ["members"])
    )


def find_unbalanced_subtrees(nodes_df: DataFrame, leaf_size: int) -> CheckpointedFrame:
    """Return the roots, as ``top``, of the outermost subtrees that need rebuilding.

    A subtree needs rebuilding if it is an overfull leaf, would fit in a single leaf, or has more than two thirds
    of its members under one child. The ``largest`` metric is the maximum member count of the returned subtrees.
    """
    child_aggs = F.sum("members").alias("members"), F.max("members").alias("larger")
    parents_df = (
        nodes_df.filter("node > 1")
        .groupBy(shiftright("node", 1).alias("top"))
        .agg(*child_aggs)
    )
    unbalanced_df = parents_df.filter(
        (col("members") <= leaf_size) | (3 * col("larger") > 2 * col("members"))
    )
    overfull_df = nodes_df.filter(
        isnull("split_position") & (col("members") > leaf_size)
    )
    candidates = checkpoint_with_metrics(
        unbalanced_df.select("top", "members").union(
            overfull_df.select("node", "members")
        )
    )
    nested_df = (
        under(candidates.frame.selectExpr("top AS node"), candidates)
        .filter("node != top")
        .selectExpr("node AS top")
    )
    return checkpoint_with_metrics(
        candidates.frame.join(nested_df, "top", "left_anti"), largest=F.max("members")
    )


def under(nodes_df: DataFrame, subtree_roots: CheckpointedFrame) -> DataFrame:
    """Pair each ``node`` with every subtree root (``top``) whose subtree contains it."""
    return broadcast_or_salted_join(
        nodes_df.select("node", _explode_path("node").alias("top")),
        subtree_roots,
        ["top"],
    ).select("node", "top")


def _explode_path(node_col: str) -> Column:
    """Explode a node ID into one row for the node and one for each of its ancestors."""
    return explode(
        expr(
            f"transform(sequence(0, length(bin({node_col})) - 1), up -> shiftright({node_col}, up))"
        )
    )


def _merge_boxes(boxes_df: DataFrame, dim: int) -> DataFrame:
    corner_aggs = {"low": F.min, "high": F.max}
    corner_cols = [
        array(*[agg_func(col(name)[i]) for i in range(dim)]).alias(name)
        for name, agg_func in corner_aggs.items()
    ]
    return boxes_df.groupBy("node").agg(F.sum("members").alias("members"), *corner_cols)
