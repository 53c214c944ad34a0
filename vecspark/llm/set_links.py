"""Link members of candidate buckets by exact Jaccard similarity, without enumerating all pairs in a bucket.

``sets`` has one row per ``node`` that shares a bucket with another node. Its other columns are ``halves`` (sorted half
keys), ``centrality``, ``pivot``, ``shingles`` and ``size`` (the shingle count).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    xxhash64,
)

from vecspark.plans.groups import GroupedTable
from vecspark.plans.ranking import add_row_numbers
from vecspark.plans.scratch import ScratchDir
from vecspark.plans.shared import CheckpointedFrame

# Number of sets per block. Each tile compares two blocks.
BLOCK_SETS = 128

_MATRIX_COLUMNS = 1 << 14


def _meets_jaccard_threshold(overlap, total_size, threshold: Fraction):
    """Check whether two sets meet the Jaccard threshold using integer arithmetic. Accepts columns or arrays."""
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )


def explode_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per node and pair of its half keys. Each pair identifies its ``bucket`` in one hash table."""
    exploded = nodes.select("*", posexplode("halves").alias("place", "first"))
    pairs = exploded.withColumn("second", explode(F.slice("halves", 1, col("place"))))
    return pairs.withColumn("bucket", xxhash64("first", "second")).drop(
        "halves", "place", "first", "second"
    )


def links_to_pivots(
    space: ScratchDir, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the (``node``, ``pivot``) pairs that meet the Jaccard threshold."""
    non_pivots = sets.filter(col("node") != col("pivot"))
    counts = non_pivots.groupBy("pivot").agg(count("*").alias("members"))
    pivots = counts.join(
        sets.selectExpr("node AS pivot", "shingles AS pivot_shingles"), "pivot"
    )
    pairs = GroupedTable.written(space, pivots, "pivot").join(non_pivots, "node")
    overlap = size(array_intersect("shingles", "pivot_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("pivot_shingles")
    return pairs.filter(
        _meets_jaccard_threshold(overlap, total_size, threshold)
    ).select("node", "pivot")


def links_within_buckets(
    space: ScratchDir,
    sets: DataFrame,
    components: CheckpointedFrame,
    threshold: Fraction,
) -> DataFrame | None:
    """Return enough links to merge all ``components`` with similar members in the same bucket, or None if there are none.

    A bucket's ``home`` is the component of its most central member. Every such link involves at least one member
    outside that component, flagged as ``stray``.
    """
    labelled = sets.drop("shingles").join(components.for_join(), "node", "left")
    entries = explode_buckets(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    aggs = [
        F.min("size").alias("smallest"),
        max_by("component", "centrality").alias("home"),
    ]
    is_pivot_pair = (min_by("pivot", "node") == F.max("node")) | (
        max_by("pivot", "node") == F.min("node")
    )
    is_unresolved = (F.min("component") != F.max("component")) & ~(
        (count("*") == 2) & is_pivot_pair
    )
    buckets = GroupedTable.of(
        space,
        entries,
        "bucket",
        *aggs,
        is_unresolved.alias("is_open"),
        having=col("is_open"),
    )
    if not buckets.table.rows:
        return None

    membership = struct(
        "bucket", "smallest", (col("component") != col("home")).alias("stray")
    )
    by_node = buckets.join(entries, "node").groupBy("node", "component", "size")
    unresolved = space.table(
        by_node.agg(
            F.min("home").alias("home"), collect_list(membership).alias("seats")
        )
    )

    def can_meet_threshold(entry: Column) -> Column:
        """Check the Jaccard upper bound: a match has at least ``smallest`` shingles and shares at most ``reach``."""
        return _meets_jaccard_threshold(
            least("reach", "size"), col("size") + entry["smallest"], threshold
        )

    with_bounds = _count_shared_shingles(space, unresolved, sets).join(
        unresolved.frame, "node"
    )
    candidates = with_bounds.withColumn(
        "seats", F.filter("seats", can_meet_threshold)
    ).filter(size("seats") > 0)
    numbered, n_candidates = add_row_numbers(
        candidates, ["home", "component", "node"], "number", after=-1
    )
    if not n_candidates:
        return None
    blocks = numbered.withColumn("block", floor(col("number") / BLOCK_SETS))
    block_sets = sets.join(
        _select_with_broadcast_hint(blocks, n_candidates, "node", "component", "block"),
        "node",
    )
    links = space.table(_links_in_tiles(space, blocks, block_sets, threshold))
    return links.frame if links.rows else None


def _select_with_broadcast_hint(
    frame: DataFrame, rows: int, *columns: str
) -> DataFrame:
    """Select 64-bit ``columns``, adding a broadcast hint only if the size estimated from ``rows`` is small enough."""
    return CheckpointedFrame(
        frame.select(*columns), rows, 8 * len(columns) * rows, {}
    ).for_join()


def _count_shared_shingles(
    space: ScratchDir, nodes: CheckpointedFrame, sets: DataFrame
) -> GroupedTable:
    """Count each component's shingles that also occur in another component, as ``reach``.

    The count is used to prune, in linear time, documents that share buckets only because they quote the same passage.
    """
    labelled = sets.join(
        _select_with_broadcast_hint(nodes.frame, nodes.rows, "node", "component"),
        "node",
    )
    shingles = labelled.select(
        "component", explode("shingles").alias("shingle")
    ).distinct()
    frequencies = shingles.groupBy("shingle").agg(
        count("*").alias("owners"), F.min("component").alias("component")
    )
    terms = [
        nodes.frame.select("component", lit(1).alias("members"), lit(0).alias("reach")),
        shingles.select("component", lit(0), lit(1)),
        frequencies.filter(col("owners") == 1).select("component", lit(0), lit(-1)),
    ]
    sums = [F.sum(name).alias(name) for name in ("members", "reach")]
    return GroupedTable.written(
        space,
        terms[0].union(terms[1]).union(terms[2]).groupBy("component").agg(*sums),
        "component",
    )


def _links_in_tiles(
    space: ScratchDir, blocks: DataFrame, block_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find links by comparing each pair of blocks once, if a ``stray`` node in one shares a bucket with the other."""

    def collect_buckets(memberships: Column) -> Column:
        return array_distinct(flatten(collect_list(memberships["bucket"])))

    probe_buckets = collect_buckets(
        F.filter("seats", lambda membership: membership["stray"])
    ).alias("strays")
    by_block = space.write(
        blocks.groupBy("block").agg(
            collect_buckets(col("seats")).alias("buckets"), probe_buckets
        )
    )
    probes = by_block.select(
        col("block").alias("other"), explode("strays").alias("bucket")
    )
    tiles = by_block.select("block", explode("buckets").alias("bucket")).join(
        probes, "bucket"
    )
    tiles = tiles.select(
        least("block", "other").alias("low"), greatest("block", "other").alias("high")
    ).distinct()
    tile_blocks = tiles.withColumn(
        "block", explode(array_distinct(array("low", "high")))
    )
    tile_sets = tile_blocks.join(block_sets, "block").select(
        "low", "high", "component", "shingles"
    )
    return tile_sets.groupBy("low", "high").applyInArrow(
        lambda tile: _link_tile_components(tile, threshold), "node long, component long"
    )


def _link_tile_components(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a spanning forest of the links between the components in a tile."""
    sets = tile["shingles"].combine_chunks()
    components = tile["component"].to_numpy()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    is_similar = _meets_jaccard_threshold(
        _intersection_sizes(sets, sizes), sizes[:, None] + sizes, threshold
    )
    adjacency = is_similar | (components[:, None] == components)
    labels = components
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = min_labels
    return pa.table({"node": components, "component": labels}).filter(
        pa.array(labels != components)
    )


def _intersection_sizes(sets: pa.ListArray, sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying the incidence matrix by its transpose."""
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    rows = np.repeat(np.arange(len(sizes)), sizes)[is_shared[codes]]
    chunk_ids, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]], _MATRIX_COLUMNS
    )
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for chunk_id in np.unique(chunk_ids):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros((len(sizes), columns[in_chunk].max() + 1), np.float32)
        incidence[rows[in_chunk], columns[in_chunk]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
