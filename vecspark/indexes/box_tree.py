"""A balanced k-d tree with bounding boxes, for exact search in low dimensions (Bentley, 1975).

Node 1 is the root. A node with too many points is split at the median of its box's widest dimension: ordered by that
coordinate and then by id, the first half goes to node 2n and the rest to node 2n + 1. This keeps the tree balanced
regardless of duplicate points. Large nodes find their medians with a distributed sort of that coordinate, one level at
a time, while the subtree of each smaller node is built in a single task.

Boxes are stored in *pages* (subtrees a few levels deep), and a search performs one join per tier of pages.

An update routes each new record to the nearest box at every level and rewrites only the pages above the changed
leaves. Records move only within subtrees that have become unbalanced; see ``box_repair``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    zip_with,
)

from vecspark.functions.matrices import (
    rank_within_runs,
    iter_row_blocks,
    rowwise_dot,
    to_list_array,
    to_matrix,
)
from vecspark.functions.vectors import INFINITY
from vecspark.indexes import box_repair
from vecspark.indexes.filtering import Attempts, FilterPlan
from vecspark.indexes.stored import SearchIndex
from vecspark.operators.bucket_search import Search
from vecspark.operators.nearest import as_queries
from vecspark.operators.scope import Scope
from vecspark.operators.space import Space
from vecspark.plans.buckets import BucketMatches, map_buckets, filter_by_probed_keys
from vecspark.plans.ranking import top_n_per_group, add_row_numbers
from vecspark.plans.shared import (
    CheckpointedFrame,
    checkpoint,
    run_concurrently,
    checkpoint_with_metrics,
    shared_table,
    union_all,
)
from vecspark.plans.skew import broadcast_or_salted_join
from vecspark.sources.skipping import KeyedTable
from vecspark.sources.snapshots import STAMP, with_stamp

# Maximum number of points in a subtree built by a single task.
TASK_POINTS = 131_072

PAGE_LEVELS = 8

# Up to this many soft-deleted rows never justify rebuilding the tree.
_TIDY_FROM = 10_000

# Number of nearby leaves scanned for the initial distance bound. More are scanned if they may hold fewer than k hits.
_FIRST_LEAVES = 4

# A query with too few matches retries with these multiples of the initial leaf count, then scans all leaves.
_WIDENINGS = 8, 64

_BOX = "node", "members", "low", "high", "split_position"
_GROWN_SCHEMA = (
    "node long, members long, low array<double>, high array<double>, split_position int"
)


class BoxTree(SearchIndex):
    """A k-d tree index that stores nodes and their boxes in ``pages``, and valid ``records`` sorted by ``leaf``."""

    @classmethod
    def build(
        cls, records: DataFrame, space: Space, path: str, leaf_size: int = 40
    ) -> BoxTree:
        if leaf_size < 1:
            raise ValueError(
                f"A leaf needs room for at least one record, got {leaf_size}"
            )
        tree = cls(cls._start(records.sparkSession, path, space))
        tree.snapshot.properties |= {"leaf_size": leaf_size, "records": 0, "stamp": 0}
        tree._add(records)
        return cls(tree.snapshot.publish())

    def nodes(self) -> DataFrame:
        """Return each ``node`` with its ``members`` count, box (``low``, ``high``) and 1-based ``split_position``."""
        return self._pages().select(inline("boxes"))

    def is_empty(self) -> bool:
        return not self.snapshot.properties["records"]

    def search(
        self,
        queries: DataFrame,
        k: int,
        on_read: Callable[[int], object] = lambda pairs: None,
        scope: Scope = Scope(),
        plan: FilterPlan | None = None,
    ) -> DataFrame:
        """Return the exact top ``k`` records in each query's ``scope``.

        Hits from a few nearby leaves determine a search radius, and the remaining leaves are read only if their boxes
        lie within it. ``on_read`` is called with the number of records scanned in each step.
        """
        exact_search = partial(
            self._exact_results, Search(self.space, scope), k, on_read
        )
        if scope == Scope():
            return exact_search(queries)
        return self._in_scope(
            queries,
            k,
            scope,
            Attempts(lambda pending, *_: exact_search(pending), 1, adapts=True),
            plan,
        )

    def nodes_within(self, queries: DataFrame) -> DataFrame:
        """Return ``query_id``, ``node`` and ``distance`` for the boxes within each valid query's ``radius``."""
        valid_queries = queries.filter(self.space.usable("query_vector"))
        return self._descend(checkpoint_with_metrics(valid_queries)).select(
            "query_id", "node", "distance"
        )

    def _exact_results(
        self,
        search: Search,
        k: int,
        on_read: Callable[[int], object],
        queries: DataFrame,
    ) -> DataFrame:
        prepared, records = search.prepare(queries, self.records(), k)
        all_queries = checkpoint_with_metrics(
            prepared.withColumn("radius", lit(INFINITY))
        )

        def search_leaves(
            leaves: DataFrame, bounded_queries: CheckpointedFrame
        ) -> DataFrame:
            leaves = leaves.selectExpr("query_id", "node AS leaf", "members")
            unvisited = (
                leaves.join(union_all(visited), ["query_id", "leaf"], "left_anti")
                if visited
                else leaves
            )
            unvisited = checkpoint_with_metrics(unvisited, members=F.sum("members"))
            on_read(unvisited.metrics["members"] or 0)
            visited.append(unvisited.frame.drop("members"))
            probes = broadcast_or_salted_join(
                visited[-1], bounded_queries, ["query_id"]
            ).select(*prepared.columns, "leaf")
            return search.in_buckets(probes, records, "leaf")

        def search_nearest_leaves(
            pending: CheckpointedFrame, width: int, *previous_hits: DataFrame
        ) -> CheckpointedFrame:
            hits = search_leaves(
                _select_nearest_nodes(
                    self._descend(pending, width).filter("is_leaf"), width
                ),
                pending,
            )
            ranked = top_n_per_group(
                union_all([hits, *previous_hits]),
                ["query_id"],
                ["cost", "record_id"],
                k,
            )
            return checkpoint_with_metrics(ranked, full=count_if(col("rank") == k))

        def get_cost_bounds() -> DataFrame:
            return top_hits.frame.filter(col("rank") == k).selectExpr(
                "query_id", "cost AS bound"
            )

        visited = []
        width = _FIRST_LEAVES + math.ceil(2 * k / self._leaf_size)
        top_hits = search_nearest_leaves(all_queries, width)
        for factor in _WIDENINGS:
            if (
                top_hits.metrics["full"] < all_queries.rows
                and factor * width < self.snapshot.properties["records"]
            ):
                pending = checkpoint_with_metrics(
                    all_queries.frame.join(get_cost_bounds(), "query_id", "left_anti")
                )
                top_hits = search_nearest_leaves(
                    pending, factor * width, top_hits.frame
                )
        bounded_queries = (
            all_queries.frame.drop("bound")
            .join(get_cost_bounds(), "query_id", "left")
            .fillna(INFINITY, ["bound"])
        )
        bounded_queries = checkpoint_with_metrics(
            bounded_queries.withColumn("radius", self._reach("bound"))
        )
        remaining_hits = search_leaves(
            self._descend(bounded_queries).filter("is_leaf"), bounded_queries
        )
        return search.ranked(top_hits.frame.drop("rank").unionByName(remaining_hits), k)

    def _descend(
        self, queries: CheckpointedFrame, width: int | None = None
    ) -> DataFrame:
        """Return the nodes within each query's radius, limited to the ``width`` nearest per page level if given."""
        pages = self._pages()
        columns = ["query_id", "query_vector", "radius", "page"]
        flags = "false AS is_leaf", "false AS goes_on"
        schema = queries.frame.selectExpr(
            "query_id", "0L AS node", "0L AS members", "0D AS distance", *flags
        ).schema
        page_probes = queries.frame.withColumn("page", lit(1).cast("long"))
        tiers = []
        while True:
            traverse = partial(_traverse_pages, self.space, width)
            visited = map_buckets(
                checkpoint_with_metrics(page_probes.select(columns)),
                pages,
                ["page"],
                traverse,
                schema,
                right_is_stored=True,
            )
            visited = checkpoint_with_metrics(visited, going_on=count_if("goes_on"))
            tiers.append(visited.frame)
            if not visited.metrics["going_on"]:
                return union_all(tiers)
            frontier = visited.frame.filter("goes_on")
            frontier = _select_nearest_nodes(frontier, width) if width else frontier
            children = frontier.selectExpr(
                "query_id", "explode(array(2 * node, 2 * node + 1)) AS page"
            )
            page_probes = broadcast_or_salted_join(children, queries, ["query_id"])

    def _reach(self, cost: str) -> Column:
        space = self.space

        @arrow_udf("double")
        def cost_to_radius(costs: pa.Array) -> pa.Array:
            return pa.array(
                space.reach(costs.to_numpy())
                * (1 + 4 * space.dim * np.finfo(float).eps)
            )

        return cost_to_radius(cost)

    @property
    def _leaf_size(self) -> int:
        return self.snapshot.properties["leaf_size"]

    @property
    def _by_id(self) -> KeyedTable:
        return KeyedTable(self.snapshot, "records", ("record_id",))

    def _pages(self) -> DataFrame:
        return self.snapshot.unmarked("pages").drop(STAMP)

    def _sharing_pages(self, nodes: DataFrame) -> DataFrame:
        """Return all stored nodes on the pages that contain the given nodes."""
        return filter_by_probed_keys(
            self._pages(), nodes.select(_page_id()), ["page"]
        ).select(inline("boxes"))

    def _add(self, records: DataFrame) -> None:
        valid_records = records.filter(self.space.usable("vector"))
        if self.is_empty():
            self._plant(valid_records)
            return
        valid_records = checkpoint(valid_records)
        paths = self._descend(
            checkpoint_with_metrics(
                as_queries(
                    valid_records, "record_id", "vector", lit(INFINITY).alias("radius")
                )
            ),
            width=1,
        )
        leaves = _select_nearest_nodes(paths.filter("is_leaf"), 1).selectExpr(
            "query_id AS record_id", "node AS leaf"
        )
        inserts = checkpoint(valid_records.join(leaves, "record_id"))
        self._repair(inserts, gone=inserts.limit(0))

    def _delete(self, ids: DataFrame) -> None:
        deletes = checkpoint(
            self._by_id.fetch(checkpoint(ids)).select("record_id", "leaf")
        )
        self._repair(self.records().limit(0), deletes)

    def _tidy(self) -> None:
        """Rebuild the tree once its soft-deleted records or boxes outnumber its live records."""
        tombstone_counts = {
            name: self.snapshot.notes(name).get("marks", 0)
            for name in ("records", "pages")
        }
        if max(
            tombstone_counts["records"], tombstone_counts["pages"] << PAGE_LEVELS
        ) > max(_TIDY_FROM, self.snapshot.properties["records"]):
            self._rewrite()
        self._by_id.summarize(lazily=True)

    def _rewrite(self) -> None:
        self._plant(self.records().drop("leaf"))

    def _plant(self, valid_records: DataFrame) -> None:
        points = checkpoint_with_metrics(
            _to_node_points(
                valid_records.withColumn("leaf", lit(1).cast("long")), self.space
            )
        )
        self.snapshot.tables, self.snapshot.properties["records"] = {}, points.rows
        self._append(*_build_tree(points, points.rows, self.space.dim, self._leaf_size))

    def _repair(self, inserts: DataFrame, gone: DataFrame) -> None:
        """Add ``inserts`` to their ``leaf`` and delete ``gone``, then update the ancestor boxes and rebalance."""
        snapshot = self.snapshot
        deleted_ids = checkpoint_with_metrics(gone.select("record_id"))
        affected_leaves = checkpoint_with_metrics(
            inserts.select("leaf").union(gone.select("leaf")).distinct()
        )
        if not affected_leaves.rows:
            return
        retained_records = self.records().join(
            deleted_ids.for_join(), "record_id", "left_anti"
        )

        def get_leaf_points(leaves: DataFrame) -> DataFrame:
            return _to_node_points(
                filter_by_probed_keys(
                    retained_records.unionByName(inserts), leaves, ["leaf"]
                ),
                self.space,
            )

        paths = checkpoint_with_metrics(
            box_repair.get_path_nodes_and_siblings(affected_leaves.frame.toDF("node"))
        )
        path_boxes = self._sharing_pages(paths.frame).join(paths.for_join(), "node")
        recomputed = box_repair.recompute_boxes(
            path_boxes, get_leaf_points(affected_leaves.frame), self.space.dim
        )
        recomputed = checkpoint_with_metrics(recomputed, records=F.max("members"))
        changed = recomputed.frame.filter("touched").select(*_BOX)
        stale_nodes = changed.select("node")
        nodes = changed.filter("members > 0")
        tombstone_ids = deleted_ids.frame

        unbalanced_roots = box_repair.find_unbalanced_subtrees(
            recomputed.frame, self._leaf_size
        )
        if unbalanced_roots.rows:
            subtree_nodes = checkpoint_with_metrics(
                box_repair.under(
                    self._pages().select(explode("boxes.node").alias("node")),
                    unbalanced_roots,
                )
            )
            subtree_points = broadcast_or_salted_join(
                get_leaf_points(subtree_nodes.frame.selectExpr("node AS leaf")),
                subtree_nodes,
                ["node"],
            )
            subtree_points = checkpoint_with_metrics(
                subtree_points.withColumn("node", col("top")).drop("top")
            )
            rebuilt_nodes, reassigned = _build_tree(
                subtree_points,
                unbalanced_roots.metrics["largest"],
                self.space.dim,
                self._leaf_size,
            )
            stale_nodes = stale_nodes.union(subtree_nodes.frame.select("node"))
            tombstone_ids = tombstone_ids.union(reassigned.select("record_id"))
            nodes = nodes.join(
                subtree_nodes.for_join(), "node", "left_anti"
            ).unionByName(rebuilt_nodes)
            inserts = inserts.join(
                reassigned.select("record_id"), "record_id", "left_anti"
            ).unionByName(reassigned)

        stale_nodes = checkpoint_with_metrics(stale_nodes.distinct())
        unchanged_nodes = self._sharing_pages(stale_nodes.frame).join(
            stale_nodes.for_join(), "node", "left_anti"
        )
        # Deletes and inserts in the same version may move the same record, so each operation gets its own stamp.
        snapshot.properties |= {
            "stamp": snapshot.properties["stamp"] + 1,
            "records": recomputed.metrics["records"],
        }
        tombstones = {
            "records": tombstone_ids,
            "pages": stale_nodes.frame.select(_page_id()).distinct(),
        }
        run_concurrently(
            snapshot.spark,
            [
                partial(snapshot.mark, *name_and_keys, snapshot.properties["stamp"])
                for name_and_keys in tombstones.items()
            ],
        )
        self._append(unchanged_nodes.unionByName(nodes), inserts)

    def _append(self, nodes: DataFrame, assigned_records: DataFrame) -> None:
        snapshot = self.snapshot
        stamp = self.snapshot.properties["stamp"]
        pages = nodes.groupBy(_page_id()).agg(
            sort_array(collect_list(struct(*_BOX))).alias("boxes")
        )
        tables = {
            "pages": pages.orderBy("page"),
            "records": assigned_records.orderBy("leaf", "record_id"),
        }
        run_concurrently(
            snapshot.spark,
            [
                partial(snapshot.append, name, with_stamp(df, stamp))
                for name, df in tables.items()
            ],
        )


def _page_id() -> Column:
    return expr(f"shiftright(node, (length(bin(node)) - 1) % {PAGE_LEVELS}) AS page")


def _to_node_points(assigned_records: DataFrame, space: Space) -> DataFrame:
    """Add each record's ``point`` and rename ``leaf`` to ``node``. Other columns are prefixed to avoid collisions."""
    prefixed_columns = [
        col(name).alias(f"_{name}")
        for name in assigned_records.columns
        if name not in ("record_id", "leaf")
    ]
    return assigned_records.select(
        "record_id",
        *prefixed_columns,
        _point(space, "vector").alias("point"),
        col("leaf").alias("node"),
    )


def _build_tree(
    points: CheckpointedFrame, largest: int, dim: int, leaf_size: int
) -> tuple[DataFrame, DataFrame]:
    """Build the subtree of each ``node`` (up to ``largest`` points). Return all nodes and the records with their leaf."""
    level = points.frame
    row_count = points.rows
    max_task_points = max(leaf_size, TASK_POINTS)
    upper_nodes = []
    small_node_points = []
    while largest > max_task_points:
        large_nodes = checkpoint_with_metrics(
            _compute_boxes(level, dim).filter(col("members") > max_task_points),
            members=F.sum("members"),
        )
        if large_nodes.metrics["members"] < row_count:
            small_node_points.append(
                level.join(large_nodes.for_join(), "node", "left_anti")
            )
        level = _split_at_median(level, large_nodes)
        row_count = large_nodes.metrics["members"]
        largest = math.ceil(largest / 2)
        upper_nodes.append(large_nodes.frame)

    def build_subtree(table: pa.Table) -> pa.Table:
        return _build_subtree(table, dim, leaf_size)

    record_schema = level.drop("point", "node").schema.toNullable()
    subtrees = union_all([level, *small_node_points]).groupBy("node")
    subtree_rows = checkpoint(
        subtrees.applyInArrow(
            build_subtree, f"{_GROWN_SCHEMA}, {record_schema.toDDL()}"
        )
    )
    columns = [col(name).alias(name.removeprefix("_")) for name in record_schema.names]
    assigned_records = subtree_rows.filter("members IS NULL").select(
        *columns, col("node").alias("leaf")
    )
    return (
        union_all(
            [subtree_rows.filter("members IS NOT NULL").select(*_BOX), *upper_nodes]
        ),
        assigned_records,
    )


def _select_nearest_nodes(nodes: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(nodes, ["query_id"], ["distance", "node"], count)


def _point(space: Space, vector: str) -> Column:
    @arrow_udf("array<double>")
    def to_points(vectors: pa.Array) -> pa.Array:
        return to_list_array(space.points(vectors) + 0.0)

    return to_points(vector)


def _compute_boxes(level: DataFrame, dim: int) -> DataFrame:
    bounds = [
        array(*[agg_fn(col("point")[position]) for position in range(dim)])
        for agg_fn in (F.min, F.max)
    ]
    boxes = level.groupBy("node").agg(F.count("*"), *bounds).toDF(*_BOX[:-1])
    extents = zip_with("high", "low", lambda high, low: high - low)
    return boxes.withColumn(
        "split_position", array_position(extents, array_max(extents)).cast("int")
    )


def _split_at_median(level: DataFrame, boxes: CheckpointedFrame) -> DataFrame:
    """Assign each point to a child of its node, sorting only the split coordinates.

    As long as the medians can be broadcast, points are assigned on read and are not materialized again.
    """
    sort_key = struct(
        element_at("point", col("split_position")).alias("element"), "record_id"
    )
    keyed = broadcast_or_salted_join(level, boxes, ["node"]).select(
        "node", "split_position", sort_key.alias("place")
    )
    numbered, _ = add_row_numbers(keyed, ["node", "place"], "number")
    median_row_numbers = numbered.groupBy("node").agg(
        expr("min(number) + count(1) div 2 AS number")
    )
    medians = checkpoint_with_metrics(
        numbered.join(
            broadcast(median_row_numbers) if boxes.is_small else median_row_numbers,
            ["node", "number"],
        ),
        shared_table,
    )
    child = 2 * col("node") + (sort_key >= col("place")).cast("long")
    next_level = (
        broadcast_or_salted_join(level, medians, ["node"])
        .withColumn("node", child)
        .select(level.columns)
    )
    return next_level if medians.is_small else shared_table(next_level)


def _build_subtree(table: pa.Table, dim: int, leaf_size: int) -> pa.Table:
    """Build the subtree of the table's node. Return one row per node, and one per record with its leaf as ``node``."""
    points = to_matrix(table["point"], dim)
    id_ranks = pc.rank(table["record_id"]).to_numpy()
    boxes, leaves = [], np.zeros(len(table), np.int64)
    stack = [(table["node"][0].as_py(), np.arange(len(table)))]
    while stack:
        node, members = stack.pop()
        low = points[members].min(axis=0)
        high = points[members].max(axis=0)
        split_dim = int((high - low).argmax())
        should_split = len(members) > leaf_size
        boxes.append(
            (node, len(members), low, high, split_dim + 1 if should_split else None)
        )
        leaves[members] = node
        if should_split:
            sorted_members = members[
                np.lexsort((id_ranks[members], points[members, split_dim]))
            ]
            stack += zip(
                (2 * node, 2 * node + 1),
                np.split(sorted_members, [len(sorted_members) // 2]),
            )
    *columns, split_positions = zip(*boxes)
    nodes = pa.table([*map(list, columns), pa.array(split_positions, pa.int32())], _BOX)
    records = table.drop_columns(["point", "node"]).append_column(
        "node", pa.array(leaves)
    )
    return pa.concat_tables([nodes, records], promote_options="default")


def _traverse_pages(
    space: Space, width: int | None, queries: pa.Table, meetings: BucketMatches
) -> Iterator[pa.RecordBatch]:
    """Traverse each query's page top-down, pruning the subtrees of nodes outside the query's radius."""
    points = space.points(queries["query_vector"])
    radii = queries["radius"].to_numpy()
    for pages, buckets in meetings:
        for query_indices, (page,) in buckets:
            nodes, members, lows, highs, split_positions = pages["boxes"][
                page
            ].values.flatten()
            nodes = nodes.to_numpy()
            members = members.to_numpy()
            is_leaf = split_positions.is_null().to_numpy(False)
            lows = to_matrix(lows, space.dim)
            highs = to_matrix(highs, space.dim)
            first_child = nodes.searchsorted(2 * nodes)
            has_child_pages = ~is_leaf & (first_child == len(nodes))
            for block in iter_row_blocks(len(query_indices), len(nodes) * space.dim):
                query_rows = query_indices[block]
                node_rows = np.zeros(len(query_indices[block]), np.int64)
                while len(query_rows):
                    deltas = points[query_rows] - points[query_rows].clip(
                        lows[node_rows], highs[node_rows]
                    )
                    distances = np.sqrt(rowwise_dot(deltas, deltas))
                    selected = np.flatnonzero(distances <= radii[query_rows])
                    if width:
                        selected = selected[
                            np.lexsort((distances[selected], query_rows[selected]))
                        ]
                        selected = selected[
                            rank_within_runs(query_rows[selected]) < width
                        ]
                    query_rows = query_rows[selected]
                    node_rows = node_rows[selected]
                    columns = {
                        "query_id": queries["query_id"].take(query_rows),
                        "node": nodes[node_rows],
                        "members": members[node_rows],
                    }
                    columns |= {
                        "distance": distances[selected],
                        "is_leaf": is_leaf[node_rows],
                        "goes_on": has_child_pages[node_rows],
                    }
                    yield from pa.table(columns).to_batches()
                    should_expand = ~(is_leaf | has_child_pages)[node_rows]
                    query_rows = np.repeat(query_rows[should_expand], 2)
                    node_rows = (
                        first_child[node_rows[should_expand], None] + [0, 1]
                    ).ravel()
