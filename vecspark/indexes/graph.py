"""A persisted k-nearest-neighbour graph, updated incrementally as records are added and removed.

An update processes only the nodes within two hops of the change, and writes only the adjacency lists that changed.
Other nodes are neither shuffled nor rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
)

from vecspark.indexes.descent import Descent, no_ids
from vecspark.indexes.stored import StoredIndex, select_indexable_records
from vecspark.operators.bucket_search import Search
from vecspark.operators.nearest import as_queries, exact_hits
from vecspark.operators.space import Space
from vecspark.plans.shared import (
    CheckpointedFrame,
    checkpoint,
    checkpoint_with_metrics,
    union_all,
)
from vecspark.plans.skew import broadcast_or_salted_join
from vecspark.sources.snapshots import STAMP, with_stamp

_NODE_COLUMNS = "record_id", "cell", "vector", "neighbours"


class NeighbourGraph(StoredIndex):
    """A sorted adjacency list for every valid record. Duplicate vectors are treated as ordinary neighbours."""

    @classmethod
    def build(
        cls, records: DataFrame, space: Space, path: str, **settings
    ) -> NeighbourGraph:
        """Build the graph with NN-Descent. ``settings`` are passed to ``Descent``."""
        nodes = Descent(space, **settings).link(
            select_indexable_records(records, space)
        )
        draft = cls._start(records.sparkSession, path, space)
        draft.properties["settings"] = settings
        draft.replace(
            "edges", with_stamp(nodes.frame.select(*_NODE_COLUMNS), draft.version)
        )
        return cls(draft.publish())

    def edges(self) -> DataFrame:
        """Return one row (``record_id``, ``rank``, ``neighbour_id``, ``score``) per edge."""
        exploded = self._nodes().select(
            "record_id", posexplode("neighbours").alias("place", "edge")
        )
        return exploded.select(
            "record_id",
            (col("place") + 1).alias("rank"),
            col("edge.record_id").alias("neighbour_id"),
            self.space.score(col("edge.cost")).alias("score"),
        )

    def add(self, records: DataFrame) -> NeighbourGraph:
        """Publish a version that includes the given records, whose ids must be new.

        Their neighbours are found by exact search. One descent pass proposes the new records as candidates to those
        neighbours, and a second to the nodes that link to those neighbours.
        """
        descent, stored = self._descent, self._nodes()
        added = checkpoint(
            select_indexable_records(records, self.space).withColumn(
                "cell", lit(0).cast("long")
            )
        )
        all_nodes = stored.drop("neighbours").unionByName(added)
        added_with_neighbours = checkpoint(self._with_exact_lists(added, all_nodes))
        neighbour_ids = checkpoint_with_metrics(
            _get_neighbour_ids(added_with_neighbours).distinct()
        )
        underfilled = stored.filter(size("neighbours") < descent.degree)
        affected = _filter_nodes_by_id(
            stored,
            neighbour_ids.frame,
            _find_referencing_nodes(stored, neighbour_ids),
            underfilled,
        )
        existing_nodes = affected.withColumns(
            {
                "open": ~descent.all_copies(),
                "fresh": no_ids(),
                "was": col("neighbours.record_id"),
            }
        )
        new_nodes = added_with_neighbours.withColumns(
            {"open": lit(False), "fresh": col("neighbours.record_id")}
        )
        nodes = checkpoint_with_metrics(
            union_all([existing_nodes, new_nodes]).withColumn("searched", no_ids())
        )
        return self._publish_changes(
            descent.one_pass(descent.one_pass(nodes)).frame, all_nodes
        )

    def remove(self, ids: DataFrame) -> NeighbourGraph:
        """Publish a version without the given records.

        Adjacency lists that lose neighbours are refilled from the stored lists of their previous neighbours, including
        deleted ones. Lists that lose more than half have too few candidates for that and are recomputed.
        """
        descent = self._descent
        stored = self._nodes()
        deleted_ids = checkpoint_with_metrics(ids.toDF("record_id").distinct())
        remaining = stored.join(deleted_ids.for_join(), "record_id", "left_anti")
        lost_neighbours = checkpoint_with_metrics(
            _find_referencing_nodes(remaining, deleted_ids).toDF("record_id", "lost")
        )
        affected_ids = checkpoint_with_metrics(
            lost_neighbours.frame.select("record_id")
        )
        neighbour_ids = stored.select(
            "record_id", col("neighbours.record_id").alias("ids")
        )
        neighbour_ids = neighbour_ids.join(
            affected_ids.for_join(), "record_id", "left_semi"
        ).select(explode("ids").alias("record_id"))
        subgraph = _filter_nodes_by_id(
            stored,
            affected_ids.frame,
            neighbour_ids,
            _find_referencing_nodes(remaining, affected_ids),
        )
        is_repairable = coalesce(2 * array_size("lost") <= descent.degree, lit(False))
        state_cols = {
            "open": is_repairable & ~descent.all_copies(),
            "fresh": col("neighbours.record_id"),
            "searched": no_ids(),
        }
        before = checkpoint_with_metrics(
            subgraph.join(lost_neighbours.for_join(), "record_id", "left").withColumns(
                state_cols
            )
        )
        remaining_edges = F.filter(
            "neighbours", lambda edge: ~array_contains("lost", edge.record_id)
        )
        pruned = before.frame.filter("lost IS NOT NULL").drop(*state_cols)
        pruned = pruned.withColumns(
            {"was": col("neighbours.record_id"), "neighbours": remaining_edges}
        )
        vectors = checkpoint(
            _filter_nodes_by_id(
                remaining, before.frame, _get_neighbour_ids(before.frame)
            ).drop("neighbours")
        )
        removed_ids = stored.select("record_id").join(
            deleted_ids.for_join(), "record_id", "left_semi"
        )
        return self._publish_changes(
            descent.one_pass(before, pruned, vectors).frame, remaining, removed_ids
        )

    def _nodes(self) -> DataFrame:
        return self.snapshot.unmarked("edges").drop(STAMP)

    @property
    def _descent(self) -> Descent:
        return Descent(self.space, **self.snapshot.properties["settings"])

    def _with_exact_lists(self, nodes: DataFrame, candidates: DataFrame) -> DataFrame:
        queries = as_queries(nodes, "record_id", "vector")
        hits = exact_hits(
            Search(self.space, carry=("cell",)),
            queries,
            candidates,
            self._descent.degree + 1,
        )
        return self._descent.with_lists(nodes, hits)

    def _publish_changes(
        self, nodes: DataFrame, all_nodes: DataFrame, *removed_ids: DataFrame
    ) -> NeighbourGraph:
        """Write the ``nodes`` whose neighbours differ from ``was``, and compact once most rows are tombstoned.

        Adjacency lists that are still underfilled, such as those of heavily duplicated vectors, are first recomputed
        by exact search over ``all_nodes``.
        """
        draft = self.snapshot.draft()
        node_count = all_nodes.count()
        is_underfilled = size("neighbours") < min(self._descent.degree, node_count - 1)
        if not nodes.filter(is_underfilled).isEmpty():
            refilled = self._with_exact_lists(
                nodes.filter(is_underfilled).drop("neighbours"), all_nodes
            )
            nodes = checkpoint(nodes.filter(~is_underfilled).unionByName(refilled))
        changed = nodes.filter("NOT (was <=> neighbours.record_id)")
        stale_ids = changed.filter("was IS NOT NULL").select("record_id")
        draft.mark("edges", union_all([stale_ids, *removed_ids]), draft.version)
        draft.append("edges", with_stamp(changed.select(*_NODE_COLUMNS), draft.version))
        if draft.notes("edges")["marks"] > node_count:
            draft.replace("edges", draft.unmarked("edges"))
        return NeighbourGraph(draft.publish())


def _filter_nodes_by_id(nodes: DataFrame, *id_dfs: DataFrame) -> DataFrame:
    ids = checkpoint_with_metrics(
        union_all(df.select("record_id") for df in id_dfs).distinct()
    )
    return nodes.join(ids.for_join(), "record_id", "left_semi")


def _get_neighbour_ids(nodes: DataFrame) -> DataFrame:
    return nodes.select(explode("neighbours.record_id").alias("record_id"))


def _find_referencing_nodes(nodes: DataFrame, ids: CheckpointedFrame) -> DataFrame:
    """Return the nodes that link to any of ``ids``, with the matching ids in the ``listed`` column."""
    edges = nodes.select(
        col("record_id").alias("source"),
        explode("neighbours.record_id").alias("record_id"),
    )
    matching_edges = broadcast_or_salted_join(edges, ids, ["record_id"])
    return (
        matching_edges.groupBy("source")
        .agg(collect_list("record_id"))
        .toDF("record_id", "listed")
    )
