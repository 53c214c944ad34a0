"""Recall evaluation and incremental maintenance of saved search results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    count_if,
    desc,
    first,
    max_by,
    sort_array,
    struct,
    when,
)

from vecspark.operators.nearest import nearest
from vecspark.operators.scope import Scope
from vecspark.operators.space import Space
from vecspark.plans.ranking import top_n_per_group
from vecspark.plans.shared import checkpoint, checkpoint_with_metrics
from vecspark.plans.skew import broadcast_or_salted_join
from vecspark.sources.snapshots import Snapshot, WriteId

# Relative tolerance for ties with the true k-th score; storing unit vectors introduces rounding error.
_SCORE_TOLERANCE = 1e-12


def agreement(results: DataFrame, exact_results: DataFrame, space: Space) -> DataFrame:
    """Return the ranked ``found_ids``, true ``kth_score`` and ``recall`` for each query in ``exact_results``.

    Recall is the number of hits scoring at least as well as the last exact hit, divided by the number of exact
    hits, so tied records are interchangeable.
    """
    ground_truth = exact_results.groupBy("query_id").agg(
        max_by("score", "rank").alias("kth_score"), count("*").alias("k")
    )
    score_gap = (col("score") - col("kth_score")) * (
        -1 if space.measure == "cosine" else 1
    )
    ranked_hits = sort_array(
        collect_list(when(col("rank").isNotNull(), struct("rank", "record_id")))
    )
    true_positives = count_if(score_gap <= _SCORE_TOLERANCE * F.abs("kth_score"))
    return (
        ground_truth.join(results, "query_id", "left")
        .groupBy("query_id", "kth_score")
        .agg(
            ranked_hits["record_id"].alias("found_ids"),
            (true_positives / first("k")).alias("recall"),
        )
    )


def top_k_by_score(hits: DataFrame, space: Space, k: int) -> DataFrame:
    """Return the top ``k`` hits per query from distinct (``query_id``, ``record_id``, ``score``) rows."""
    score_order = desc("score") if space.measure == "cosine" else asc("score")
    top_hits = top_n_per_group(hits, ["query_id"], [score_order, "record_id"], k)
    return top_hits.select("query_id", "rank", "record_id", "score")


def backfill_incomplete_results(
    results: DataFrame,
    queries: DataFrame,
    records: DataFrame,
    space: Space,
    k: int,
    scope: Scope = Scope(),
) -> DataFrame:
    """Fall back to exact search for usable queries with fewer than ``k`` approximate hits."""
    approx_results = checkpoint(results)
    complete_ids = approx_results.filter(col("rank") == k).select("query_id")
    incomplete_queries = checkpoint_with_metrics(
        queries.filter(space.usable("query_vector")).join(
            complete_ids, "query_id", "left_anti"
        )
    )
    if incomplete_queries.rows == 0:
        return approx_results
    return approx_results.join(complete_ids, "query_id", "left_semi").unionByName(
        nearest(incomplete_queries.frame, records, space, k, scope)
    )


@dataclass(frozen=True)
class SavedSearches:
    """Exact top-``k`` results for saved queries, stored at ``path`` and updated on inserts and deletes."""

    path: str
    queries: DataFrame
    space: Space
    k: int
    scope: Scope = Scope()

    def lists(self) -> DataFrame:
        return self._snapshot().read("lists")

    def add(self, records: DataFrame, write_id: WriteId | None = None) -> None:
        """Search only the given distinct records and merge the hits into the results. Re-adding a record is a no-op."""
        snapshot = self._snapshot()
        if snapshot.has_applied(write_id):
            return
        results = nearest(self.queries, records, self.space, self.k, self.scope)
        if snapshot.version:
            merged = (
                snapshot.read("lists")
                .unionByName(results)
                .drop("rank")
                .dropDuplicates(["query_id", "record_id"])
            )
            results = top_k_by_score(merged, self.space, self.k)
        self._publish(snapshot, results, write_id)

    def remove(self, ids: DataFrame, records: DataFrame) -> None:
        """Remove deleted ids from the results, rerunning only the affected queries against ``records``."""
        snapshot = self._snapshot()
        results = snapshot.read("lists")
        deleted_ids = checkpoint_with_metrics(ids.toDF("record_id").distinct())
        affected_queries = checkpoint_with_metrics(
            broadcast_or_salted_join(results, deleted_ids, ["record_id"])
            .select("query_id")
            .distinct()
        )
        if affected_queries.rows:
            queries = self.queries.join(
                affected_queries.for_join(), "query_id", "left_semi"
            )
            remaining_records = records.join(
                deleted_ids.for_join(), "record_id", "left_anti"
            )
            recomputed = nearest(
                queries, remaining_records, self.space, self.k, self.scope
            )
            self._publish(
                snapshot,
                results.join(
                    affected_queries.for_join(), "query_id", "left_anti"
                ).unionByName(recomputed),
            )

    def _snapshot(self) -> Snapshot:
        return Snapshot.latest(self.queries.sparkSession, self.path)

    @staticmethod
    def _publish(
        base_snapshot: Snapshot, results: DataFrame, write_id: WriteId | None = None
    ) -> None:
        draft = base_snapshot.draft()
        draft.replace("lists", results.select("query_id", "rank", "record_id", "score"))
        draft.publish(write_id)
