"""Query planning for filtered search on an approximate index.

Each query's matching records are counted first, using only the scalar columns. If they are a tiny fraction of the
records, an exact search is cheaper than using the index, and is chosen up front. All other queries use the index,
which applies the filter during the search. A query that finds few matches may have closer ones just outside the
searched area, so it is retried with more effort.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    least,
    lit,
    log2,
    when,
)

from vecspark.operators.counting import count_in_scope
from vecspark.operators.nearest import nearest
from vecspark.operators.scope import Scope
from vecspark.operators.space import Space
from vecspark.plans.shared import (
    checkpoint,
    run_concurrently,
    checkpoint_with_metrics,
    union_all,
)

# A search is complete once it has found this multiple of the requested hits, or all matching records.
_OVERFETCH_MARGIN = 3

_WIDENING_FACTOR = 4


@dataclass
class FilterPlan:
    """The selectivity threshold for exact search, and counts of the queries handled by each strategy.

    A query uses exact search if the fraction of records that pass its filter is below ``exact_below``. ``exact``
    counts those queries, ``searched`` counts index searches by effort level, and ``fallbacks`` counts queries that
    fell back to exact search because the index returned too few results at every effort level.
    """

    exact_below: float = 0.02
    exact: int = 0
    searched: Counter[int] = field(default_factory=Counter)
    fallbacks: int = 0


@dataclass(frozen=True)
class Attempts:
    """An index search that can be retried with increasing effort.

    ``run(queries, limit, effort)`` returns up to ``limit`` results in scope; ``effort`` multiplies the default search
    breadth. Effort beyond ``max_effort`` finds no more results. Unless the search ``adapts`` to a filter by itself,
    the initial effort grows with the square root of the number of records per match.
    """

    run: Callable[[DataFrame, int, int], DataFrame]
    max_effort: float
    adapts: bool = False


def search_in_scope(
    queries: DataFrame,
    records: DataFrame,
    space: Space,
    k: int,
    scope: Scope,
    attempts: Attempts,
    plan: FilterPlan,
) -> DataFrame:
    """Return ``k`` results within each query's ``scope``, or all matches if there are fewer."""
    valid_queries = checkpoint(queries.filter(space.usable("query_vector")))
    match_counts = count_in_scope(valid_queries, records, scope).toDF(
        "query_id", "_matches"
    )
    selectivity = col("_matches") / max(1, records.count())
    initial_effort = (
        lit(1) if attempts.adapts else F.pow(2, F.round(-log2(selectivity) / 2))
    )
    effort = when(selectivity >= plan.exact_below, initial_effort).cast("long")
    metrics = {"efforts": collect_set("_effort"), "exact": count_if(isnull("_effort"))}
    pending = checkpoint_with_metrics(
        valid_queries.join(match_counts, "query_id").withColumn("_effort", effort),
        **metrics,
    )
    plan.exact += pending.metrics["exact"]

    def search_exact(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        return nearest(batch, records, space, k, scope), batch.limit(0)

    def search_index(batch: DataFrame, effort: int) -> tuple[DataFrame, DataFrame]:
        """Return the results of completed queries, and the queries to retry with their next effort level."""
        plan.searched[effort] += batch.count()
        is_last = effort >= attempts.max_effort
        results = checkpoint(attempts.run(batch, _OVERFETCH_MARGIN * k, effort))
        hit_counts = batch.join(
            results.groupBy("query_id").agg(count("*").alias("_met")),
            "query_id",
            "left",
        )
        to_retry = hit_counts.filter(
            coalesce("_met", lit(0))
            < least("_matches", lit(k if is_last else _OVERFETCH_MARGIN * k))
        )
        to_retry = to_retry.drop("_met").withColumn(
            "_effort", lit(None if is_last else _WIDENING_FACTOR * effort).cast("long")
        )
        return (
            results.filter(col("rank") <= k).join(to_retry, "query_id", "left_anti"),
            to_retry,
        )

    result_dfs = []
    while pending.rows:
        tasks = [
            partial(search_index, pending.frame.filter(col("_effort") == e), e)
            for e in pending.metrics["efforts"]
        ]
        tasks += (
            [partial(search_exact, pending.frame.filter("_effort IS NULL"))]
            if pending.metrics["exact"]
            else []
        )
        completed_dfs, retry_dfs = zip(*run_concurrently(queries.sparkSession, tasks))
        result_dfs += completed_dfs
        pending = checkpoint_with_metrics(union_all(retry_dfs), **metrics)
        plan.fallbacks += pending.metrics["exact"]
    return union_all(result_dfs or search_exact(pending.frame)[:1])
