"""Multi-pass search that expands outwards from each query's nearest cell."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from vecspark.functions.vectors import INFINITY
from vecspark.operators.cells import Cells, ProbeSelector, Probes
from vecspark.operators.space import Space
from vecspark.plans.ranking import MAX_WINDOW_LIMIT, top_n_per_group
from vecspark.plans.shared import checkpoint, union_all

# A query with too few hits probes this many times more cells in the next pass.
PROBE_GROWTH_FACTOR = 64


def run_expanding_search(
    queries: DataFrame,
    run_pass: Callable[[DataFrame, int, int], DataFrame],
    max_cells: int,
    initial_cells: int = 1,
) -> DataFrame:
    """Union the hits of every pass, each run by ``run_pass(queries, num_probed, probe_limit)``.

    A query first probes its nearest cells. Once it has k hits, their highest cost bounds the result, and one more
    pass probes the remaining cells within that bound. A query with fewer hits, e.g. under a selective filter, expands
    its search until it has k hits or has probed every cell. See ``Cells.next_visits``.
    """
    previous_hits: list[DataFrame] = []
    num_probed, probe_limit = 0, initial_cells
    while True:
        hits = run_pass(queries, num_probed, probe_limit)
        queries = queries.filter(col("bound") == INFINITY)
        if probe_limit >= max_cells or queries.isEmpty():
            return union_all([*previous_hits, hits])
        previous_hits.append(checkpoint(hits))
        queries = checkpoint(_with_cost_bounds(queries, union_all(previous_hits)))
        num_probed = probe_limit
        probe_limit = probe_limit * PROBE_GROWTH_FACTOR


def make_probe_selector(
    space: Space,
    num_probed: int,
    probe_limit: int,
    cells_per_block: int,
    effort: float = 1.0,
) -> ProbeSelector:
    """Build the probe selector for one pass. An ``effort`` below 1 scales down each query's search radius."""

    def select_probes(cells: Cells, points: np.ndarray, bounds: np.ndarray) -> Probes:
        search_radii = space.reach(bounds) * np.where(np.isfinite(bounds), effort, 1)
        return cells.next_visits(
            points, search_radii, num_probed, probe_limit, cells_per_block
        )

    return select_probes


def replicate_to_blocks(
    records: DataFrame, cell_column: str, cells_per_block: int
) -> DataFrame:
    """Emit each record under both its cell label and its block label. Unprobed copies are never shuffled."""
    if cells_per_block == 1:
        return records
    return records.withColumn(
        cell_column,
        expr(
            f"explode(array({cell_column}, -1 - {cell_column} div {cells_per_block}))"
        ),
    )


def _with_cost_bounds(queries: DataFrame, hits: DataFrame) -> DataFrame:
    """Bound each query with at least k hits by its k-th lowest cost, or by its maximum if k is too large to sort."""
    is_small_k = col("k") <= MAX_WINDOW_LIMIT
    kth_hits = top_n_per_group(
        hits.filter(is_small_k), ["query_id"], ["cost"], MAX_WINDOW_LIMIT
    ).filter("rank = k")
    max_costs = (
        hits.filter(~is_small_k)
        .groupBy("query_id", "k")
        .agg(count("*").alias("found"), F.max("cost").alias("cost"))
    )
    bounds = union_all([kth_hits, max_costs.filter("found >= k")]).selectExpr(
        "query_id", "cost AS _new_bound"
    )
    joined = queries.join(bounds, "query_id", "left")
    return joined.withColumn("bound", coalesce("_new_bound", "bound")).drop(
        "_new_bound"
    )
