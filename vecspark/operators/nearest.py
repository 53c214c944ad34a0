"""Nearest-neighbour search for a table of queries of any size, without a stored index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least, when

from vecspark.operators.bucket_search import Search
from vecspark.operators.lookups import lookup_records
from vecspark.operators.region_join import RegionJoin
from vecspark.operators.scope import Scope
from vecspark.operators.slabs import RangeBins
from vecspark.operators.space import Space
from vecspark.plans.ranking import MAX_WINDOW_LIMIT
from vecspark.plans.shared import checkpoint, checkpoint_with_metrics
from vecspark.plans.skew import join_null_safe
from vecspark.schema import CollectionSchema

# Up to this many queries, a brute-force scan is cheaper than shuffling the records.
MAX_SCAN_QUERIES = 20_000

# Ranges spanning at most this many bins, each about the size of a cell, are searched by bin.
MAX_NARROW_RANGE_BINS = 8


def as_queries(
    df: DataFrame, id_column: str, vector_column: str, *extra_columns: str | Column
) -> DataFrame:
    """Select and alias columns to match the query schema that searches expect."""
    return df.select(
        col(id_column).alias("query_id"),
        col(vector_column).alias("query_vector"),
        *extra_columns,
    )


def as_records(
    df: DataFrame, id_column: str, vector_column: str, *extra_columns: str | Column
) -> DataFrame:
    """Select and alias columns to match the record schema that searches expect."""
    return df.select(
        col(id_column).alias("record_id"),
        col(vector_column).alias("vector"),
        *extra_columns,
    )


def search_collection(
    queries: DataFrame,
    records: DataFrame,
    declaration: CollectionSchema,
    field_name: str,
    k: int,
    scope: Scope = Scope(),
    carry: Sequence[str] = (),
    keep_unusable: bool = True,
) -> DataFrame:
    """Run ``nearest`` on a collection's vector field, using the dimension and metric from its schema."""
    space = Space.of(declaration.vector(field_name))
    candidates = as_records(
        records,
        declaration.id_column,
        field_name,
        *dict.fromkeys([*scope.record_columns, *carry]),
    )
    return nearest(
        queries, candidates, space, k, scope, carry, keep_unusable=keep_unusable
    )


def nearest(
    queries: DataFrame,
    records: DataFrame,
    space: Space,
    k: int,
    scope: Scope = Scope(),
    carry: Sequence[str] = (),
    exclude_self: bool = False,
    keep_unusable: bool = False,
) -> DataFrame:
    """Return each query's exact top ``k`` records within its ``scope``, or all of them if there are fewer.

    Queries without a usable vector return no rows. Records without one are dropped, or ranked last with a null
    score if ``keep_unusable`` is set. ``exclude_self`` skips the record with the same id as the query.
    """
    search = Search(space, scope, tuple(carry))
    if not keep_unusable:
        records = records.filter(space.usable("vector"))
    return search.ranked(
        exact_hits(search, queries, records, k + exclude_self), k, exclude_self
    )


def exact_hits(
    search: Search, queries: DataFrame, records: DataFrame, k: int | Column
) -> DataFrame:
    """Return unranked hits that include each query's exact top ``k``. ``k`` may be a column of ``queries``.

    Small query sets are broadcast and answered in one scan. Larger ones use a spatially partitioned join, so each
    query is compared only with the cells that can contain one of its hits.
    """
    queries, records = search.prepare(queries, search.needed(records), k)
    checkpointed = checkpoint_with_metrics(queries, largest_k=F.max("k"))
    if checkpointed.is_small and checkpointed.rows <= MAX_SCAN_QUERIES:
        return search.scan(checkpointed.frame, records)

    group_keys = search.scope.same
    if group_keys:
        queried_groups = checkpoint_with_metrics(
            checkpointed.frame.select(*group_keys).distinct()
        )
        if queried_groups.is_small:
            records = join_null_safe(
                records, queried_groups.for_join(), group_keys, "left_semi"
            )
    join = RegionJoin.divide(search, records, checkpointed.metrics["largest_k"])
    if not search.scope.bounds or join.regions.most_cells <= MAX_NARROW_RANGE_BINS:
        return join.search_outwards(checkpointed.frame)
    remaining_queries, narrow_hits = _search_narrow_ranges(join, checkpointed.frame)
    return narrow_hits.unionByName(join.search_outwards(remaining_queries))


def _search_narrow_ranges(
    join: RegionJoin, queries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Search by the range bins of a bounded field where that is cheaper; return the remaining queries and the hits.

    With a narrow range filter, or when all matches are requested, distance-based pruning eliminates very few cells.
    """
    search = join.search
    regions = join.regions
    records = join.records
    bins = RangeBins.sampled(
        records, ["record_id"], records.count(), search.scope, regions.most_cells
    )
    max_bins = least(
        regions.cells_in_group() - 1,
        when(col("k") <= MAX_WINDOW_LIMIT, MAX_NARROW_RANGE_BINS),
    )
    binned_queries = queries.withColumn("_run", bins.narrowest_run())
    binned_queries = checkpoint(
        binned_queries.withColumn(
            "_run", when(col("_run.length") <= max_bins, col("_run"))
        )
    )
    bin_key = explode(expr("sequence(_run.first, _run.first + _run.length - 1)"))
    probes = (
        binned_queries.filter("_run.length > 0")
        .withColumn("_slab", bin_key)
        .drop("_run")
    )
    hits = search.in_buckets(
        probes,
        records.withColumn("_slab", explode(bins.record_keys())),
        "_slab",
        thinned=True,
    )
    return binned_queries.filter("_run IS NULL").drop("_run"), hits


def approximate_nearest(
    queries: DataFrame,
    records: DataFrame,
    space: Space,
    k: int,
    probe_cells: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Return each query's top ``k`` records from its ``probe_cells`` nearest cells, without a stored index.

    If those cells contain fewer than ``k`` records, more cells are probed to fill the result.
    """
    search = Search(space)
    queries, records = search.prepare(
        queries, records.filter(space.usable("vector")), k
    )
    join = RegionJoin.divide(search, search.needed(records), k, seed)
    return search.ranked(
        join.search_cells(
            join.regions.nearest_visits(queries, probe_cells, min_records=k)
        ),
        k,
    )


def rerank(
    candidates: DataFrame,
    queries: DataFrame,
    records: DataFrame,
    space: Space,
    k: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Rerank candidate (``query_id``, ``record_id``) pairs by their vectors; unusable vectors rank last.

    ``carry`` lists columns of ``candidates`` or ``records`` to pass through to the output.
    """
    pairs = lookup_records(candidates.drop("rank", "score"), records, ["record_id"])
    pairs = pairs.join(queries.select("query_id", "query_vector"), "query_id")
    return Search(space, carry=tuple(carry)).ranked(
        pairs.withColumn("cost", space.cost("query_vector", "vector")), k
    )
