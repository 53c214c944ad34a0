"""Validate, count matches for and execute a DataFrame of search requests.

A request has a ``search_no``, a ``collection``, a list of ``filters``, optionally a ``vector_field`` with a
``query_vector``, ``max_rows`` and ``with_vectors``. All requests for the same field of a collection run as one
batched search, in which each is compared only with the records that match its equality filters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    conv,
    greatest,
    isnull,
    lit,
    rpad,
    size,
    when,
)

from vecspark.functions.predicates import COMPARISONS, all_of, first_matching_reason
from vecspark.functions.vectors import dimension
from vecspark.operators.bucket_search import Search
from vecspark.operators.counting import count_in_scope
from vecspark.operators.lookups import Collections, union_collections, lookup_records
from vecspark.operators.nearest import exact_hits
from vecspark.operators.request_filters import RequestFilters, filter_shape
from vecspark.operators.space import Space
from vecspark.plans.ranking import MAX_WINDOW_LIMIT, top_n_per_group
from vecspark.plans.shared import (
    checkpoint,
    run_concurrently,
    checkpoint_with_metrics,
    union_all,
)
from vecspark.plans.skew import broadcast_or_salted_join
from vecspark.schema import CollectionSchema, names

_NO_LIMIT = 1 << 62

# Requests with the same values in these columns are batched into one search.
_REQUEST_GROUP_COLUMNS = "collection", "ranked_by", "is_long"

# Returns unranked hits with a ``score`` for similarity requests on the named vector field.
SimilaritySearch = Callable[[str, DataFrame, RequestFilters, DataFrame], DataFrame]


def request_rejection_reason(
    schemas: Iterable[CollectionSchema], filters_only: bool = False
) -> Column:
    """Return each request's rejection reason, or null if valid. ``filters_only`` skips similarity and limit checks."""
    reason = lit("unknown_collection")
    for schema in schemas:
        checks = _filter_checks(schema) + (
            [] if filters_only else _search_checks(schema)
        )
        reason = when(
            col("collection") == schema.name, first_matching_reason(*checks)
        ).otherwise(reason)
    return reason


def similarity_rejection_reason(schemas: Iterable[CollectionSchema]) -> Column:
    """Extend ``request_rejection_reason`` to also reject requests without a vector field or a limit."""
    unsupported_reason = first_matching_reason(
        (isnull("vector_field"), "no_similarity"), (isnull("max_rows"), "no_limit")
    )
    return coalesce(request_rejection_reason(schemas), unsupported_reason)


def count_matches(requests: DataFrame, collections: Collections) -> DataFrame:
    """Count the matching records per ``search_no``. The count is null if the filters are invalid."""
    distinct_requests = requests.select(
        "search_no", "collection", _filters_or_empty()
    ).dropDuplicates(["search_no"])
    checked_requests = checkpoint(
        distinct_requests.withColumn(
            "reason", request_rejection_reason(collections, filters_only=True)
        )
    )
    valid_requests = checked_requests.filter("reason IS NULL")

    def count_group_matches(group: Row) -> DataFrame:
        filters = RequestFilters(
            _get_collection_schema(collections, group.collection),
            group.shapes,
            split_by_bounds=True,
        )
        queries = filters.queries(
            valid_requests.filter(col("collection") == group.collection)
        )
        return count_in_scope(
            queries, filters.records(collections[filters.declaration]), filters.scope
        )

    groups = (
        valid_requests.groupBy("collection")
        .agg(collect_set(filter_shape()).alias("shapes"))
        .collect()
    )
    counts = run_concurrently(
        requests.sparkSession, [partial(count_group_matches, group) for group in groups]
    )
    default_counts = checked_requests.selectExpr(
        "search_no AS query_id", "if(reason IS NULL, 0L, NULL) AS matches"
    )
    return (
        union_all([default_counts, *counts])
        .groupBy("query_id")
        .agg(F.sum("matches"))
        .toDF("search_no", "matches")
    )


def answer(
    requests: DataFrame,
    collections: Collections,
    similar: SimilaritySearch | None = None,
) -> DataFrame:
    """Execute distinct, valid requests and return their hits (``search_no``, ``rank``, ``record_id``, ``score``).

    Similarity requests with a limit are ranked by the field's metric, using exact search unless ``similar`` is given.
    All others return their matches in id order with a null score. Requests with a large limit or no limit are searched
    and ranked separately, so the remaining requests' hits can be truncated before the shuffle.
    """
    requests = requests.select(
        "search_no",
        "collection",
        _filters_or_empty(),
        "query_vector",
        when(col("max_rows").isNotNull(), col("vector_field")).alias("ranked_by"),
        coalesce(col("max_rows").cast("long"), lit(_NO_LIMIT)).alias("k"),
    )
    requests = requests.withColumn("is_long", col("k") > MAX_WINDOW_LIMIT)

    def search_group(group: Row) -> DataFrame:
        filters = RequestFilters(
            _get_collection_schema(collections, group.collection), group.shapes
        )
        group_requests = requests.filter(
            all_of(col(name).eqNullSafe(group[name]) for name in _REQUEST_GROUP_COLUMNS)
        )
        search_fn = (
            _search_by_id_order
            if group.ranked_by is None
            else partial(similar or _search_by_similarity, group.ranked_by)
        )
        return search_fn(group_requests, filters, collections[filters.declaration])

    aggregations = collect_set(filter_shape()).alias("shapes"), F.max("k").alias("k")
    groups = requests.groupBy(*_REQUEST_GROUP_COLUMNS).agg(*aggregations).collect()
    empty_hits = (
        union_collections(collections)
        .selectExpr("0L query_id", "0L k", "0D cost", "record_id", "0D score")
        .limit(0)
    )

    def search_and_rank(has_large_limit: bool) -> DataFrame:
        selected_groups = [
            group for group in groups if group.is_long == has_large_limit
        ]
        hits = union_all(
            [
                empty_hits,
                *run_concurrently(
                    requests.sparkSession,
                    [partial(search_group, group) for group in selected_groups],
                ),
            ]
        )
        return top_n_per_group(
            hits,
            ["query_id"],
            ["cost", "record_id"],
            max([group.k for group in selected_groups], default=1),
        )

    ranked = union_all(
        run_concurrently(
            requests.sparkSession,
            [partial(search_and_rank, False), partial(search_and_rank, True)],
        )
    )
    return ranked.filter("rank <= k").selectExpr(
        "query_id AS search_no", "bigint(rank) AS rank", "record_id", "score"
    )


def with_requested_vectors(
    hits: DataFrame, requests: DataFrame, collections: Collections
) -> DataFrame:
    """Add a column per vector field to the hits, populated only for requests that set ``with_vectors``."""
    lookup_targets = checkpoint_with_metrics(
        requests.selectExpr(
            "search_no", "if(with_vectors, collection, NULL) AS collection"
        )
    )
    hits = checkpoint(broadcast_or_salted_join(hits, lookup_targets, ["search_no"]))
    vector_names = dict.fromkeys(
        name for schema in collections for name in names(schema.vectors)
    )
    vectors = union_collections(collections).select(
        "collection", "record_id", *vector_names
    )
    enriched_hits = lookup_records(
        hits.filter("collection IS NOT NULL"), vectors, ["collection", "record_id"]
    )
    return union_all([hits.filter("collection IS NULL"), enriched_hits]).drop(
        "collection"
    )


def _filter_checks(declaration: CollectionSchema) -> list[tuple[Column, str]]:
    def has_invalid_filter(attribute: str, allowed: Iterable[str]) -> Column:
        return (
            size(
                array_except(
                    col(f"filters.{attribute}"),
                    lit(list(allowed)).cast("array<string>"),
                )
            )
            > 0
        )

    return [
        (has_invalid_filter("collection", [declaration.name]), "foreign_filter"),
        (has_invalid_filter("field", names(declaration.scalars)), "unknown_field"),
        (has_invalid_filter("op", COMPARISONS), "unknown_op"),
    ]


def _search_checks(declaration: CollectionSchema) -> list[tuple[Column, str]]:
    vector_field = col("vector_field")
    checks = [
        (
            vector_field.isNotNull() & ~vector_field.isin(names(declaration.vectors)),
            "unknown_vector_field",
        )
    ]
    for field in declaration.vectors:
        checks += [
            (
                (vector_field == field.name)
                & ~dimension(col("query_vector")).eqNullSafe(field.dim),
                "wrong_length",
            ),
            (
                (vector_field == field.name) & ~Space.of(field).usable("query_vector"),
                "bad_values",
            ),
        ]
    return [*checks, (col("max_rows") < 1, "bad_limit")]


def _filters_or_empty() -> Column:
    return coalesce("filters", array()).alias("filters")


def _get_collection_schema(collections: Collections, name: str) -> CollectionSchema:
    return next(schema for schema in collections if schema.name == name)


def _search_by_similarity(
    field_name: str, requests: DataFrame, filters: RequestFilters, records: DataFrame
) -> DataFrame:
    space = Space.of(filters.declaration.vector(field_name))
    hits = _run_exact_search(requests, filters, records, space, col(field_name))
    return hits.withColumn("score", space.score(col("cost")))


def _search_by_id_order(
    requests: DataFrame, filters: RequestFilters, records: DataFrame
) -> DataFrame:
    """Find the lowest ids with a 1-D nearest-neighbour search around zero, which prunes the higher id ranges.

    Ids that map to the same coordinate, such as those that exceed double precision, tie and are then ordered by id.
    """
    record_id = col(filters.declaration.id_column)
    if filters.declaration.ids == "uuid":
        record_id = conv(rpad(F.hex(record_id), 14, "0"), 16, 10)
    coordinate = greatest(record_id.cast("double"), lit(0.0))
    return _run_exact_search(
        requests.withColumn("query_vector", array(lit(0.0))),
        filters,
        records,
        Space(1),
        array(coordinate),
    )


def _run_exact_search(
    requests: DataFrame,
    filters: RequestFilters,
    records: DataFrame,
    space: Space,
    vector: Column,
) -> DataFrame:
    queries = filters.queries(requests, "query_vector", "k")
    records = records.filter(filters.asked_for(requests))
    keyed_records = filters.records(
        records,
        col(filters.declaration.id_column).alias("record_id"),
        vector.alias("vector"),
    )
    return exact_hits(Search(space, filters.scope), queries, keyed_records, col("k"))
