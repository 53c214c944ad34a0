"""Run search requests, writing hits to a results table and quarantining invalid requests."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from vecspark.indexes.following import CollectionIndex
from vecspark.operators.bucket_search import Search
from vecspark.operators.mixed_writes import with_lifetimes, write_rejection_reason
from vecspark.operators.replay import answer_in_time
from vecspark.operators.request_filters import RequestFilters
from vecspark.operators.requests import (
    answer,
    request_rejection_reason,
    similarity_rejection_reason,
    with_requested_vectors,
)
from vecspark.operators.space import Space
from vecspark.plans.shared import checkpoint, run_concurrently
from vecspark.sources.snapshots import Snapshot, WriteId
from vecspark.sources.store import Store


def answer_from_store(
    store_path: str, requests: DataFrame, results_path: str
) -> DataFrame:
    """Run deduplicated requests against a store's collections and return the results table."""
    collections = Store(requests.sparkSession, store_path).collections()

    def search(valid_requests: DataFrame) -> DataFrame:
        return with_requested_vectors(
            answer(valid_requests, collections), valid_requests, collections
        )

    return append_results(
        _deduplicate_requests(requests),
        request_rejection_reason(collections),
        search,
        results_path,
    ).read("results")


def answer_from_indexes(
    store_path: str, requests: DataFrame, results_path: str, effort: float = 0.5
) -> DataFrame:
    """Run deduplicated similarity requests against each field's cell index and return the results table.

    Indexes are kept under the store's directory. Missing indexes are built and stale ones are updated;
    otherwise the collections are not read. An ``effort`` of 1 gives exact results.
    """
    store = Store(requests.sparkSession, store_path)
    search = prepare_index_search(store, effort)
    rejection_reason = similarity_rejection_reason(store.declarations())
    return append_results(
        _deduplicate_requests(requests), rejection_reason, search, results_path
    ).read("results")


def prepare_index_search(
    store: Store, effort: float, collection_names: Sequence[str] = ()
) -> Callable[[DataFrame], DataFrame]:
    """Sync the indexes of ``collection_names`` (all if empty) and return a function that maps requests to hits."""
    collections = {
        schema: records
        for schema, records in store.collections().items()
        if not collection_names or schema.name in collection_names
    }
    index_keys = [
        (schema.name, field.name) for schema in collections for field in schema.vectors
    ]
    index_paths = {key: "/".join([store.path, "indexes", *key]) for key in index_keys}
    collection_indexes = [
        CollectionIndex(store, *key, "pruned", path)
        for key, path in index_paths.items()
    ]
    synced_indexes = dict(
        zip(
            index_keys,
            run_concurrently(store.spark, [index.sync for index in collection_indexes]),
        )
    )

    def search_index(
        field_name: str,
        field_requests: DataFrame,
        filters: RequestFilters,
        _: DataFrame,
    ) -> DataFrame:
        index = synced_indexes[filters.declaration.name, field_name]
        queries = filters.queries(field_requests, "query_vector", "k")
        records = filters.records(index.records(), "*")
        hits = index.pruned_hits(
            Search(index.space, filters.scope), queries, records, col("k"), effort
        )
        return hits.withColumn("score", index.space.score(col("cost")))

    return partial(answer, collections=collections, similar=search_index)


def answer_from_history(
    store: Store,
    collection: str,
    field_name: str,
    writes: DataFrame,
    requests: DataFrame,
    results_path: str,
) -> DataFrame:
    """Run point-in-time similarity searches on one field, where each request sees only the ``writes`` sent before it.

    The store holds the collection's state before the writes and is not modified. Invalid writes go to the
    ``rejected_writes`` table alongside the results.
    """
    base_state = store.change()
    schema = base_state.declaration(collection)
    validated_writes = checkpoint(
        writes.dropDuplicates(["call_no"]).withColumn(
            "reason", write_rejection_reason(schema)
        )
    )
    accepted_writes = validated_writes.filter("reason IS NULL")
    rejected_writes = validated_writes.filter("reason IS NOT NULL")
    record_versions = with_lifetimes(
        base_state.records(collection),
        schema,
        base_state.next_id(collection),
        accepted_writes,
    )
    searchable_versions = record_versions.filter(
        Space.of(schema.vector(field_name)).usable(field_name)
    )
    rejection_reason = coalesce(
        similarity_rejection_reason([schema]),
        when(col("vector_field") != field_name, "other_field"),
    )
    search = partial(answer_in_time, declaration=schema, lifetimes=searchable_versions)
    return append_results(
        _deduplicate_requests(requests),
        rejection_reason,
        search,
        results_path,
        rejected_writes=rejected_writes,
    ).read("results")


def append_results(
    requests: DataFrame,
    rejection_reason: Column,
    search: Callable[[DataFrame], DataFrame],
    results_path: str,
    write_id: WriteId | None = None,
    **extra_tables: DataFrame,
) -> Snapshot:
    """Append hits for valid requests to ``results`` and invalid requests to ``rejected``. Expects deduplicated input."""
    spark = requests.sparkSession
    snapshot = Snapshot.latest(spark, results_path)
    if snapshot.has_applied(write_id):
        return snapshot
    draft = snapshot.draft()
    validated_requests = checkpoint(requests.withColumn("reason", rejection_reason))
    tables = {
        "rejected": validated_requests.filter("reason IS NOT NULL"),
        **extra_tables,
    }
    append_actions = [partial(draft.append, name, df) for name, df in tables.items()]
    run_concurrently(
        spark,
        [
            lambda: draft.append(
                "results", search(validated_requests.filter("reason IS NULL"))
            ),
            *append_actions,
        ],
    )
    return draft.publish(write_id)


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["search_no"])
