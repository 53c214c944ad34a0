"""Streaming versions of the batch writes. Each micro-batch is committed as a single version, at most once.

Appended directories are compacted as they accumulate, and a collection or cell index is rewritten once it consists
mostly of tombstones, so a stream can run indefinitely.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from vecspark.indexes.cells import CellIndex
from vecspark.indexes.following import CollectionIndex
from vecspark.operators.mixed_writes import apply_writes
from vecspark.operators.requests import answer, similarity_rejection_reason
from vecspark.operators.results import SavedSearches
from vecspark.operators.writes import insert_records, mark_deletes
from vecspark.plans.shared import run_concurrently
from vecspark.schema import CollectionSchema
from vecspark.sources.answers import append_results
from vecspark.sources.points import PointMirror
from vecspark.sources.snapshots import WriteId
from vecspark.sources.store import Store
from vecspark.streaming.runner import StreamConfig, for_each_batch


def consume_inserts(
    inserts: DataFrame,
    store: Store,
    declaration: CollectionSchema,
    config: StreamConfig,
) -> StreamingQuery:
    """Insert each ``insert_no`` once, assigning IDs in arrival order. Invalid records are quarantined."""
    return for_each_batch(inserts, config, partial(insert_records, store, declaration))


def consume_deletes(
    deletes: DataFrame, store: Store, config: StreamConfig
) -> StreamingQuery:
    """Soft-delete records, hiding them from all reads after their micro-batch. Rejected deletes are quarantined."""
    return for_each_batch(deletes, config, partial(mark_deletes, store))


def consume_writes(
    writes: DataFrame,
    store: Store,
    collection: str,
    config: StreamConfig,
    indexes: Sequence[CollectionIndex] = (),
) -> StreamingQuery:
    """Apply interleaved inserts and deletes to a collection and sync its indexes after each micro-batch.

    If the stream stops between the two steps, the indexes reject queries until the replayed batch has synced them.
    """

    def write_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        apply_writes(store, collection, batch_df, write_id)
        run_concurrently(store.spark, [index.sync for index in indexes])

    return for_each_batch(writes, config, write_batch)


def consume_point_writes(
    writes: DataFrame, mirror: PointMirror, config: StreamConfig
) -> StreamingQuery:
    """Merge upserts and deletes into a point mirror, tolerating late, out-of-order and duplicate events."""
    return for_each_batch(writes, config, partial(mirror.merge, rewrite=False))


def consume_search_requests(
    requests: DataFrame,
    store: Store,
    collection: str,
    results_path: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Serve each similarity request for a collection once, against the records stored when its micro-batch runs.

    Other requests for the collection are quarantined, because streaming only supports searches with a limit.
    """
    declaration = store.declaration(collection)

    def serve_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        search_fn = partial(
            answer, collections={declaration: store.records(collection)}
        )
        append_results(
            batch_df,
            similarity_rejection_reason([declaration]),
            search_fn,
            results_path,
            write_id,
        )

    return for_each_batch(
        requests.filter(col("collection") == collection),
        config,
        serve_batch,
        once_per="search_no",
    )


def consume_into_saved_searches(
    records: DataFrame, searches: SavedSearches, config: StreamConfig
) -> StreamingQuery:
    """Incrementally update saved search results. Updates are idempotent, so the results are the only state."""

    def add_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        searches.add(batch_df.dropDuplicates(["record_id"]), write_id)

    return for_each_batch(records, config, add_batch)


def consume_into_cell_index(
    records: DataFrame, index_path: str, config: StreamConfig
) -> StreamingQuery:
    """Add records to a stored cell index, deduplicating on ``record_id`` and updating cell sizes and radii."""

    def index_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        CellIndex.open(batch_df.sparkSession, index_path).update(
            added=batch_df, write_id=write_id
        )

    return for_each_batch(records, config, index_batch, once_per="record_id")
