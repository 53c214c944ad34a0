"""Jobs that replay a request log as a stream, run it to completion, and return the persisted results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from vecspark.indexes.cells import CellIndex, with_cell_sizes
from vecspark.indexes.following import CollectionIndex
from vecspark.jobs.tables import PASSAGE, PERSON, PERSON_EMBEDDING, Tables
from vecspark.operators.nearest import as_records
from vecspark.operators.results import SavedSearches
from vecspark.operators.scope import Bound, Scope
from vecspark.operators.writes import rejected_inserts_table
from vecspark.plans.shared import new_temp_path, empty_dataframe, union_all
from vecspark.schema import names
from vecspark.sources.points import PointMirror
from vecspark.sources.snapshots import Snapshot
from vecspark.streaming import consumers
from vecspark.streaming.runner import StreamConfig
from vecspark.streaming.serving import LiveSearchService


def stream_insert_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the new persons into the stored collection and report each request as inserted or rejected."""
    tables = Tables(spark, sf_dir)
    store = tables.store(PERSON)
    consumers.consume_inserts(
        tables.stream("new_persons"), store, PERSON, _create_progress_tracker(spark)
    ).awaitTermination()
    inserted = store.records(PERSON.name, with_insert_no=True).filter(
        "insert_no IS NOT NULL"
    )
    requests = union_all([inserted, store.side_table(rejected_inserts_table(PERSON))])
    status = when(col("reason").isNull(), "inserted").otherwise("rejected")
    return requests.select(
        "insert_no", status.alias("status"), "person_id", *names(PERSON.fields)
    )


def stream_deletes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply a stream of delete requests to the Person collection and return the remaining records."""
    tables = Tables(spark, sf_dir)
    store = tables.store(PERSON)
    consumers.consume_deletes(
        tables.stream("delete_requests"), store, _create_progress_tracker(spark)
    ).awaitTermination()
    return store.records(PERSON.name)


def stream_point_writes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the point writes into an empty mirror and return its final set of points."""
    writes = Tables(spark, sf_dir).stream("point_writes")
    mirror = PointMirror(spark, new_temp_path(spark, "points"))
    consumers.consume_point_writes(
        writes, mirror, _create_progress_tracker(spark)
    ).awaitTermination()
    return mirror.points().select(
        "collection", "point_id", "write_no", "vectors", "vector_values", "payload"
    )


def stream_search_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a stream of similarity searches against the Passage collection and return all results."""
    tables = Tables(spark, sf_dir)
    results_path = new_temp_path(spark, "answers")
    requests = tables.stream("search_requests")
    store = tables.store(PASSAGE)
    consumers.consume_search_requests(
        requests, store, PASSAGE.name, results_path, _create_progress_tracker(spark)
    ).awaitTermination()
    results = Snapshot.latest(spark, results_path).read("results")
    return results.selectExpr(
        "search_no",
        "int(rank) AS rank",
        "record_id AS passage_id",
        "score AS similarity",
    )


def stream_standing_searches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each probe's ten nearest new persons with ``age >= min_age`` and return the final results."""
    tables = Tables(spark, sf_dir)
    search_field = PERSON_EMBEDDING
    probes = tables.probes(search_field, "min_age")
    scope = Scope(bounds=(Bound("age", "gte", "min_age"),))
    searches = SavedSearches(
        new_temp_path(spark, "results"), probes, search_field.space, 10, scope
    )
    record_stream = as_records(
        tables.stream("new_persons"), "insert_no", search_field.name, "age"
    )
    consumers.consume_into_saved_searches(
        record_stream, searches, _create_progress_tracker(spark)
    ).awaitTermination()
    return searches.lists().toDF("probe_id", "rank", "insert_no", "distance")


def stream_cell_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the new persons into an empty pivot index and return each with its cell's final size and radius."""
    tables = Tables(spark, sf_dir)
    search_field = PERSON_EMBEDDING
    index_path = new_temp_path(spark, "cells")
    record_stream = as_records(
        tables.stream("new_persons"), "insert_no", search_field.name
    )
    CellIndex.over_pivots(
        empty_dataframe(spark, record_stream.schema),
        search_field.space,
        index_path,
        tables.pivots(),
    )
    consumers.consume_into_cell_index(
        record_stream, index_path, _create_progress_tracker(spark)
    ).awaitTermination()
    records = with_cell_sizes(CellIndex.open(spark, index_path))
    return records.selectExpr(
        "record_id AS insert_no", "cell", "distance", "cell_size", "cell_radius"
    )


def stream_mixed_writes(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream inserts and deletes into the Person collection and its pivot index, and return each record with its cell.

    Rerunning with the same ``folder`` resumes from the checkpoint.
    """
    tables = Tables(spark, sf_dir)
    folder = folder or new_temp_path(spark, "mixed")
    store = tables.store(PERSON, path=f"{folder}/store")
    settings = {"pivots": tables.pivots()}
    collection_index = CollectionIndex(
        store, PERSON.name, "embedding", "cells", f"{folder}/cells", settings
    )
    collection_index.sync()
    writes = tables.stream("person_writes", cut_into=f"{folder}/log")
    stream_config = StreamConfig(f"{folder}/progress")
    consumers.consume_writes(
        writes, store, PERSON.name, stream_config, [collection_index]
    ).awaitTermination()

    index = collection_index.open()
    cell_assignments = union_all([index.records(), index.unindexed()]).selectExpr(
        "record_id AS person_id", "cell", "distance"
    )
    records = store.records(PERSON.name, with_insert_no=True).join(
        cell_assignments, "person_id", "full"
    )
    lineage_exprs = (
        "insert_no IS NOT NULL AS inserted",
        "coalesce(insert_no, person_id) AS source_no",
    )
    return records.selectExpr(*lineage_exprs, *PERSON.columns, "cell", "distance")


def stream_requests_from_indexes(
    spark: SparkSession,
    sf_dir: str,
    batches: int = 3,
    effort: float = 0.5,
    folder: str | None = None,
) -> DataFrame:
    """Serve Person similarity searches from indexes updated by the write log, processing both in event-time order.

    Each result reflects the writes sent up to and including its ``as_of`` timestamp. Rerunning with the same
    ``folder`` resumes from the checkpoint.
    """
    tables, folder = Tables(spark, sf_dir), folder or new_temp_path(spark, "serving")
    service = LiveSearchService(
        tables.store(PERSON, path=f"{folder}/store"),
        PERSON.name,
        f"{folder}/answers",
        effort,
    )
    streams = [
        tables.stream_in_time(table, batches, f"{folder}/{table}")
        for table in ("person_writes", "search_requests")
    ]
    service.start(*streams, StreamConfig(f"{folder}/progress")).awaitTermination()
    service.finish()
    lineage_exprs = (
        "insert_no IS NOT NULL AS inserted",
        "coalesce(insert_no, record_id) AS source_no",
    )
    return service.answers().selectExpr(
        "search_no", "as_of", *lineage_exprs, "int(rank) AS rank", "score"
    )


def _create_progress_tracker(spark: SparkSession) -> StreamConfig:
    return StreamConfig(new_temp_path(spark, "progress"))
