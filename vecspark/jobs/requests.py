"""Jobs that process the search request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from vecspark.jobs.tables import COLLECTION_TABLES, PASSAGE, PERSON, Tables
from vecspark.operators.requests import count_matches, request_rejection_reason
from vecspark.plans.shared import new_temp_path
from vecspark.sources.answers import (
    answer_from_history,
    answer_from_indexes,
    answer_from_store,
)


def check_search_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each request against the collection schemas and return its first validation error, or ``ok``."""
    status = coalesce(request_rejection_reason(COLLECTION_TABLES), lit("ok"))
    return (
        Tables(spark, sf_dir)
        .read("search_requests")
        .select("search_no", status.alias("status"))
        .distinct()
    )


def count_request_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records that match each request's filters. The count is null if the filters are invalid."""
    tables = Tables(spark, sf_dir)
    return count_matches(tables.read("search_requests"), tables.collections())


def answer_search_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hits for each valid request, applying its filters, similarity metric and limit."""
    tables = Tables(spark, sf_dir)
    store = tables.store(*COLLECTION_TABLES)
    results = answer_from_store(
        store.path, tables.read("search_requests"), new_temp_path(spark, "answers")
    )
    return results.select(
        "search_no", "rank", "record_id", "score", "embedding", "other_embedding"
    )


def serve_requests_from_indexes(
    spark: SparkSession, sf_dir: str, effort: float = 0.5, store_path: str | None = None
) -> DataFrame:
    """Serve similarity requests from one stored index per vector field. Runs on the same store reuse the indexes."""
    tables = Tables(spark, sf_dir)
    store = tables.store(PERSON, PASSAGE, path=store_path)
    results = answer_from_indexes(
        store.path,
        tables.read("search_requests"),
        new_temp_path(spark, "answers"),
        effort,
    )
    return results.selectExpr("search_no", "record_id", "int(rank) AS rank", "score")


def replay_calls_in_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the nearest persons for each logged search, using the point-in-time state when it was sent."""
    tables = Tables(spark, sf_dir)
    logs = tables.read("person_writes"), tables.read("search_requests")
    results = answer_from_history(
        tables.store(PERSON),
        PERSON.name,
        "embedding",
        *logs,
        new_temp_path(spark, "answers"),
    )
    return results.selectExpr(
        "search_no", "int(rank) AS rank", "record_id AS person_id", "score AS distance"
    )
