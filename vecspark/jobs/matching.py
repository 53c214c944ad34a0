"""Jobs that find matching records and vectors, comparing vector elements within a numeric tolerance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vecspark.jobs.tables import PERSON, PERSON_EMBEDDING, Tables
from vecspark.operators.matching import count_equal
from vecspark.sources.imports import ServiceCollection
from vecspark.sources.point_queries import reconcile


def find_already_stored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each new person, return the count and lowest ID of the stored persons that match on all fields."""
    new, stored = _read_new_and_stored_persons(Tables(spark, sf_dir))
    return count_equal(new, stored, PERSON.fields).toDF(
        "insert_no", "equal_records", "first_person_id"
    )


def match_close_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each new person, return the count and lowest ID of the stored persons with a matching valid embedding."""
    new, stored = _read_new_and_stored_persons(Tables(spark, sf_dir))
    counts = count_equal(
        new,
        stored,
        [PERSON_EMBEDDING.field],
        eligible=PERSON_EMBEDDING.space.usable("embedding"),
    )
    return counts.toDF("insert_no", "close_vectors", "first_person_id")


def reconcile_store_with_service(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the matching Person points in the service for each stored person, and vice versa."""
    tables = Tables(spark, sf_dir)
    return reconcile(
        tables.read("persons"), tables.read("service_points"), ServiceCollection(PERSON)
    )


def _read_new_and_stored_persons(tables: Tables) -> tuple[DataFrame, DataFrame]:
    new = (
        tables.read("new_persons")
        .dropDuplicates(["insert_no"])
        .withColumnRenamed("insert_no", "row_id")
    )
    return new, tables.read("persons").withColumnRenamed("person_id", "row_id")
