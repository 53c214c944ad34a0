"""Record lookups by id."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit, when

from vecspark.plans.shared import CheckpointedFrame, checkpoint_with_metrics, union_all
from vecspark.plans.skew import join_many_to_one
from vecspark.schema import CollectionSchema, names

Collections = Mapping[CollectionSchema, DataFrame]


def union_collections(collections: Collections) -> DataFrame:
    """Several collections as one table: ``collection``, ``record_id``, all scalar fields, all vector fields."""
    if len({schema.ids for schema in collections}) != 1:
        raise ValueError(
            "One table of records needs at least one collection, and the same kind of ids in all"
        )
    fields = sorted(
        (field for schema in collections for field in schema.fields),
        key=lambda f: f.is_vector,
    )
    combined = union_all(
        records.select(
            lit(schema.name).alias("collection"),
            col(schema.id_column).alias("record_id"),
            *names(schema.fields),
        )
        for schema, records in collections.items()
    )
    return combined.select("collection", "record_id", *dict.fromkeys(names(fields)))


def lookup_records(
    requests: DataFrame | CheckpointedFrame, records: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join ``requests`` to ``records`` on ``keys``.

    A small request table is broadcast to avoid shuffling the records. If a large one has few distinct keys, only
    the matching records are shuffled. For large request tables, hot keys are salted.
    """
    requests = (
        requests
        if isinstance(requests, CheckpointedFrame)
        else checkpoint_with_metrics(requests)
    )
    if requests.is_small:
        return requests.for_join().join(records, list(keys))
    distinct_keys = checkpoint_with_metrics(requests.frame.select(*keys).distinct())
    if distinct_keys.is_small:
        records = records.join(distinct_keys.for_join(), list(keys), "left_semi")
    return join_many_to_one(requests.frame, records, keys, requests.rows)


def fetch(records: DataFrame, id_column: str, ids: DataFrame | Sequence) -> DataFrame:
    """Return the records matching ``ids``. Duplicate and missing ids are ignored."""
    if isinstance(ids, DataFrame):
        return lookup_records(
            ids.toDF(id_column).distinct(), records, [id_column]
        ).select(*records.columns)
    return records.filter(col(id_column).isin(list(ids)))


def fetch_one(records: DataFrame, id_column: str, record_id: int | str) -> Row:
    """Return the record with this id. Raises LookupError with the id unless exactly one record matches."""
    matches = records.filter(col(id_column) == record_id).take(2)
    if len(matches) != 1:
        raise LookupError(
            f"Expected one record with id {record_id}, found {'several' if matches else 'none'}"
        )
    return matches[0]


def fetch_for_calls(calls: DataFrame, collections: Collections) -> DataFrame:
    """Join each distinct row of ``calls`` to its record on ``collection`` and ``record_id``."""
    keys = ["collection", "record_id"]
    records = union_collections(collections)
    matches = lookup_records(calls.dropna(subset=keys).distinct(), records, keys)
    return matches.select(*dict.fromkeys([*calls.columns, *records.columns]))


def fetch_with_status(
    requests: DataFrame, records: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Batch ``fetch_one``: return each key's ``records`` count, its ``status``, and ``columns`` for a unique match."""
    keys = list(keys)
    distinct_keys = checkpoint_with_metrics(requests.select(*keys).distinct())
    matches = records.select(*keys, *columns)
    if distinct_keys.is_small:
        matches = matches.join(distinct_keys.for_join(), keys, "left_semi")
    matches_by_key = matches.groupBy(*keys).agg(
        F.count("*").alias("records"), *[first(name).alias(name) for name in columns]
    )
    count = coalesce("records", lit(0))
    return distinct_keys.frame.join(matches_by_key, keys, "left").select(
        *keys,
        count.alias("records"),
        when(count == 0, "not_found")
        .when(count == 1, "found")
        .otherwise("multiple")
        .alias("status"),
        *[when(count == 1, col(name)).alias(name) for name in columns],
    )
