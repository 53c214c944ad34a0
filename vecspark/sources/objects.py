"""Import dumps of objects with text and number properties as typed records.

A dump has one row per object read: ``dump_no``, ``collection``, ``object_id``, ``properties`` and named ``vectors``.
For duplicate names, the last property and the first vector are used; undeclared vectors are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    lit,
    sort_array,
    try_element_at,
    when,
)

from vecspark.functions.predicates import all_of, first_matching_reason
from vecspark.plans.ranking import latest_per_key
from vecspark.plans.shared import run_concurrently, checkpoint_with_metrics
from vecspark.schema import CollectionSchema, Field, names
from vecspark.sources.imports import get_named_vector
from vecspark.sources.ledger import IdempotencyLedger
from vecspark.sources.store import Store

REJECTED_OBJECTS_TABLE = "rejected_objects"

_OBJECT_KEY_COLUMNS = ["collection", "object_id"]


def import_objects(
    store: Store,
    declarations: Sequence[CollectionSchema],
    dump: DataFrame,
    log_name: str = "objects",
) -> None:
    """Upsert the latest version of each object by ``object_id`` and quarantine the invalid ones.

    Each ``dump_no`` is processed once per ``log_name``. A later dump row supersedes the object's record or rejection,
    whichever run it arrives in, so incremental imports give the same result as a single full import.
    """
    txn = store.change()
    ledger = IdempotencyLedger(txn, log_name, "dump_no", also_by=("object_id",))
    rejection_reason = lit("unknown_collection")
    for declaration in declarations:
        txn.register(replace(declaration, id_column="object_id", ids="uuid"))
        rejection_reason = when(
            col("collection") == declaration.name, object_rejection_reason(declaration)
        ).otherwise(rejection_reason)
    latest_df = latest_per_key(dump, _OBJECT_KEY_COLUMNS, "dump_no")
    if is_rerun := not ledger.is_new:
        last_imported_df = (
            ledger.entries_near(dump.select("object_id"))
            .groupBy(*_OBJECT_KEY_COLUMNS)
            .agg(F.max("dump_no").alias("_taken"))
        )
        latest_df = (
            latest_df.join(last_imported_df, _OBJECT_KEY_COLUMNS, "left")
            .filter("_taken IS NULL OR _taken < dump_no")
            .select(dump.columns)
        )
    validated = checkpoint_with_metrics(
        latest_df.withColumn("reason", rejection_reason)
    )
    if is_rerun and not validated.rows:
        return
    accepted_df = validated.frame.filter("reason IS NULL")
    rejected_df = validated.frame.filter("reason IS NOT NULL")

    def write_collection(declaration: CollectionSchema) -> None:
        in_collection = col("collection") == declaration.name
        if is_rerun:
            txn.delete(
                declaration.name, rejected_df.filter(in_collection).select("object_id")
            )
        txn.upsert(
            declaration.name,
            decode_objects(accepted_df.filter(in_collection), declaration, "object_id"),
        )

    update_quarantine = partial(
        txn.revise_side_table,
        REJECTED_OBJECTS_TABLE,
        rejected_df,
        validated.frame.select(*_OBJECT_KEY_COLUMNS),
    )
    update_ledger = partial(ledger.record, validated.frame, *_OBJECT_KEY_COLUMNS)
    run_concurrently(
        store.spark,
        [
            update_quarantine,
            update_ledger,
            *(partial(write_collection, declaration) for declaration in declarations),
        ],
    )
    txn.commit()


def object_rejection_reason(declaration: CollectionSchema) -> Column:
    """Return why an object fails schema validation (wrong_fields, wrong_type or wrong_length), or null if valid."""
    property_names = sort_array(array_distinct(coalesce("properties.name", array())))
    vector_sizes = [
        array_size(get_named_vector(col("vectors"), field.name))
        for field in declaration.vectors
    ]
    return first_matching_reason(
        (property_names != lit(sorted(names(declaration.scalars))), "wrong_fields"),
        (~all_of(map(_has_expected_type, declaration.scalars)), "wrong_type"),
        *[
            (size != field.dim, "wrong_length")
            for size, field in zip(vector_sizes, declaration.vectors)
        ],
    )


def decode_objects(
    objects: DataFrame, declaration: CollectionSchema, id_column: str = "point_id"
) -> DataFrame:
    """Return the id and typed fields of objects that passed ``object_rejection_reason``; missing vectors are null."""
    values = [
        get_named_vector(col("vectors"), f.name) if f.is_vector else _value(f)
        for f in declaration.fields
    ]
    return objects.select(id_column, *values).toDF(
        id_column, *names(declaration.fields)
    )


def _get_property(field: Field) -> Column:
    return try_element_at(
        F.filter("properties", lambda entry: entry["name"] == field.name), lit(-1)
    )


def _value(field: Field) -> Column:
    return _get_property(field)[
        "text_value" if field.travels_as_text else "number_value"
    ].try_cast(field.data_type)


def _has_expected_type(field: Field) -> Column:
    """Check that the property has the field's data type, has no value of the other type, and casts losslessly."""
    expected_type, other_type = (
        ("text", "number") if field.travels_as_text else ("number", "text")
    )
    entry = _get_property(field)
    cast_value = _value(field)
    raw_value = entry[f"{expected_type}_value"]
    is_lossless = cast_value.isNotNull()
    if not field.travels_as_text:
        is_lossless &= cast_value.cast("double") == raw_value
    if field.kind == "int":
        # The round-trip check misses 2^63: the cast clamps it to the maximum long, which rounds back to 2^63.
        is_lossless &= raw_value < 2.0**63
    return (
        entry["data_type"].eqNullSafe(expected_type)
        & entry[f"{other_type}_value"].isNull()
        & (raw_value.isNull() | is_lossless)
    )
