"""Ingest records from JSON Lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    substring_index,
    when,
)

from vecspark.functions.json_objects import (
    get_validation_error,
    parse_object_keys,
    parse_object_values,
    cast_to_field_type,
)
from vecspark.operators.validation import length_rejection_reason
from vecspark.plans.ranking import add_row_numbers
from vecspark.plans.shared import (
    checkpoint,
    run_concurrently,
    checkpoint_with_metrics,
    union_all,
)
from vecspark.schema import CollectionSchema, Field
from vecspark.sources.ledger import IdempotencyLedger
from vecspark.sources.store import Transaction, Store

LINE_OUTCOMES_TABLE = "line_outcomes"
REJECTED_LINES_TABLE = "rejected_lines"


def read_lines(spark: SparkSession, path: str, collection: str) -> DataFrame:
    """Read a collection's JSON files as (``line_no``, ``collection``, ``json_text``), numbered in file order."""
    numbered_df, _ = add_row_numbers(
        _read_lines_with_position(spark, path), ["place"], "line_no"
    )
    return numbered_df.select(
        "line_no", lit(collection).alias("collection"), "json_text"
    )


def parse_objects(
    df: DataFrame, json_column: str, fields: Sequence[Field]
) -> DataFrame:
    """Parse a JSON column into typed fields, with the input row in ``_source`` and any validation error in ``_fault``."""
    parsed_df = df.select(
        struct(*df.columns).alias("_source"),
        parse_object_keys(col(json_column)).alias("_keys"),
        parse_object_values(col(json_column), fields).alias("_values"),
    )
    return parsed_df.select(
        "_source",
        get_validation_error(col("_keys"), col("_values"), fields).alias("_fault"),
        *[
            cast_to_field_type(col("_values")[field.name], field).alias(field.name)
            for field in fields
        ],
    )


def ingest_files(store: Store, folder: str, log_name: str = "lines") -> None:
    """Ingest the files ``<folder>/<collection>/<name>`` not yet recorded under ``log_name``; see ``ingest_lines``.

    A file is identified by its collection and name, regardless of the folder's location, and must not change once
    written. Line numbering continues from the previously ingested lines.
    """
    txn = store.change()
    file_ledger = IdempotencyLedger(txn, f"{log_name}_files", "file")
    line_ledger = IdempotencyLedger(txn, log_name, "line_no")
    last_line_no = (
        0
        if line_ledger.is_new
        else line_ledger.entries().agg(F.max("line_no")).first()[0] or 0
    )
    raw_lines = _read_lines_with_position(store.spark, folder).withColumn(
        "file", substring_index("place.file_path", "/", -2)
    )
    numbered_df, line_count = add_row_numbers(
        file_ledger.without_seen(raw_lines), ["place"], "line_no", after=last_line_no
    )
    if line_count or line_ledger.is_new:
        file_ledger.record(numbered_df.select("file").distinct())
        _ingest_all(
            txn,
            numbered_df.withColumn("collection", substring_index("file", "/", 1)),
            line_ledger,
        )


def ingest_lines(store: Store, lines: DataFrame, log_name: str = "lines") -> None:
    """Insert the lines that match their collection's schema, in ``line_no`` order, in a single commit.

    The side table ``line_outcomes`` records each line's status and id, and ``rejected_lines`` the text and rejection
    reason of invalid lines. Each ``line_no`` is processed exactly once per ``log_name``, across runs.
    """
    txn = store.change()
    ledger = IdempotencyLedger(txn, log_name, "line_no")
    if ledger.is_new:
        _ingest_all(txn, lines, ledger)
    elif (unprocessed := checkpoint_with_metrics(ledger.without_seen(lines))).rows:
        _ingest_all(txn, unprocessed.frame, ledger)


def _read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines = spark.read.text(path, recursiveFileLookup=True)
    return lines.select(position.alias("place"), col("value").alias("json_text"))


def _ingest_all(
    change: Transaction, lines: DataFrame, ledger: IdempotencyLedger
) -> None:
    spark = lines.sparkSession
    declarations = change.declarations()
    lines = lines.select("line_no", "collection", "json_text")
    is_known_collection = (
        col("collection")
        .isin([declaration.name for declaration in declarations])
        .eqNullSafe(True)
    )
    unknown_collection_df = lines.filter(~is_known_collection).withColumn(
        "reason", lit("unknown_collection")
    )
    results = run_concurrently(
        spark,
        [
            partial(_ingest_collection, change, declaration, lines)
            for declaration in declarations
        ],
    )
    rejected_df = union_all(
        [unknown_collection_df, *(rejected for _, rejected in results)]
    )
    rejected_outcomes = rejected_df.select(
        "line_no",
        "collection",
        col("reason").alias("status"),
        lit(None).alias("record_id"),
    )
    side_tables = {
        REJECTED_LINES_TABLE: rejected_df,
        LINE_OUTCOMES_TABLE: union_all(
            [*(inserted for inserted, _ in results), rejected_outcomes]
        ),
    }
    writes = [
        partial(change.append_side_table, name, df) for name, df in side_tables.items()
    ]
    run_concurrently(spark, [*writes, partial(ledger.record, lines)])
    change.commit()


def _ingest_collection(
    change: Transaction, declaration: CollectionSchema, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Insert one collection's valid lines; return their outcomes and the rejected lines."""
    parsed_df = parse_objects(
        lines.filter(col("collection") == declaration.name),
        "json_text",
        declaration.fields,
    )
    rejection_reason = coalesce(
        "_fault", when(length_rejection_reason(declaration).isNotNull(), "wrong_length")
    )
    validated_df = checkpoint(
        parsed_df.withColumns(
            {"_fault": rejection_reason, "_line_no": col("_source.line_no")}
        )
    )
    inserted_outcomes = change.insert(
        declaration.name,
        validated_df.filter("_fault IS NULL").drop("_source"),
        "_line_no",
    ).select(
        col("_line_no").alias("line_no"),
        lit(declaration.name).alias("collection"),
        lit("inserted").alias("status"),
        col(declaration.id_column).alias("record_id"),
    )
    return inserted_outcomes, validated_df.filter("_fault IS NOT NULL").select(
        "_source.*", col("_fault").alias("reason")
    )
