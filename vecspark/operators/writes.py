"""Idempotent writes from logs of insert and delete calls. A redelivered call is applied to the store only once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, struct

from vecspark.functions.predicates import Filter, first_matching_reason
from vecspark.operators.lookups import (
    Collections,
    union_collections,
    fetch,
    lookup_records,
)
from vecspark.operators.scans import filter_records
from vecspark.operators.validation import length_rejection_reason
from vecspark.plans.shared import (
    CheckpointedFrame,
    run_concurrently,
    checkpoint_with_metrics,
)
from vecspark.schema import CollectionSchema, names
from vecspark.sources.ledger import IdempotencyLedger
from vecspark.sources.snapshots import WriteId
from vecspark.sources.store import INSERT_NO, Transaction, Store

REJECTED_DELETES_TABLE = "rejected_deletes"

_TARGET_COLUMNS = ["collection", "record_id"]


def rejected_inserts_table(declaration: CollectionSchema) -> str:
    return f"rejected_inserts/{declaration.name}"


def insert_records(
    store: Store,
    declaration: CollectionSchema,
    calls: DataFrame,
    write_id: WriteId | None = None,
    log: str = "inserts",
) -> DataFrame:
    """Apply valid inserts in ``insert_no`` order and quarantine the rest in a single commit.

    Each ``insert_no`` in ``log`` is applied exactly once across runs, so independently numbered calls need a
    different log name. Returns each newly inserted ``insert_no`` with its record id. The collection is created on
    first use. If ``write_id`` has already been committed, the calls are skipped without being read.
    """
    txn = store.change()
    output_columns = [INSERT_NO, declaration.id_column]
    txn.register(declaration)
    ledger = IdempotencyLedger(txn, f"{log}/{declaration.name}", INSERT_NO)
    if not txn.snapshot.has_applied(write_id):
        new_calls = ledger.unseen(calls.select(INSERT_NO, *names(declaration.fields)))
        validated = checkpoint_with_metrics(
            new_calls.withColumn("reason", length_rejection_reason(declaration))
        )
        if validated.rows or ledger.is_new:
            accepted = validated.frame.filter("reason IS NULL")
            rejected = validated.frame.filter("reason IS NOT NULL")
            insert = partial(txn.insert, declaration.name, accepted, INSERT_NO)
            quarantine = partial(
                txn.append_side_table, rejected_inserts_table(declaration), rejected
            )
            inserted, *_ = run_concurrently(
                store.spark,
                [insert, quarantine, partial(ledger.record, validated.frame)],
            )
            txn.commit(write_id)
            return inserted.select(output_columns)
    return (
        txn.records(declaration.name, with_insert_no=True)
        .select(output_columns)
        .limit(0)
    )


def validate_deletes(calls: DataFrame, collection_names: Iterable[str]) -> DataFrame:
    """Add the resolved ``target`` and a rejection ``reason`` (null if valid) to each delete call.

    A call identifies its target either by ``collection`` and ``record_id``, or by the ``held_collection`` and
    ``held_id`` of a client-side record, whose id is null if it was never inserted. The two are mutually exclusive.
    """
    by_id = expr(
        "collection IS NOT NULL AND record_id IS NOT NULL AND held_collection IS NULL AND held_id IS NULL"
    )
    by_record = expr(
        "held_collection IS NOT NULL AND collection IS NULL AND record_id IS NULL"
    )
    collection = coalesce("collection", "held_collection")
    return calls.withColumns(
        {
            "target": struct(
                collection.alias("collection"),
                coalesce("record_id", "held_id").alias("record_id"),
            ),
            "reason": first_matching_reason(
                (~(by_id | by_record), "bad_arguments"),
                (~collection.isin(*collection_names), "unknown_collection"),
            ),
        }
    )


def get_deleted_ids(calls: DataFrame, collection_name: str) -> DataFrame:
    """Return the distinct ``record_id`` values targeted by valid delete calls for one collection."""
    return (
        _targets(validate_deletes(calls, [collection_name]))
        .select("record_id")
        .dropna()
    )


def compute_delete_outcomes(calls: DataFrame, collections: Collections) -> DataFrame:
    """Return the ``status`` each call would have if the calls ran sequentially in ``delete_no`` order."""
    validated = validate_deletes(
        calls, [declaration.name for declaration in collections]
    )
    calls_by_target = (
        validated.filter("reason IS NULL")
        .select("target.*", "delete_no")
        .groupBy(*_TARGET_COLUMNS)
    )
    effective_deletes = calls_by_target.agg(F.min("delete_no").alias("delete_no")).join(
        union_collections(collections), _TARGET_COLUMNS
    )
    return (
        validated.select("delete_no", "reason")
        .distinct()
        .join(
            effective_deletes.select("delete_no", lit("deleted").alias("outcome")),
            "delete_no",
            "left",
        )
        .select(
            "delete_no", coalesce("reason", "outcome", lit("not_found")).alias("status")
        )
    )


def apply_deletes(
    store: Store, calls: DataFrame, fail_if_absent: bool = False, log: str = "deletes"
) -> None:
    """Delete the targeted records and quarantine rejected calls in a single commit.

    Each ``delete_no`` in ``log`` is applied exactly once, so a rerun cannot delete a record inserted in the meantime.
    If ``fail_if_absent`` is set, a missing id raises a LookupError before anything is written.
    """
    txn = store.change()
    ledger = IdempotencyLedger(txn, log, "delete_no")
    collections = txn.collections()
    new_calls = checkpoint_with_metrics(ledger.unseen(calls))
    if not (new_calls.rows or ledger.is_new):
        return
    validated = validate_deletes(
        new_calls.frame, [declaration.name for declaration in collections]
    )
    if fail_if_absent:
        targets = checkpoint_with_metrics(_targets(validated))
        existing = lookup_records(
            targets,
            union_collections(collections).select(*_TARGET_COLUMNS),
            _TARGET_COLUMNS,
        )
        for missing in targets.frame.join(existing, _TARGET_COLUMNS, "left_anti").take(
            1
        ):
            raise LookupError(
                f"No record with id {missing.record_id} in collection {missing.collection}"
            )
    run_concurrently(
        store.spark,
        [
            *_build_delete_actions(txn, new_calls.frame),
            partial(ledger.record, new_calls.frame),
        ],
    )
    txn.commit()


def mark_deletes(
    store: Store, calls: DataFrame, write_id: WriteId | None = None
) -> None:
    """Apply a streaming micro-batch of deletes. Unlike ``apply_deletes``, deduplicate by ``write_id``, not per call."""
    txn = store.change()
    if not txn.snapshot.has_applied(write_id):
        run_concurrently(store.spark, _build_delete_actions(txn, calls))
        txn.commit(write_id)


def _build_delete_actions(
    txn: Transaction, calls: DataFrame
) -> list[Callable[[], None]]:
    collection_names = [declaration.name for declaration in txn.declarations()]
    quarantine = partial(
        txn.append_side_table,
        REJECTED_DELETES_TABLE,
        _get_rejected_deletes(validate_deletes(calls, collection_names)),
    )
    return [
        *(
            partial(txn.delete, name, get_deleted_ids(calls, name))
            for name in collection_names
        ),
        quarantine,
    ]


def delete_by_ids(
    store: Store,
    collection_name: str,
    ids: DataFrame | Sequence,
    fail_if_absent: bool = False,
) -> int:
    """Delete from a collection given a list of ids or a DataFrame with its id column, such as fetched records.

    Returns the number of records deleted; if it is 0, nothing is written. If ``fail_if_absent`` is set, a missing
    id raises a LookupError instead.
    """
    txn = store.change()
    declaration = txn.declaration(collection_name)
    if not isinstance(ids, DataFrame):
        ids = store.spark.createDataFrame(
            [(record_id,) for record_id in ids], declaration.schema[:1]
        )
    requested_ids = ids.select(declaration.id_column)
    stored_ids = txn.records(collection_name).select(declaration.id_column)
    matched_ids = checkpoint_with_metrics(
        fetch(stored_ids, declaration.id_column, requested_ids)
    )
    if fail_if_absent:
        for (missing_id,) in requested_ids.join(
            matched_ids.frame, declaration.id_column, "left_anti"
        ).take(1):
            raise LookupError(
                f"No record with id {missing_id} in collection {collection_name}"
            )
    return _delete_existing(txn, collection_name, matched_ids)


def delete_matching(store: Store, collection_name: str, *filters: Filter) -> int:
    """Delete the records that match all filters and return the count. Nothing is written if none match."""
    txn = store.change()
    declaration = txn.declaration(collection_name)
    matching = filter_records(txn.records(collection_name), declaration, *filters)
    return _delete_existing(
        txn,
        collection_name,
        checkpoint_with_metrics(matching.select(declaration.id_column)),
    )


def _delete_existing(
    txn: Transaction, collection_name: str, ids: CheckpointedFrame
) -> int:
    if ids.rows:
        txn.delete(collection_name, ids.frame)
        txn.commit()
    return ids.rows


def _targets(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NULL").select("target.*").distinct()


def _get_rejected_deletes(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NOT NULL").drop("target").distinct()
