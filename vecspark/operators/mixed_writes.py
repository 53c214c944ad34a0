"""Apply logs of interleaved inserts and deletes to a collection with sequential ids.

Each call has a ``call_no`` and an ``op``. An ``insert`` contains the record's fields. A ``delete`` references its
target either by ``record_id``, if the record predates the log, or by ``held_call_no``, the number of the earlier
insert that created it. The latter takes effect even if the delete arrives before its insert.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, percentile_approx, when

from vecspark.functions.predicates import first_matching_reason
from vecspark.operators.validation import length_rejection_reason
from vecspark.plans.ranking import add_row_numbers
from vecspark.plans.shared import run_concurrently, checkpoint_with_metrics, union_all
from vecspark.schema import CollectionSchema
from vecspark.sources.ledger import IdempotencyLedger
from vecspark.sources.snapshots import WriteId
from vecspark.sources.store import Store


def rejected_writes_table(collection: str) -> str:
    return f"rejected_writes/{collection}"


def write_rejection_reason(declaration: CollectionSchema) -> Column:
    """Return a column with each call's rejection reason, or null if the call is valid."""
    op = col("op")
    insert_call_no = col("held_call_no")
    delete_reason = first_matching_reason(
        (isnull("record_id") == insert_call_no.isNull(), "bad_arguments"),
        (insert_call_no >= col("call_no"), "holds_later_call"),
    )
    return (
        when(op == "insert", length_rejection_reason(declaration))
        .when(op == "delete", delete_reason)
        .otherwise("unknown_op")
    )


def apply_writes(
    store: Store,
    collection: str,
    calls: DataFrame,
    write_id: WriteId | None = None,
    log_name: str = "writes",
) -> None:
    """Commit a batch of calls as one version: append records, write tombstones and quarantine rejected calls.

    Each ``call_no`` in the log is applied exactly once. Inserts are assigned ids in ``call_no`` order within the
    batch. The collection itself is not read.
    """
    transaction = store.change()
    if transaction.snapshot.has_applied(write_id):
        return
    declaration = transaction.declaration(collection)
    ledger = IdempotencyLedger(
        transaction, f"{log_name}/{collection}", "call_no", also_by=("held_call_no",)
    )
    validated = checkpoint_with_metrics(
        ledger.unseen(calls).withColumn("reason", write_rejection_reason(declaration))
    )
    if not (validated.rows or ledger.is_new):
        return
    first_id = transaction.first_id_of(collection, log_name)
    valid_calls = validated.frame.filter("reason IS NULL")
    deletes = valid_calls.filter("op = 'delete'")

    def write_records() -> None:
        inserted = transaction.insert(
            collection, valid_calls.filter("op = 'insert'").drop("record_id"), "call_no"
        )
        assigned_ids = inserted.select(
            "call_no", col(declaration.id_column).alias("given_id")
        )
        delete_refs = deletes.select("call_no", "held_call_no")
        deletes_by_id = deletes.filter(col("record_id") < first_id).selectExpr(
            "record_id AS given_id"
        )
        ids_to_delete = [deletes_by_id, _get_occupied_ids(assigned_ids, delete_refs)]
        if not ledger.is_new:
            earlier_deletes = ledger.entries_near(
                assigned_ids.selectExpr("call_no AS held_call_no")
            )
            earlier_inserts = ledger.entries_near(
                delete_refs.selectExpr("held_call_no AS call_no")
            )
            ids_to_delete += [
                _get_occupied_ids(assigned_ids, earlier_deletes),
                _get_occupied_ids(earlier_inserts, delete_refs),
            ]
        entries = union_all(
            [assigned_ids, delete_refs, rejected_calls.select("call_no")]
        )
        delete = partial(
            transaction.delete, collection, union_all(ids_to_delete).dropna().distinct()
        )
        run_concurrently(
            store.spark,
            [delete, partial(ledger.record, entries, "given_id", "held_call_no")],
        )

    rejected_calls = validated.frame.filter("reason IS NOT NULL")
    quarantine = partial(
        transaction.append_side_table, rejected_writes_table(collection), rejected_calls
    )
    run_concurrently(store.spark, [write_records, quarantine])
    transaction.commit(write_id)


def split_into_batches(
    calls: DataFrame, num_batches: int, split_key: Column | None = None
) -> list[DataFrame]:
    """Split a complete log into ``num_batches`` similarly sized ranges of ``split_key`` (default ``call_no``)."""
    quantiles, split_key = [i / num_batches for i in range(1, num_batches + 1)], (
        col("call_no") if split_key is None else split_key
    )
    boundaries = calls.agg(percentile_approx(split_key, quantiles)).first()[0] or [0]
    above_bounds = [lit(True), *(split_key > boundary for boundary in boundaries[:-1])]
    return [
        calls.filter(above_lower & ~above_upper)
        for above_lower, above_upper in zip(
            above_bounds, [*above_bounds[1:], lit(False)]
        )
    ]


def with_lifetimes(
    records: DataFrame, declaration: CollectionSchema, next_id: int, calls: DataFrame
) -> DataFrame:
    """Return all existing and inserted records with ``inserted_at`` and ``deleted_at`` columns.

    ``calls`` must be valid and deduplicated. Both timestamps come from the calls' ``sent_at``: ``inserted_at`` is
    null for pre-existing records, and ``deleted_at`` is null for records that are never deleted.
    """
    inserts = calls.filter("op = 'insert'").drop("record_id", "held_call_no")
    deletes = calls.filter("op = 'delete'")
    numbered, _ = add_row_numbers(
        inserts, ["call_no"], declaration.id_column, after=next_id - 1
    )

    def add_deleted_at(df: DataFrame, join_key: str, delete_key: str) -> DataFrame:
        earliest_deletes = (
            deletes.dropna(subset=delete_key)
            .groupBy(col(delete_key).alias(join_key))
            .agg(F.min("sent_at"))
        )
        return df.join(earliest_deletes.toDF(join_key, "deleted_at"), join_key, "left")

    inserted = add_deleted_at(
        numbered.withColumnRenamed("sent_at", "inserted_at"), "call_no", "held_call_no"
    )
    all_records = union_all(
        [add_deleted_at(records, declaration.id_column, "record_id"), inserted]
    )
    return all_records.select(*declaration.columns, "inserted_at", "deleted_at")


def _get_occupied_ids(inserts: DataFrame, deletes: DataFrame) -> DataFrame:
    referenced_calls = deletes.selectExpr("held_call_no AS call_no").dropna().distinct()
    return inserts.join(referenced_calls, "call_no").select("given_id")
