"""Import vector service dumps as typed records.

A dump has one row per point read: ``dump_no``, ``collection``, ``point_id``, a JSON ``payload``, and either
named ``vectors`` or the ``vector_values`` of a single-vector index. Single-vector index names are lowercase.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, size, struct, when

from vecspark.operators.validation import length_rejection_reason
from vecspark.plans.ranking import latest_per_key
from vecspark.plans.shared import (
    checkpoint,
    run_concurrently,
    checkpoint_with_metrics,
    union_all,
)
from vecspark.schema import CollectionSchema, names
from vecspark.sources.json_records import parse_objects
from vecspark.sources.ledger import IdempotencyLedger
from vecspark.sources.store import Transaction, Store

REJECTED_POINTS_TABLE = "rejected_points"
POINT_IDS_TABLE = "point_ids"


@dataclass(frozen=True)
class ServiceCollection:
    """A declared collection as represented in a vector service."""

    declaration: CollectionSchema
    single_vector: bool = False

    def __post_init__(self) -> None:
        if self.single_vector:
            self.declaration.only_vector()

    @property
    def name(self) -> str:
        return (
            self.declaration.name.lower()
            if self.single_vector
            else self.declaration.name
        )

    def latest_points(self, dump: DataFrame) -> DataFrame:
        """Return the latest dump row for each point in this collection."""
        return latest_per_key(
            dump.filter(col("collection") == self.name), ["point_id"], "dump_no"
        )

    def vector(self, field_name: str, prefix: str = "") -> Column:
        """Return a point's vector for a field, or null if it is missing. ``prefix`` qualifies the point's columns."""
        if self.single_vector:
            values = col(f"{prefix}vector_values")
            return when(size(values) > 0, values)
        return get_named_vector(col(f"{prefix}vectors"), field_name)

    def decode(self, dump: DataFrame) -> DataFrame:
        """Parse the latest points into typed fields, with the dump row in ``_source`` and payload errors in ``_fault``."""
        points = parse_objects(
            self.latest_points(dump), "payload", self.declaration.scalars
        )
        return points.withColumns(
            {
                name: self.vector(name, "_source.")
                for name in names(self.declaration.vectors)
            }
        )

    def check(self, dump: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the valid points (``_point_id``, ``_dump_no``, fields) and the rejected dump rows with a ``reason``."""
        rejection_reason = coalesce("_fault", length_rejection_reason(self.declaration))
        validated_df = checkpoint(
            self.decode(dump).withColumn("_fault", rejection_reason)
        )
        source_columns = {
            "_point_id": col("_source.point_id"),
            "_dump_no": col("_source.dump_no"),
        }
        accepted_df = (
            validated_df.filter("_fault IS NULL")
            .withColumns(source_columns)
            .drop("_source", "_fault")
        )
        return accepted_df, validated_df.filter("_fault IS NOT NULL").select(
            "_source.*", col("_fault").alias("reason")
        )


def import_points(store: Store, source: ServiceCollection, dump: DataFrame) -> None:
    """Upsert a service collection's points by UUID (``point_id``) and quarantine the invalid ones."""
    declaration = replace(source.declaration, id_column="point_id", ids="uuid")
    txn = store.change()
    txn.register(declaration)
    accepted_df, rejected_df = source.check(dump)
    upsert = partial(
        txn.upsert,
        declaration.name,
        accepted_df.withColumnRenamed("_point_id", "point_id"),
    )
    run_concurrently(
        store.spark,
        [upsert, partial(txn.append_side_table, REJECTED_POINTS_TABLE, rejected_df)],
    )
    txn.commit()


def migrate_points(
    store: Store, sources: Sequence[ServiceCollection], dump: DataFrame
) -> None:
    """Insert the points of several service collections with new ids, in dump order, in a single commit.

    The side table ``point_ids`` maps (``collection``, ``point_id``) to ``record_id``. Each point is migrated or
    rejected exactly once, in the first run that includes it.
    """
    txn = store.change()
    ledger = IdempotencyLedger(txn, "migrated_points", "point")
    dump = dump.filter(col("collection").isin([source.name for source in sources]))
    dump = dump.withColumn("point", struct("collection", "point_id"))
    if not ledger.is_new:
        unprocessed = checkpoint_with_metrics(ledger.without_seen(dump))
        if not unprocessed.rows:
            return
        dump = unprocessed.frame
    for source in sources:
        txn.register(source.declaration)
    migrations = [
        partial(_migrate_collection, txn, source, dump.drop("point"))
        for source in sources
    ]
    id_maps, rejected_dfs = zip(*run_concurrently(store.spark, migrations))
    side_tables = {
        POINT_IDS_TABLE: union_all(id_maps),
        REJECTED_POINTS_TABLE: union_all(rejected_dfs),
    }
    writes = [
        partial(txn.append_side_table, name, df) for name, df in side_tables.items()
    ]
    run_concurrently(store.spark, [*writes, partial(ledger.record, dump)])
    txn.commit()


def get_named_vector(vectors: Column, name: str) -> Column:
    """Return the elements of the first vector with the given name, or null if there is none."""
    return get(F.filter(vectors, lambda entry: entry["name"] == name), 0)["elements"]


def _migrate_collection(
    change: Transaction, source: ServiceCollection, dump: DataFrame
) -> tuple[DataFrame, DataFrame]:
    declaration = source.declaration
    accepted_df, rejected_df = source.check(dump)
    id_map = change.insert(declaration.name, accepted_df, "_dump_no").select(
        lit(declaration.name).alias("collection"),
        col("_point_id").alias("point_id"),
        col(declaration.id_column).alias("record_id"),
    )
    return id_map, rejected_df
