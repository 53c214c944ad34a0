"""Incremental replication of a collection to a vector service."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from vecspark.functions.ids import generate_uuid
from vecspark.operators.validation import export_rejection_reason
from vecspark.plans.shared import (
    checkpoint,
    run_concurrently,
    empty_dataframe,
    union_all,
)
from vecspark.sources.exports import point_columns
from vecspark.sources.skipping import KeyedTable
from vecspark.sources.snapshots import STAMP, Snapshot, with_stamp
from vecspark.sources.store import Revision, Store, Version


@dataclass(frozen=True)
class Replica:
    """Tracks a collection's exports to a service. ``path`` stores each run's API calls and the replication state.

    The state holds the last exported revision and the ``points`` table, which maps exported ids to their ``point_id``.
    """

    store: Store
    collection: str
    path: str

    def export_changes(self) -> int | None:
        """Publish the net changes since the last run and return the new run number, or None if there were no writes.

        New records are upserted with a new UUID, and updated records keep their existing one. Exported records that
        were removed or are no longer exportable are deleted. An interrupted run publishes nothing.
        """
        source = self.store.at(self.store.snapshot.version)
        draft = self._state().draft()
        declaration = source.declaration(self.collection)
        revision = source.revision(self.collection)
        if draft.properties.get("shows") == list(revision):
            return None
        id_column = declaration.id_column
        runs = draft.properties.setdefault("runs", [])
        changed_records, stale_points = self._changes(source, draft)
        rejection_reason = export_rejection_reason(declaration)
        exportable = changed_records.filter(rejection_reason.isNull())
        rejected = changed_records.withColumn("_reason", rejection_reason).filter(
            "_reason IS NOT NULL"
        )
        point_id = coalesce("_point_id", generate_uuid(col(id_column))).alias(
            "point_id"
        )
        upserts = exportable.join(
            stale_points.withColumnRenamed("point_id", "_point_id"), id_column, "left"
        )
        point_exprs = [
            column.alias(name) for name, column in point_columns(declaration).items()
        ]
        upserts = upserts.select(
            id_column, lit("upsert").alias("action"), point_id, *point_exprs
        )
        deletes = stale_points.join(
            exportable.select(id_column), id_column, "left_anti"
        ).withColumn("action", lit("delete"))

        calls = union_all([upserts, deletes])
        folder = f"runs/{len(runs) + 1}-{uuid.uuid4().hex}"
        calls.write.json(f"{self.path}/{folder}")
        draft.properties |= {"shows": revision, "calls": calls.schema.jsonValue()}
        exported_calls = self._read(draft, folder)
        points = with_stamp(
            exported_calls.filter("action = 'upsert'").select(id_column, "point_id"),
            draft.version,
        )
        run_concurrently(
            draft.spark,
            [
                partial(draft.append, "points", points),
                partial(draft.append, "rejected", rejected),
            ],
        )
        if runs:
            draft.mark("points", stale_points.select(id_column), draft.version)
        KeyedTable(draft, "points", (id_column,)).summarize(lazily=True)
        runs.append(folder)
        draft.publish()
        return len(runs)

    def calls(self) -> DataFrame:
        """Read the calls of all published runs: ``run``, the id, ``action``, ``point_id`` and the point columns."""
        state = self._state()
        runs = [
            empty_dataframe(state.spark, StructType.fromJson(state.properties["calls"]))
        ]
        runs += [self._read(state, folder) for folder in state.properties["runs"]]
        return union_all(
            calls.select(lit(run).alias("run"), "*") for run, calls in enumerate(runs)
        )

    def rejected(self) -> DataFrame:
        """Return the records that failed export validation, with a ``_reason`` column."""
        return self._state().read("rejected")

    def _changes(self, source: Version, state: Snapshot) -> tuple[DataFrame, DataFrame]:
        """Return the records written since the last run, and the point ids of updated or deleted records."""
        name = self.collection
        records = source.records(self.collection)
        id_column = source.declaration(name).id_column
        if "shows" not in state.properties:
            return records, records.select(id_column, lit("").alias("point_id")).limit(
                0
            )
        last_revision = Revision(*state.properties["shows"])
        points = state.unmarked("points").drop(STAMP)
        if last_revision.origin != source.revision(name).origin:
            return records, points
        changed_records = source.written_since(name, last_revision.number)
        removed_ids = source.removed_since(name, last_revision.number)
        if removed_ids is None:
            removed_ids = (
                points.select(id_column)
                .join(records, id_column, "left_anti")
                .union(changed_records.select(id_column))
            )
        return changed_records, checkpoint(
            KeyedTable(state, "points", (id_column,)).fetch(removed_ids).drop(STAMP)
        )

    def _state(self) -> Snapshot:
        return Snapshot.latest(self.store.spark, self.path)

    def _read(self, state: Snapshot, folder: str) -> DataFrame:
        return state.spark.read.schema(
            StructType.fromJson(state.properties["calls"])
        ).json(f"{self.path}/{folder}")
