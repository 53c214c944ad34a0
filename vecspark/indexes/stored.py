"""Base classes for indexes. Each index is stored in a versioned directory and can be reopened from its path alone."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from vecspark.indexes.filtering import Attempts, FilterPlan, search_in_scope
from vecspark.operators.results import backfill_incomplete_results
from vecspark.operators.scope import Scope
from vecspark.operators.space import Space
from vecspark.sources.snapshots import STAMP, Draft, Snapshot, WriteId


class StoredIndex:
    """One version of an index over records (``record_id``, ``vector``). Updates return the next version."""

    def __init__(self, snapshot: Snapshot) -> None:
        if snapshot.properties.get("kind") != type(self).__name__:
            raise LookupError(f"There is no {type(self).__name__} in {snapshot.path}")
        self.snapshot = snapshot
        self.space = Space(snapshot.properties["dim"], snapshot.properties["measure"])

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        return cls(Snapshot.latest(spark, path))

    @classmethod
    def _start(cls, spark: SparkSession, path: str, space: Space) -> Draft:
        """Create a pending snapshot for a new build. Once published, it supersedes any existing data at ``path``."""
        pending = Snapshot.latest(spark, path).draft()
        pending.tables, pending.applied = {}, {}
        pending.properties = {
            "kind": cls.__name__,
            "dim": space.dim,
            "measure": space.measure,
        }
        return pending


class SearchIndex(StoredIndex, ABC):
    """An index that supports filters, inserts and deletes. Additional record columns are stored for filtering."""

    def records(self) -> DataFrame:
        """Return the searchable records."""
        return self.snapshot.unmarked("records").drop(STAMP)

    def is_empty(self) -> bool:
        return self.records().isEmpty()

    def ids(self) -> DataFrame:
        """Return the ids of all records in the index."""
        return self.records().select("record_id")

    def update(
        self,
        added: DataFrame | None = None,
        deleted_ids: DataFrame | None = None,
        write_id: WriteId | None = None,
        **properties,
    ) -> Self:
        """Apply deletes, then inserts, and publish a new version. Ids in ``added`` must be new or deleted.

        Other records are not reindexed. ``properties`` are stored with the version.
        """
        if self.snapshot.has_applied(write_id):
            return self
        pending_index = type(self)(self.snapshot.draft())
        if deleted_ids is not None:
            pending_index._delete(deleted_ids.toDF("record_id"))
        if added is not None:
            pending_index._add(added)
        pending_index._tidy()
        pending_index.snapshot.properties |= properties
        return type(self)(pending_index.snapshot.publish(write_id))

    def compact(self) -> Self:
        """Publish a version that merges the files from previous updates and purges deleted records."""
        pending_index = type(self)(self.snapshot.draft())
        pending_index._rewrite()
        return type(self)(pending_index.snapshot.publish())

    def _tidy(self) -> None:
        """Compact if tombstones outnumber live records. Recount only when tombstones exceed the cached record count."""
        metadata = self.snapshot.notes("records")
        if metadata.get("marks", 0) > metadata.get("counted", 0):
            metadata["counted"] = self.records().count()
            if metadata["marks"] > metadata["counted"]:
                self._rewrite()

    def _rewrite(self) -> None:
        """Rewrite the live records of the pending snapshot, dropping tombstones."""
        self.snapshot.replace("records", self.snapshot.unmarked("records"))

    def _delete(self, ids: DataFrame) -> None:
        """Soft-delete records in this index's pending snapshot."""
        self.snapshot.mark("records", ids, self.snapshot.version)

    @abstractmethod
    def _add(self, records: DataFrame) -> None:
        """Add records to this index's pending snapshot."""

    def _in_scope(
        self,
        queries: DataFrame,
        k: int,
        scope: Scope,
        attempts: Attempts,
        plan: FilterPlan | None,
    ) -> DataFrame:
        """Return complete top-k results within ``scope``, even if individual ``attempts`` return too few hits."""
        queries, records = scope.align(queries, self.records())
        if scope == Scope():
            return backfill_incomplete_results(
                attempts.run(queries, k, 1), queries, records, self.space, k
            )
        return search_in_scope(
            queries, records, self.space, k, scope, attempts, plan or FilterPlan()
        )


def select_indexable_records(records: DataFrame, space: Space) -> DataFrame:
    """Select the id and vector of each record whose vector is valid in ``space``."""
    return records.filter(space.usable("vector")).select("record_id", "vector")
