"""Track the operations applied to a store so that replaying a log is idempotent."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from vecspark.sources.skipping import KeyedTable
from vecspark.sources.store import Transaction


@dataclass(frozen=True)
class IdempotencyLedger:
    """Tracks the ``key`` of each operation applied from a ``log``. Entries commit with the data and outlive it.

    Lookups by the key, or by a column in ``also_by``, skip files that cannot contain a match.
    """

    change: Transaction
    log: str
    key: str
    also_by: tuple[str, ...] = ()

    @property
    def is_new(self) -> bool:
        return self._table not in self.change.snapshot.tables

    def entries(self) -> DataFrame:
        return self.change.snapshot.read(self._table)

    def entries_near(self, lookup_df: DataFrame) -> DataFrame:
        """Return a superset of the entries that match ``lookup_df`` on its single column."""
        return self._by(*lookup_df.columns).rows_near(lookup_df)

    def without_seen(self, operations: DataFrame) -> DataFrame:
        if self.is_new:
            return operations
        return operations.join(
            self.entries_near(operations.select(self.key)), self.key, "left_anti"
        ).select(operations.columns)

    def unseen(self, operations: DataFrame) -> DataFrame:
        """Return the operations that have not been applied, deduplicated by key."""
        return self.without_seen(operations.dropDuplicates([self.key]))

    def record(self, operations: DataFrame, *extra_columns: str) -> None:
        """Mark the operations as applied, storing any extra columns that later operations need."""
        self.change.snapshot.append(
            self._table, operations.select(self.key, *extra_columns)
        )
        for column in (self.key, *self.also_by):
            self._by(column).summarize(lazily=True)

    def _by(self, column: str) -> KeyedTable:
        return KeyedTable(self.change.snapshot, self._table, (column,))

    @property
    def _table(self) -> str:
        return f"ledgers/{self.log}"
