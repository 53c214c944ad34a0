"""Per-group aggregates, computed with partial aggregation and joined back to the rows with skew handling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from vecspark.plans.scratch import ScratchDir
from vecspark.plans.shared import CheckpointedFrame

# A group of up to this many rows is never split.
MIN_SPLIT_ROWS = 256

# Splits of a hot group are sized so that this many fit in one task of an evenly distributed shuffle.
_PIECES_PER_TASK = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class GroupedTable:
    """A materialized table with one row per ``key`` value and the group's row count in ``members``."""

    table: CheckpointedFrame
    key: str

    @classmethod
    def of(
        cls,
        space: ScratchDir,
        rows: DataFrame,
        key: str,
        *aggregates: Column,
        having: Column | None = None,
    ) -> GroupedTable:
        """Compute the row count and ``aggregates`` per key, keeping the groups that satisfy ``having``."""
        groups_df = rows.groupBy(key).agg(count("*").alias("members"), *aggregates)
        return cls.written(
            space, groups_df if having is None else groups_df.filter(having), key
        )

    @classmethod
    def written(
        cls, space: ScratchDir, groups_df: DataFrame, key: str, **metrics: Column
    ) -> GroupedTable:
        return cls(
            space.table(
                groups_df, members=F.sum("members"), largest=F.max("members"), **metrics
            ),
            key,
        )

    @property
    def largest(self) -> int:
        return self.table.metrics["largest"] or 0

    @property
    def has_hot_keys(self) -> bool:
        return self.largest > self._piece_rows

    @property
    def _piece_rows(self) -> int:
        num_splits = _PIECES_PER_TASK * get_shuffle_partitions(
            self.table.frame.sparkSession
        )
        return max(
            MIN_SPLIT_ROWS, (self.table.metrics["members"] or 0) // num_splits + 1
        )

    @property
    def _pieces(self) -> Column:
        return ceil(col("members") / self._piece_rows)

    def salted(self, rows: DataFrame, *salt_columns: str) -> DataFrame:
        """Add a ``_salt`` column: a 1-based hash bucket of ``salt_columns`` for hot keys, and 0 otherwise.

        A hot key has more rows than one split holds, so the broadcast contains at most a few keys per task.
        """
        if not self.has_hot_keys:
            return rows.withColumn("_salt", lit(0).cast("long"))
        hot_keys_df = self.table.frame.filter(self._pieces > 1).select(
            self.key, self._pieces.alias("_pieces")
        )
        salt = coalesce(pmod(xxhash64(*salt_columns), "_pieces") + 1, lit(0))
        return (
            rows.join(broadcast(hot_keys_df), self.key, "left")
            .withColumn("_salt", salt)
            .drop("_pieces")
        )

    def join(
        self, rows: DataFrame, *salt_columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join the group aggregates onto ``rows``. ``salt_columns`` should distinguish rows within a group."""
        if self.table.is_small or not self.has_hot_keys:
            return rows.join(self.table.for_join(), self.key, how)
        salts = when(self._pieces > 1, sequence(lit(1), self._pieces)).otherwise(
            array(lit(0))
        )
        replicated_df = self.table.frame.withColumn("_salt", explode(salts)).hint(
            "merge"
        )
        return (
            self.salted(rows, *salt_columns)
            .join(replicated_df, [self.key, "_salt"], how)
            .drop("_salt")
        )
