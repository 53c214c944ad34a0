"""Maintain a mirror of a vector service's points from its change log of upserts and deletes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from vecspark.plans.ranking import latest_per_key
from vecspark.plans.shared import run_concurrently
from vecspark.sources.snapshots import Snapshot, WriteId

# After this many appended batches, the next merge compacts the table to keep reads cheap.
MAX_APPENDED_BATCHES = 15

_KEY_COLUMNS = ["collection", "point_id"]
_CONTENT_COLUMNS = ["vectors", "vector_values", "payload"]


class PointMirror:
    """A last-write-wins mirror ordered by ``write_no``. Tombstones stop stale upserts from restoring deleted points."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    @property
    def snapshot(self) -> Snapshot:
        return Snapshot.latest(self.spark, self.path)

    def points(self) -> DataFrame:
        """Return the current points with their latest ``write_no``, which is null if unchanged since the dump."""
        snapshot = self.snapshot
        states_df = snapshot.read("points")
        if len(snapshot.parts("points")) > 1:
            states_df = latest_per_key(states_df, _KEY_COLUMNS, "write_no")
        return states_df.filter("op = 'upsert'").drop("op")

    def collections(self) -> DataFrame:
        """Count the ``points`` in each ``collection``. A collection is created by its first upsert."""
        return self.points().groupBy("collection").agg(count("*").alias("points"))

    def rejected(self) -> DataFrame:
        """Return the writes whose ``op`` is neither upsert nor delete."""
        return self.snapshot.read("rejected").dropDuplicates(["write_no"])

    def start_from(self, dump: DataFrame) -> None:
        """Overwrite the points with the latest row for each point in a dump."""
        latest_df = latest_per_key(dump, _KEY_COLUMNS, "dump_no")
        draft = self.snapshot.draft()
        draft.replace(
            "points",
            latest_df.selectExpr(
                *_KEY_COLUMNS,
                *_CONTENT_COLUMNS,
                "bigint(NULL) AS write_no",
                "'upsert' AS op",
            ),
        )
        draft.publish()

    def merge(
        self, writes: DataFrame, rewrite: bool = True, write_id: WriteId | None = None
    ) -> None:
        """Apply the writes and publish a new version. Out-of-order and duplicate writes are safe.

        With ``rewrite=False``, only the batch's latest write per point is appended, to be merged on read.
        """
        draft = self.snapshot.draft()
        if draft.has_applied(write_id):
            return
        is_valid = col("op").isin("upsert", "delete").eqNullSafe(True)
        states_df = writes.filter(is_valid).select(
            *_KEY_COLUMNS, *_CONTENT_COLUMNS, "write_no", "op"
        )
        write_table = draft.append
        batch_count = len(draft.parts("points"))
        if batch_count and (rewrite or batch_count > MAX_APPENDED_BATCHES):
            states_df = draft.read("points").unionByName(states_df)
            write_table = draft.replace
        write_points = partial(
            write_table, "points", latest_per_key(states_df, _KEY_COLUMNS, "write_no")
        )
        run_concurrently(
            self.spark,
            [write_points, partial(draft.append, "rejected", writes.filter(~is_valid))],
        )
        draft.publish(write_id)
