"""Serve a stream of search requests from indexes kept up to date by a stream of writes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from vecspark.operators.lookups import lookup_records
from vecspark.operators.mixed_writes import apply_writes
from vecspark.operators.requests import similarity_rejection_reason
from vecspark.plans.shared import checkpoint, run_concurrently, union_all
from vecspark.sources.answers import prepare_index_search
from vecspark.sources.snapshots import Draft, Snapshot, WriteId
from vecspark.sources.store import INSERT_NO, Store
from vecspark.streaming.runner import StreamConfig, for_each_batch


@dataclass(frozen=True)
class LiveSearchService:
    """Serve a collection's similarity requests from one cell index per vector field, writing results to ``path``.

    Writes must arrive in ``sent_at`` order, with equal timestamps in the same micro-batch. A request is buffered until
    the write high-water mark reaches its ``sent_at``. Its results reflect exactly the writes sent through ``as_of``.
    """

    store: Store
    collection: str
    path: str
    effort: float = 0.5

    def start(
        self, writes: DataFrame, requests: DataFrame, config: StreamConfig
    ) -> StreamingQuery:
        """Build any missing indexes and consume both streams in a single query with a shared checkpoint."""
        prepare_index_search(self.store, self.effort, [self.collection])
        streams = {"write": writes, "request": requests.dropDuplicates(["search_no"])}
        events = union_all(
            stream.select(struct("*").alias(event_type))
            for event_type, stream in streams.items()
        )
        return for_each_batch(events, config, self._serve)

    def finish(self) -> None:
        """Serve all buffered requests. Call this only once no earlier writes are outstanding."""
        draft = self._state().draft()
        if draft.version > 1 and not draft.read("waiting").isEmpty():
            self._advance(draft, draft.read("waiting"))
            self._answer(draft, draft.read("waiting"))
            draft.publish()

    def answers(self) -> DataFrame:
        """Return results: ``search_no``, ``as_of``, ``rank``, ``record_id``, ``score`` and the record's ``insert_no``."""
        return self._state().read("results")

    def rejected(self) -> DataFrame:
        return self._state().read("rejected")

    def _serve(self, batch_df: DataFrame, write_id: WriteId) -> None:
        draft = self._state().draft()
        if draft.has_applied(write_id):
            return
        writes, requests = (
            batch_df.dropna(subset=event_type).select(f"{event_type}.*")
            for event_type in ("write", "request")
        )
        apply_writes(self.store, self.collection, writes, write_id)
        self._advance(draft, writes)
        validated_df = checkpoint(
            requests.withColumn(
                "reason",
                similarity_rejection_reason([self.store.declaration(self.collection)]),
            )
        )
        pending_dfs = [
            validated_df.filter("reason IS NULL"),
            *([draft.read("waiting")] if draft.version > 1 else []),
        ]
        quarantine_rejected = partial(
            draft.append, "rejected", validated_df.filter("reason IS NOT NULL")
        )
        run_concurrently(
            draft.spark,
            [partial(self._answer, draft, union_all(pending_dfs)), quarantine_rejected],
        )
        draft.publish(write_id)

    def _answer(self, draft: Draft, requests: DataFrame) -> None:
        as_of = timestamp_micros(lit(draft.properties["through"]).cast("long"))
        is_ready = coalesce(col("sent_at") <= as_of, lit(False))
        hits = prepare_index_search(self.store, self.effort, [self.collection])(
            checkpoint(requests.filter(is_ready))
        )
        record_id = col(self.store.declaration(self.collection).id_column).alias(
            "record_id"
        )
        insert_no_lookup = self.store.records(
            self.collection, with_insert_no=True
        ).select(record_id, INSERT_NO)
        draft.append(
            "results",
            lookup_records(hits, insert_no_lookup, ["record_id"]).withColumn(
                "as_of", as_of
            ),
        )
        draft.replace("waiting", requests.filter(~is_ready))

    def _state(self) -> Snapshot:
        return Snapshot.latest(self.store.spark, self.path)

    @staticmethod
    def _advance(draft: Draft, events: DataFrame) -> None:
        """Advance the high-water mark of applied writes to the latest ``sent_at`` in ``events``."""
        timestamps = (
            draft.properties.get("through"),
            events.agg(unix_micros(F.max("sent_at"))).first()[0],
        )
        draft.properties["through"] = max(
            (ts for ts in timestamps if ts is not None), default=None
        )
