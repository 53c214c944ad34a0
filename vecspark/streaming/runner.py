"""Run a batch write on each micro-batch of a stream with exactly-once semantics."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vecspark.plans.shared import checkpoint, is_local, empty_dataframe
from vecspark.sources.snapshots import WriteId

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location (``path``) and trigger interval for a streaming query.

    Without an ``interval``, the query processes all available data and stops.
    """

    path: str
    interval: str | None = None


def for_each_batch(
    stream: DataFrame,
    config: StreamConfig,
    write_fn: Callable[..., object],
    once_per: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_fn(df, write_id=...)`` per micro-batch. Replayed batches keep their write ID.

    If ``once_per`` is set, the stream is deduplicated on that column, keeping the first delivery. Duplicates can be
    arbitrarily late, so there is no watermark. Keys are kept on disk unless the session configures a state store.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Checkpointing consumes the batch exactly once, which stateful queries require even on replay.
        # They also disable adaptive query execution in their session, so the union rebinds the batch to ours.
        materialized_df = empty_dataframe(spark, batch_df.schema).union(
            checkpoint(batch_df)
        )
        write_fn(
            materialized_df,
            write_id=WriteId(
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
            ),
        )

    writer = (
        stream.dropDuplicates([once_per]) if once_per else stream
    ).writeStream.foreachBatch(process_batch)
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", config.path).trigger(**trigger)
    with _default_state_store_conf(spark):
        return writer.start()


@contextmanager
def _default_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings so that a query can copy them at startup."""
    defaults = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER}
    if is_local(spark):
        # Each shuffle partition gets its own state store, and the default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    with _STREAM_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
