"""Streaming sources for request logs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.types import StructType

from vecspark.operators.mixed_writes import split_into_batches
from vecspark.plans.shared import new_temp_path
from vecspark.sources import files
from vecspark.sources.snapshots import Snapshot

_BYTES_PER_FILE = 128 << 20


def read_log_stream(
    spark: SparkSession, path: str, schema: str | StructType, files_per_batch: int
) -> DataFrame:
    """Read existing and newly arriving Parquet files in a directory as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_log(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    batches: int,
    staging_path: str | None = None,
) -> DataFrame:
    """Replay a completed log in about ``batches`` micro-batches, to backfill through the live streaming code path.

    The file source cannot split a file across batches, so a log with too few files is repartitioned first. If the
    stream must be resumable, set ``staging_path`` so that the repartitioned files are reused on restart.
    """
    log_df = spark.read.schema(schema).parquet(path)
    file_count = len(log_df.inputFiles())
    if file_count < max(2, batches):
        file_count = batches * math.ceil(
            files.size_in_bytes(spark, path) / batches / _BYTES_PER_FILE
        )
        snapshot = Snapshot.latest(spark, staging_path or new_temp_path(spark, "log"))
        if not snapshot.version:
            draft = snapshot.draft()
            draft.replace("log", log_df.repartition(max(1, file_count)))
            snapshot = draft.publish()
        (path,) = snapshot.parts("log")
    return read_log_stream(spark, path, schema, max(1, math.ceil(file_count / batches)))


def replay_log_by_event_time(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    batches: int,
    staging_path: str,
) -> DataFrame:
    """Like ``replay_log``, but each micro-batch holds all rows in one ``sent_at`` range, in event-time order.

    The file source reads files in modification-time order, so the batches are written sequentially.
    """
    files_per_batch = math.ceil(
        (files.size_in_bytes(spark, path) + 1) / batches / _BYTES_PER_FILE
    )
    snapshot = Snapshot.latest(spark, staging_path)
    if not snapshot.version:
        draft = snapshot.draft()
        log_df = spark.read.schema(schema).parquet(path)
        for batch_index, batch_df in enumerate(
            split_into_batches(log_df, batches, unix_micros("sent_at"))
        ):
            if not (batch_index and batch_df.isEmpty()):
                draft.replace(
                    f"batch-{batch_index}", batch_df.repartition(files_per_batch)
                )
        snapshot = draft.publish()
    part_dirs = ",".join(
        snapshot.parts(table)[0].rpartition("/")[2] for table in snapshot.tables
    )
    return read_log_stream(
        spark, f"{staging_path}/batch-*/{{{part_dirs}}}", schema, files_per_batch
    )
