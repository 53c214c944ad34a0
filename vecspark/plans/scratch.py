"""Temporary tables for multi-step jobs, deleted when the job finishes."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from vecspark.plans.shared import (
    CheckpointedFrame,
    checkpoint_with_metrics,
    get_checkpoint_root,
)
from vecspark.sources.files import temporary_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class ScratchDir:
    """A job's temporary directory under the shared checkpoint directory."""

    spark: SparkSession
    folder: str

    def new_path(self) -> str:
        return f"{self.folder}/{uuid.uuid4().hex}"

    def write(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` as a Parquet table and return a scan of that table."""
        path = self.new_path()
        frame.write.option("compression", "zstd").option(
            "parquet.enable.dictionary", "false"
        ).parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def table(self, frame: DataFrame, **metrics: Column) -> CheckpointedFrame:
        """Materialize ``frame`` with ``write``, collecting its size and any extra ``metrics`` in the same pass."""
        return checkpoint_with_metrics(frame, self.write, **metrics)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[ScratchDir]:
    """Yield a directory for temporary tables. Results read after the context exits must be checkpointed inside it.

    Every step in the context writes its output to shared storage, so nothing is recomputed from shuffle files
    and Spark is configured to delete them as soon as the step finishes.
    """
    with _shuffle_cleanup_enabled(spark), temporary_folder(
        spark, get_checkpoint_root(spark)
    ) as temp_dir:
        yield ScratchDir(spark, temp_dir)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the last open context, across all threads, exits."""
    # Store the state on the session because this module is serialized with tasks and locks cannot be pickled.
    lock, previous_values = vars(spark).setdefault(
        "_open_scratch_blocks", (threading.Lock(), [])
    )
    with lock:
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_values.pop())
