"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    ShortType,
    StringType,
    StructType,
)

# Maximum measured size, in bytes, of data to broadcast.
BROADCAST_BYTES = 16 << 20

_CONCURRENT_JOBS = 8


def fits_broadcast(size_bytes: float) -> bool:
    return size_bytes <= BROADCAST_BYTES


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="vecspark-"))
    return configured_dir or sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class CheckpointedFrame:
    """A checkpointed DataFrame and the metrics collected while writing it."""

    frame: DataFrame
    rows: int
    bytes: int
    metrics: dict[str, Any]

    @property
    def is_small(self) -> bool:
        return fits_broadcast(self.bytes)

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small enough, or a sort-merge join hint otherwise."""
        return broadcast(self.frame) if self.is_small else self.frame.hint("merge")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the checkpoint directory and truncate its lineage."""
    get_checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def release_unused(spark: SparkSession) -> None:
    """Trigger cleanup of unreferenced shuffle files, and of unreferenced checkpoints if that is enabled.

    Spark only detects them during driver garbage collection, which rarely runs on a driver with a large heap.
    """
    gc.collect()
    spark._jvm.System.gc()


def shared_table(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet. Use this instead of ``checkpoint`` for iterative self-joins.

    A checkpoint keeps the optimizer's size estimate, which each self-join raises to a higher power until
    computing the estimate takes longer than the join. Reading from Parquet resets it to the actual size.
    """
    path = new_temp_path(frame.sparkSession, "table")
    frame.write.option("parquet.enable.dictionary", "false").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def checkpoint_with_metrics(
    frame: DataFrame,
    write: Callable[[DataFrame], DataFrame] = checkpoint,
    **metrics: Column,
) -> CheckpointedFrame:
    """Write ``frame`` to shared storage, collecting its size and any extra ``metrics`` in the same pass."""
    observation = Observation()
    row_size_sql = " + ".join(
        _estimate_size_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    observed_df = frame.observe(
        observation,
        expr("count(1) AS rows"),
        expr(f"coalesce(sum({row_size_sql}), 0) AS bytes"),
        *[metric.alias(name) for name, metric in metrics.items()],
    )
    materialized_df = write(observed_df)
    stats = observation.get
    return CheckpointedFrame(
        materialized_df,
        stats["rows"],
        stats["bytes"],
        {name: stats[name] for name in metrics},
    )


def _estimate_size_sql(value: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates the in-memory size of ``value`` in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"(8L + coalesce(octet_length({value}), 0))"
    if isinstance(data_type, StructType):
        return (
            "("
            + " + ".join(
                _estimate_size_sql(f"{value}.`{field.name}`", field.dataType)
                for field in data_type
            )
            + ")"
        )
    if not isinstance(data_type, ArrayType):
        return {ShortType: "2L", FloatType: "4L"}.get(type(data_type), "8L")
    element_size_sql = _estimate_size_sql("_element", data_type.elementType)
    if "_element" in element_size_sql:
        return f"(8L + coalesce(aggregate({value}, 0L, (_total, _element) -> _total + {element_size_sql}), 0))"
    return f"(8L + coalesce(array_size({value}) * {element_size_sql}, 0))"


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
