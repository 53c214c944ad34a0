"""Row numbers and per-group ranks that never sort an unbounded set of rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    monotonically_increasing_id,
    spark_partition_id,
)

from vecspark.functions.vectors import literal_array
from vecspark.plans.shared import checkpoint_with_metrics
from vecspark.plans.skew import fits_one_task, broadcast_or_salted_join

# Largest per-group limit that Spark applies before the shuffle (spark.sql.optimizer.windowGroupLimitThreshold).
MAX_WINDOW_LIMIT = 1000

Order = Sequence[str | Column]


def add_row_numbers(
    df: DataFrame, order_by: Order, output_column: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers in sort order, starting at ``after + 1``. Return the result and its row count.

    The rows are range-partitioned, numbered within each partition and checkpointed, so the numbering is
    stable after executor loss. Only one count per partition is collected.
    """
    position_columns = {
        "_partition": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    ordered = checkpoint_with_metrics(
        df.orderBy(*order_by).withColumns(position_columns),
        last_partition=F.max("_partition"),
    )
    partition_stats = [(0, 0, ordered.rows)]
    if ordered.metrics["last_partition"]:
        partition_stats = sorted(
            ordered.frame.groupBy("_partition")
            .agg(F.min("_position"), count("*"))
            .collect()
        )
    offsets = [0] * (partition_stats[-1][0] + 1)
    total_rows = 0
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = after + total_rows + 1 - first_position
        total_rows += row_count
    row_number = col("_position") + literal_array(offsets, "long")[col("_partition")]
    return (
        ordered.frame.withColumn(output_column, row_number).drop(
            "_partition", "_position"
        ),
        total_rows,
    )


def top_n_rows(df: DataFrame, order_by: Order, limit: int | None) -> DataFrame:
    """Return the first ``limit`` rows in sort order (all if None), with a 1-based ``rank`` column."""
    if limit is not None and limit < 0:
        raise ValueError(f"A limit cannot be negative, got {limit}")
    if limit is not None and limit <= MAX_WINDOW_LIMIT:
        return (
            df.orderBy(*order_by)
            .limit(limit)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
        )
    ranked_df, _ = add_row_numbers(df, order_by, "rank")
    return ranked_df if limit is None else ranked_df.filter(col("rank") <= limit)


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return each group's first ``limit`` rows in sort order, with a 1-based ``rank`` column.

    With a small limit, hot groups are truncated map-side. With a large limit, a group may be as large as the
    whole table, so ranks are derived from global row numbers unless the table fits in one task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    if limit > MAX_WINDOW_LIMIT:
        checkpointed = checkpoint_with_metrics(df)
        df = checkpointed.frame
        if not fits_one_task(checkpointed.rows):
            numbered_df, _ = add_row_numbers(df, [*group_keys, *order_by], "_number")
            group_starts = checkpoint_with_metrics(
                numbered_df.groupBy(*group_keys).agg(F.min("_number").alias("_start"))
            )
            df = broadcast_or_salted_join(numbered_df, group_starts, group_keys)
            rank = col("_number") - col("_start") + 1
    return (
        df.withColumn("rank", rank)
        .drop("_number", "_start")
        .filter(col("rank") <= limit)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], *sequence_columns: str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``sequence_columns`` values. Nulls rank lowest."""
    return top_n_per_group(
        df, keys, [desc_nulls_last(column) for column in sequence_columns], 1
    ).drop("rank")
