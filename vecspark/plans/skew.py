"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from vecspark.functions.predicates import all_of
from vecspark.plans.shared import CheckpointedFrame

# Maximum number of rows per key or group to process in a single task.
TASK_ROWS = 200_000

# Only the most frequent keys are salted; any other key holds less than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 50_000


def fits_one_task(rows: int) -> bool:
    return rows <= TASK_ROWS


def join_many_to_one(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    max_rows_per_key: int | None = None,
) -> DataFrame:
    """Inner-join ``df`` to a lookup table with one or a few rows per key, salting the hot keys of ``df``.

    Rows are counted per key first, unless ``max_rows_per_key`` guarantees that every key fits in one task.
    The salt is a hash of the whole row, so the rows of a hot key should be distinct.
    """
    keys = list(keys)
    if max_rows_per_key is not None and fits_one_task(max_rows_per_key):
        return df.join(lookup_df, keys)
    salt_counts_df = df.groupBy(*keys).agg(ceil(count("*") / TASK_ROWS).alias("_salts"))
    hot_key_rows = (
        salt_counts_df.filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(_MAX_HOT_KEYS)
        .collect()
    )
    if not hot_key_rows:
        return df.join(lookup_df, keys)
    hot_keys_df = broadcast(
        df.sparkSession.createDataFrame(hot_key_rows, salt_counts_df.schema)
    )
    num_salts = coalesce("_salts", lit(1))
    salted_df = df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", pmod(xxhash64(*df.columns), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*keys, "_salt"])
        .drop("_salt")
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup: CheckpointedFrame, keys: Sequence[str]
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, otherwise fall back to ``join_many_to_one``."""
    return (
        df.join(lookup.for_join(), list(keys))
        if lookup.is_small
        else join_many_to_one(df, lookup.frame, keys)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )
