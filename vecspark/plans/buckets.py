"""Cogroup two tables by key without materializing the joined row pairs.

A bucket holds the rows from both sides that share a key, using null-safe equality. A kernel reduces its
buckets to partial results, such as each query's top hits or match count, which the caller then merges.
Each left row is paired with each right row in its bucket exactly once. The last key column of a right row
may be an array of distinct values, which assigns the row to one bucket per element. The same applies to a
left row's last key column in ``scan_buckets`` and its ``within`` column in ``PrepartitionedBundles.meet``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from vecspark.functions.matrices import factorize, to_contiguous_array
from vecspark.plans.blocks import RowBlocks, batches_to_dataframe
from vecspark.plans.bounded import MAX_PARTIAL_RESULTS
from vecspark.plans.shared import (
    CheckpointedFrame,
    checkpoint,
    empty_dataframe,
    checkpoint_with_metrics,
)
from vecspark.plans.skew import join_null_safe

# Approximate maximum number of rows from one side of a bucket that a single task processes.
TILE_ROWS = 16_384

# Bundles are packed into blocks of at least this many rows, unless that would leave cores idle.
_MIN_BLOCK_ROWS = 16_384

# Maximum number of tiles of left rows routed to one block. More would overload the block's single task.
_MAX_VISITING_TILES = 4

# Up to this many probed keys are pushed down as an IN filter; larger sets use a semi join.
MAX_PUSHED_VALUES = 1 << 18
_MAX_PUSHED_BYTES = 4 << 20

# A bucket's row indices in the left and right tables.
Bucket = tuple[np.ndarray, np.ndarray]
# Batches of right rows, each with the buckets that it shares with the left table.
BucketMatches = Iterable[tuple[pa.Table, list[Bucket]]]
Kernel = Callable[[pa.Table, BucketMatches], Iterator[pa.RecordBatch]]


def map_buckets(
    left: CheckpointedFrame,
    right: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    schema: str | StructType,
    right_is_stored: bool = False,
) -> DataFrame:
    """Apply ``kernel`` to all buckets, broadcasting ``left`` if it is small and shuffling into tiles otherwise.

    Tiling reads ``right`` twice, so it is checkpointed first unless it is already materialized.
    """
    if left.is_small:
        return scan_buckets(left.frame.toArrow(), right, keys, kernel, schema)
    materialized_df = right if right_is_stored else checkpoint(right)
    return _map_tiled_buckets(
        left.frame, explode_bucket_key(materialized_df, keys), keys, kernel, schema
    )


@dataclass(frozen=True)
class PrepartitionedBundles:
    """A materialized right table, partitioned once by ``keys`` and reused across any number of left tables.

    A bundle holds the rows that share ``keys``, and the ``within`` column divides it into buckets. Bundles with
    more than ``tile_rows`` rows are listed in ``crowded`` and sharded across blocks.
    """

    right: DataFrame
    keys: Sequence[str]
    within: str
    tile_rows: int
    crowded: CheckpointedFrame
    blocks: RowBlocks

    @classmethod
    def of(
        cls,
        right: DataFrame,
        rows: int,
        keys: Sequence[str],
        within: str,
        tile_rows: int,
    ) -> PrepartitionedBundles:
        """Partition ``right`` into blocks, using ``rows`` as its estimated row count."""
        cores = right.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(
            min(cores, rows // tile_rows), rows // max(tile_rows, _MIN_BLOCK_ROWS) + 1
        )
        num_shards = least(ceil(F.count("*") / tile_rows), lit(num_blocks))
        hot_keys = checkpoint_with_metrics(
            right.groupBy(*keys).agg(num_shards.alias("_shards")).filter("_shards > 1")
        )
        shard = pmod(xxhash64(*right.columns), "_shards")
        blocks = RowBlocks.by(
            _with_shard_counts(right, hot_keys, keys),
            _assign_block(keys, shard, num_blocks),
            num_blocks,
        )
        return cls(right, keys, within, tile_rows, hot_keys, blocks)

    def meet(self, left: DataFrame, kernel: Kernel, schema: StructType) -> DataFrame:
        """Apply ``kernel`` to all buckets. Only ``left`` is shuffled, unless its skew would overload a block."""
        keys = [*self.keys, self.within]
        tile_rows = self.tile_rows
        num_blocks = self.blocks.tables.getNumPartitions()
        probes_df = _with_shard_counts(left, self.crowded, self.keys)
        probes_df = probes_df.withColumn(
            "_shard", explode(sequence(lit(0), col("_shards") - 1))
        )
        block_id = _assign_block(self.keys, col("_shard"), num_blocks)
        if (
            not probes_df.groupBy(block_id)
            .count()
            .filter(col("count") > _MAX_VISITING_TILES * tile_rows)
            .isEmpty()
        ):
            return _map_tiled_buckets(
                left, self.right, self.keys, kernel, schema, [self.within], tile_rows
            )

        def split_into_tiles(table: pa.Table) -> Iterator[pa.Table]:
            return (
                table.slice(start, tile_rows)
                for start in range(0, len(table), tile_rows)
            )

        def process_block(sides: list[pa.Table]) -> Iterator[pa.RecordBatch]:
            right_table = sides[0].sort_by([(key, "ascending") for key in keys])
            for left_tile in split_into_tiles(sides[1]):
                yield from kernel(
                    left_tile,
                    (
                        (tile, _match_buckets(left_tile, tile, keys))
                        for tile in split_into_tiles(right_table)
                    ),
                )

        cogrouped_rdd = self.blocks.beside(
            RowBlocks.by(probes_df, block_id, num_blocks)
        )
        return batches_to_dataframe(
            left.sparkSession, cogrouped_rdd.values().flatMap(process_block), schema
        )


def _with_shard_counts(
    rows: DataFrame, crowded: CheckpointedFrame, keys: Sequence[str]
) -> DataFrame:
    if not crowded.rows:
        return rows.withColumn("_shards", lit(1))
    return join_null_safe(rows, crowded.for_join(), keys, "left").fillna(1, ["_shards"])


def _assign_block(keys: Sequence[str], shard: Column, count: int) -> Column:
    """Assign a bundle's shards to consecutive blocks, so that no two of them share a block."""
    return (pmod(xxhash64(*keys), lit(count)) + shard) % count


def is_array_column(rows: DataFrame, key: str) -> bool:
    return isinstance(rows.schema[key].dataType, ArrayType)


def explode_bucket_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        rows.withColumn(keys[-1], explode(keys[-1]))
        if keys and is_array_column(rows, keys[-1])
        else rows
    )


def scan_buckets(
    left: pa.Table,
    right: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    schema: str | StructType,
) -> DataFrame:
    """Broadcast ``left`` and apply ``kernel`` without shuffling ``right``. The left keys prune the scan."""
    if left.num_rows == 0:
        return empty_dataframe(right.sparkSession, schema)
    for key in keys:
        values = (
            pc.list_flatten(left[key])
            if pa.types.is_list(left[key].type)
            else left[key]
        )
        right = right.filter(
            build_in_filter(key, values, any_element=is_array_column(right, key))
        )
    broadcast_left = right.sparkSession.sparkContext.broadcast(left.combine_chunks())

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = (pa.Table.from_batches([batch]) for batch in batches)
        return kernel(
            broadcast_left.value,
            (
                (table, _match_buckets(broadcast_left.value, table, keys))
                for table in tables
            ),
        )

    return right.coalesce(MAX_PARTIAL_RESULTS).mapInArrow(scan_partition, schema)


def filter_by_probed_keys(
    rows: DataFrame, probes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose value in each key column occurs in ``probes_df``, a materialized table of any size."""
    for key in keys:
        values = checkpoint_with_metrics(probes_df.select(key).distinct())
        if values.rows <= MAX_PUSHED_VALUES and values.bytes <= _MAX_PUSHED_BYTES:
            rows = rows.filter(build_in_filter(key, values.frame.toArrow()[key]))
        else:
            rows = join_null_safe(rows, values.for_join(), [key], "left_semi")
    return rows


def buckets_per_tile(rows_per_bucket: int) -> int:
    return max(1, TILE_ROWS // max(1, rows_per_bucket))


def rows_per_bundle(right: DataFrame, rows: int, dim: int) -> int:
    """Return the tile size for ``PrepartitionedBundles``.

    Low-dimensional vectors allow larger tiles, as long as every core still gets several.
    """
    rows_per_task = rows // (4 * right.sparkSession.sparkContext.defaultParallelism)
    return max(TILE_ROWS, min(rows_per_task, TILE_ROWS * min(8, 256 // dim)))


def build_in_filter(
    column: str, values: pa.Array | pa.ChunkedArray, any_element: bool = False
) -> Column:
    """Build a pushdown-friendly IN predicate that keeps all rows matching ``values``, and possibly others.

    The predicate is built as a SQL string because ``Column.isin`` makes one JVM call per value.
    """
    distinct_values = pc.unique(values).drop_null()
    if pa.types.is_integer(distinct_values.type):
        literals = [f"{value}L" for value in distinct_values.to_pylist()]
    elif pa.types.is_string(distinct_values.type):
        literals = [
            f"string(X'{value.encode().hex()}')"
            for value in distinct_values.to_pylist()
        ]
    else:
        return lit(True)
    sql_template = (
        "exists(`{}`, element -> element IN ({}))" if any_element else "`{}` IN ({})"
    )
    predicate = (
        expr(sql_template.format(column, ", ".join(literals)))
        if literals
        else lit(False)
    )
    return predicate | col(column).isNull() if values.null_count else predicate


def _map_tiled_buckets(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    schema: str | StructType,
    within: Sequence[str] = (),
    tile_rows: int | None = None,
) -> DataFrame:
    """Shuffle both sides by bucket and apply ``kernel``, splitting large buckets into a grid of bounded tiles."""
    tile_rows = tile_rows or TILE_ROWS
    tagged_keys_df = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    shard_counts_df = tagged_keys_df.groupBy(*keys).agg(
        ceil(count_if(col("_is_left")) / tile_rows).alias("_left_shards"),
        ceil(count_if(~col("_is_left")) / tile_rows).alias("_right_shards"),
    )
    shard_counts_df = checkpoint_with_metrics(
        shard_counts_df.filter("_left_shards > 0 AND _right_shards > 0")
    ).for_join()
    shard_columns = ["_left_shard", "_right_shard"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            join_null_safe(df, shard_counts_df, keys)
            .withColumn(
                f"_{side}_shard", pmod(xxhash64(*df.columns), col(f"_{side}_shards"))
            )
            .withColumn(
                f"_{other_side}_shard",
                explode(sequence(lit(0), col(f"_{other_side}_shards") - 1)),
            )
            .select(
                xxhash64(*keys, *shard_columns).alias("tile"),
                struct(*df.columns, *shard_columns).alias(side),
            )
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_tile(batches):
            left_table, right_table = (
                pa.Table.from_struct_array(to_contiguous_array(tiles[side]).drop_null())
                for side in ("left", "right")
            )
            buckets = _match_buckets(
                left_table, right_table, [*keys, *shard_columns, *within]
            )
            yield from kernel(
                left_table.drop_columns(shard_columns),
                [(right_table.drop_columns(shard_columns), buckets)],
            )

    tiled_df = assign_tiles(left, "left", "right").unionByName(
        assign_tiles(right, "right", "left"), allowMissingColumns=True
    )
    return (
        tiled_df.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by tile into tables that never split a tile. Small tiles may share a table."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        if last_tile_start or (buffer and buffer[-1]["tile"][0].as_py() != tile_ids[0]):
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_tile_start)])
            buffer = []
        buffer.append(batch.slice(last_tile_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _match_buckets(
    left: pa.Table, right: pa.Table, keys: Sequence[str]
) -> list[Bucket]:
    if keys and pa.types.is_list(left[keys[-1]].type):
        return [
            (left_rows, right_rows)
            for right_rows, left_rows in _match_buckets(right, left, keys)
        ]
    if keys and pa.types.is_list(right[keys[-1]].type):
        *scalar_keys, array_key = keys
        values = (
            to_contiguous_array(right[array_key]).flatten().cast(left[array_key].type)
        )
        has_match = pc.is_in(values, pc.unique(left[array_key]))
        parent_indices = (
            pc.list_parent_indices(to_contiguous_array(right[array_key]))
            .filter(has_match)
            .to_numpy()
        )
        exploded = pa.table(
            {key: right[key].take(parent_indices) for key in scalar_keys}
            | {array_key: values.filter(has_match)}
        )
        return [
            (left_rows, parent_indices[right_rows])
            for left_rows, right_rows in _match_buckets(left, exploded, keys)
        ]
    codes = np.zeros(left.num_rows + right.num_rows, np.int64)
    for key in keys:
        values = pa.concat_arrays(
            [to_contiguous_array(left[key]), to_contiguous_array(right[key])]
        )
        codes = factorize(pa.array(codes * len(codes) + factorize(values)))
    left_codes = codes[: left.num_rows]
    right_codes = codes[left.num_rows :]
    common_codes = np.intersect1d(left_codes, right_codes)

    def group_row_indices(side_codes: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(side_codes, kind="stable")
        starts, ends = (
            np.searchsorted(side_codes[order], common_codes, bound).tolist()
            for bound in ("left", "right")
        )
        return [order[start:end] for start, end in zip(starts, ends)]

    return list(zip(group_row_indices(left_codes), group_row_indices(right_codes)))
