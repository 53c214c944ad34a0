"""Block-partitioned rows for iterative jobs. Rows are shuffled once and then stay in their partitions.

Blocks are stored as pair RDDs because these preserve their partitioning across iterations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from vecspark.functions.matrices import group_positions_by_value

_BATCH_ROWS = 2048

# Buffer about this many bytes before splitting rows by block. Each serialized batch has a header, so buffering
# avoids the overhead of tiny batches when there are many blocks.
_SHUFFLE_BUFFER_BYTES = 16 << 20


@dataclass(frozen=True)
class RowBlocks:
    """An RDD of (block id, Arrow table) pairs, one per block."""

    tables: RDD

    @staticmethod
    def by(df: DataFrame, partition_key: Column, num_blocks: int) -> RowBlocks:
        """Shuffle a materialized DataFrame into blocks by ``partition_key`` modulo ``num_blocks``."""
        keyed_df = df.withColumn("_block", pmod(partition_key, lit(num_blocks)))
        tables = shuffle_into_blocks(
            keyed_df, lambda batch: batch["_block"].to_numpy(), num_blocks
        )
        return RowBlocks(tables.mapValues(lambda table: table.drop_columns("_block")))

    def beside(self, *others: RowBlocks) -> RDD:
        """Cogroup with ``others`` without a shuffle, returning (block id, [table, *other tables]) pairs."""
        rdds = [self.tables, *(other.tables for other in others)]
        tags = [rdds.index(rdd) for rdd in rdds]
        combined = None
        for tag in dict.fromkeys(tags):
            rdd = rdds[tag].mapValues(lambda table, tag=tag: (tag, table))
            combined = rdd if combined is None else combined.union(rdd)
        cogrouped = combined.groupByKey(self.tables.getNumPartitions()).mapValues(dict)
        return cogrouped.mapValues(lambda tables: [tables[tag] for tag in tags])

    def map(self, func: Callable[..., pa.Table], *others: RowBlocks) -> Self:
        """Apply ``func(block_id, table, *other_tables)`` to each block without a shuffle."""
        results = self.beside(*others).map(
            lambda item: (item[0], func(item[0], *item[1])), preservesPartitioning=True
        )
        return replace(self, tables=results)

    def stored(
        self, compute_metric: Callable[[pa.Table], int] = len
    ) -> tuple[Self, int]:
        """Checkpoint the blocks to shared storage and return them with ``compute_metric`` summed over all blocks."""
        self.tables.persist(StorageLevel.DISK_ONLY).checkpoint()
        try:
            return self, self.tables.values().map(compute_metric).sum()
        finally:
            self.tables.unpersist()

    def frame(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Convert all blocks to a single DataFrame."""
        return batches_to_dataframe(
            spark, self.tables.flatMap(lambda item: item[1].to_batches()), schema
        )


def shuffle_into_blocks(
    df: DataFrame,
    get_block_ids: Callable[[pa.RecordBatch], np.ndarray],
    num_blocks: int,
) -> RDD:
    """Partition a materialized DataFrame by ``get_block_ids`` into ``num_blocks`` (block id, Arrow table) pairs."""
    schema = to_arrow_schema(df.schema.toNullable())

    def split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _merged(batches):
            for block_id, row_indices in group_positions_by_value(get_block_ids(batch)):
                yield pa.record_batch(
                    {"block": [block_id], "rows": [_packed(batch.take(row_indices))]}
                )

    def assemble_block(payloads: Iterable[bytes | None]) -> pa.Table:
        return concat_arrow_tables(
            schema.empty_table(),
            *(
                _deserialize_table(payload).cast(schema)
                for payload in payloads
                if payload
            ),
        )

    serialized = df.mapInArrow(split_by_block, "block long, rows binary")
    placeholders = df.sparkSession.range(num_blocks, numPartitions=1).selectExpr(
        "id", "binary(NULL)"
    )
    return (
        serialized.union(placeholders)
        .rdd.map(tuple)
        .groupByKey(num_blocks)
        .mapValues(assemble_block)
    )


def batches_to_dataframe(
    spark: SparkSession, batches: RDD, schema: StructType
) -> DataFrame:
    """Convert an RDD of Arrow record batches to a DataFrame."""
    column_names = schema.names

    def serialize_chunks(batch: pa.RecordBatch) -> Iterator[tuple[bytes]]:
        batch = batch.select(column_names)
        return (
            (_packed(batch.slice(start, _BATCH_ROWS)),)
            for start in range(0, len(batch), _BATCH_ROWS)
        )

    def deserialize_chunks(
        serialized: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for payload in (payload for batch in serialized for payload in batch["rows"]):
            yield from _deserialize_table(payload.as_py()).to_batches()

    return spark.createDataFrame(
        batches.flatMap(serialize_chunks), "rows binary"
    ).mapInArrow(deserialize_chunks, schema.toNullable())


def concat_arrow_tables(*tables: pa.Table) -> pa.Table:
    """Concatenate tables, projecting each onto the columns of the first."""
    non_empty = [table.select(tables[0].column_names) for table in tables if len(table)]
    return pa.concat_tables(
        non_empty or tables[:1], promote_options="permissive"
    ).combine_chunks()


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _SHUFFLE_BUFFER_BYTES:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_table(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(payload).read_all()
