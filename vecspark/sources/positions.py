"""Track deleted rows with one deletion bitmap per data file, indexed by row position.

A bitmap is stored as its non-zero 64-bit words. Regardless of size, it is applied in the task that reads the file,
so filtering out deleted rows does not shuffle the scanned data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    col,
    expr,
    shiftright,
    substring_index,
    xxhash64,
)

from vecspark.functions.matrices import group_positions_by_value
from vecspark.plans.shared import fits_broadcast
from vecspark.sources import files

FILE, POSITION = "_file", "_position"

_BITMAP_SCHEMA = "_file_key long, _word long, _bits long"
_WORD_BYTES = 24


def with_file_positions(scan: DataFrame) -> DataFrame:
    """Add each row's source ``FILE`` and its ``POSITION`` in that file to a Parquet scan."""
    return scan.select(
        "*",
        col("_metadata.file_path").alias(FILE),
        col("_metadata.row_index").alias(POSITION),
    )


def file_key() -> Column:
    """Return a hash key for ``FILE``. Keys of files written by the store are stable if its folder is moved."""
    return xxhash64(substring_index(FILE, "/write=v", -1)).alias("_file_key")


def build_position_bitmaps(df: DataFrame) -> DataFrame:
    """Build bitmaps from the rows' file positions, sorted so that each file's words are read together."""
    bits = expr(f"bit_or(shiftleft(1L, int({POSITION} & 63))) AS _bits")
    return df.groupBy(file_key(), _word()).agg(bits).orderBy("_file_key", "_word")


def without(df: DataFrame, bitmap_folders: Sequence[str], word_count: int) -> DataFrame:
    """Filter out rows whose file positions are set in the bitmaps, which contain ``word_count`` words in total.

    Small bitmaps are broadcast. Otherwise each task reads the bitmaps for its own files, which requires the folders
    to be readable by Arrow.
    """
    spark = df.sparkSession
    if fits_broadcast(word_count * _WORD_BYTES):
        bitmaps = merged(spark.read.schema(_BITMAP_SCHEMA).parquet(*bitmap_folders))
        joined_df = df.select("*", file_key(), _word()).join(
            broadcast(bitmaps), ["_file_key", "_word"], "left"
        )
        return joined_df.filter(
            f"_bits IS NULL OR bit_get(_bits, int({POSITION} & 63)) = 0"
        ).select(df.columns)
    folders = [
        files.qualify_path(spark, folder).removeprefix("file:")
        for folder in bitmap_folders
    ]

    @arrow_udf("boolean")
    def is_set(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        bitmaps = ds.dataset(
            [ds.dataset(folder, format="parquet") for folder in folders]
        )
        load_mask = lru_cache(maxsize=1)(
            lambda key: _bitmap_to_mask(
                bitmaps.to_table(filter=ds.field("_file_key") == key)
            )
        )
        for keys, positions in batches:
            is_deleted = np.zeros(len(keys), bool)
            for key, indices in group_positions_by_value(keys.to_numpy()):
                is_deleted[indices] = load_mask(key).take(
                    positions.to_numpy()[indices], mode="clip"
                )
            yield pa.array(is_deleted)

    return df.filter(~is_set(file_key(), POSITION))


def merged(bitmaps: DataFrame) -> DataFrame:
    """Merge each file's bitmaps with a bitwise OR."""
    return bitmaps.groupBy("_file_key", "_word").agg(bit_or("_bits").alias("_bits"))


def _word() -> Column:
    return shiftright(POSITION, 6).alias("_word")


def _bitmap_to_mask(words: pa.Table) -> np.ndarray:
    """Unpack a bitmap to one flag per position. The last flag is always 0, a sentinel for out-of-range positions."""
    word_indices = words["_word"].to_numpy()
    bits = np.zeros(word_indices.max(initial=0) + 2, "<i8")
    np.bitwise_or.at(bits, word_indices, words["_bits"].to_numpy())
    return np.unpackbits(bits.view(np.uint8), bitorder="little")
