"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg 1972).

Texts are split into fixed-size blocks. Sorting groups equal blocks, and each gets the position of its first
occurrence as its id (the ``name`` column). Adjacent ids are then paired and the pairs get ids in the same way, halving
each document until one id remains. Two texts end with the same id at the same level if and only if they are equal:
hashes are only used for partitioning, so collisions cannot affect the result. No row is larger than a block, the
texts are shuffled once, and only DataFrame functions are used.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from vecspark.llm.documents import (
    mark_group_representatives,
    bind_once,
    row_key,
    text_or_empty,
)
from vecspark.plans import groups
from vecspark.plans.scratch import ScratchDir, scratch
from vecspark.plans.shared import union_all


def normalized_text() -> Column:
    """Collapse each run of ASCII whitespace in the text to one space. The regex skips single spaces for speed."""
    return regexp_replace(
        text_or_empty(), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = 1024) -> DataFrame:
    """Group documents with identical ``normalized_text``.

    Adds ``keep_id`` (the group's smallest id), ``group_size`` and ``kept``, which is true for exactly one row in
    each group.

    Null text equals empty text, but neither equals whitespace-only text. Texts are compared in full regardless of
    length. Null ids sort last. Duplicate rows all count toward ``group_size``, and only one of them is kept. Empty
    input gives an empty result. Existing columns with the same names as the added ones are overwritten.
    """
    if block_bytes < 1:
        raise ValueError(f"A block needs at least one byte, got {block_bytes}")
    with scratch(docs.sparkSession) as space:
        return mark_group_representatives(
            space,
            docs,
            _assign_group_ids(space, _split_into_blocks(docs, block_bytes)),
            "keep_id",
        )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block, with its bytes (``value``), index (``place``) and document's block count (``length``).

    An empty text produces a single block.
    """

    def split_bytes(data: Column) -> Column:
        num_blocks = greatest(ceil(F.length(data) / block_bytes).cast("int"), lit(1))

        def build_block(index: Column) -> Column:
            value = substring(data, index * block_bytes + 1, block_bytes)
            return struct(
                index.alias("place"), num_blocks.alias("length"), value.alias("value")
            )

        return transform(sequence(lit(0), num_blocks - 1), build_block)

    texts = docs.select(
        row_key().alias("row"), normalized_text().cast("binary").alias("data")
    )
    blocks = texts.select("row", inline(bind_once(col("data"), split_bytes)))
    return blocks.withColumn("repeats", (col("place") == 0).cast("long"))


def _assign_group_ids(space: ScratchDir, values: DataFrame) -> DataFrame:
    """Reduce each distinct row to a single id, and return that id and its level as ``group``."""
    finished_dfs, may_be_skewed = [], True
    for level in count():
        # A pair is no more frequent than its first element, so skip skew detection once a level has no hot values.
        hot_values = _find_hot_values(space, values) if may_be_skewed else None
        may_be_skewed = may_be_skewed and hot_values.table.rows > 0
        ids_df, max_length = _assign_value_ids(
            space, values, hot_values if may_be_skewed else None
        )
        group = struct(lit(level).alias("level"), "name").alias("group")
        finished_dfs.append(
            ids_df.filter(col("length") == 1).select("row", group, "repeats")
        )
        if max_length <= 1:
            return (
                union_all(finished_dfs)
                .groupBy("row", "group")
                .agg(F.sum("repeats").alias("repeats"))
            )
        values = _pair_adjacent_ids(ids_df.filter(col("length") > 1))


def _find_hot_values(space: ScratchDir, values: DataFrame) -> groups.GroupedTable:
    hashes = values.select(xxhash64("value").alias("hash"))
    return groups.GroupedTable.of(
        space, hashes, "hash", having=col("members") > groups.MIN_SPLIT_ROWS
    )


def _assign_value_ids(
    space: ScratchDir, values: DataFrame, hot_values: groups.GroupedTable | None
) -> tuple[DataFrame, int]:
    """Replace each distinct ``value`` with a unique id in ``name``. Return the result and the maximum ``length``.

    Hot values are salted across several tasks, and their per-salt ids are merged afterwards.
    """
    if hot_values is None:
        salted_df = values.withColumn("_salt", lit(0))
    else:
        salted_df = hot_values.salted(
            values.withColumn("hash", xxhash64("value")), "row", "place"
        ).drop("hash")
    sorted_df = salted_df.repartition("value", "_salt").sortWithinPartitions(
        "value", "_salt"
    )
    sorted_df = sorted_df.withColumn("position", monotonically_increasing_id())
    ids_df = sorted_df.withColumn(
        "name", F.min("position").over(Window.partitionBy("value", "_salt"))
    )
    is_first_in_bucket = (col("_salt") > 0) & (col("position") == col("name"))
    ids_df = ids_df.withColumn("value", when(is_first_in_bucket, col("value"))).drop(
        "_salt", "position"
    )
    table = space.table(ids_df, longest=F.max("length"))
    result = table.frame.drop("value")
    if hot_values is not None:
        per_salt_ids = table.frame.filter(col("value").isNotNull())
        id_mapping = space.table(
            per_salt_ids.select(
                "name", F.min("name").over(Window.partitionBy("value")).alias("merged")
            )
        )
        result = result.join(id_mapping.for_join(), "name", "left").withColumn(
            "name", coalesce("merged", "name")
        )
    return result, table.metrics["longest"] or 0


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the next level's values. If the count is odd, the last id is paired with null."""
    pair_ids = [
        F.max(when(col("place") % 2 == parity, col("name"))) for parity in (0, 1)
    ]
    index = shiftright("place", 1).alias("place")
    length = shiftright(col("length") + 1, 1).alias("length")
    return ids_df.groupBy("row", index, length).agg(
        array(*pair_ids).alias("value"), F.sum("repeats").alias("repeats")
    )
