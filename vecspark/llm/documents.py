"""Shared conventions and helpers for operators on document tables.

Null text is treated as empty. Ids should be unique, but may be null or duplicated: a row is keyed by its id and a
hash of its text, and rows with the same key are *duplicate rows*. An operator that adds columns overwrites existing
columns with the same names and preserves all other input columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    row_number,
    struct,
    transform,
    xxhash64,
)

from vecspark.plans.groups import GroupedTable
from vecspark.plans.scratch import ScratchDir
from vecspark.plans.shared import CheckpointedFrame, checkpoint_with_metrics, union_all

ROW_FIELD = "row struct<doc_id: long, text_hash: long>"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of 64-bit slots in the Bloom filter of annotation keys. Caps its broadcast size at 16 MB.
_MAX_FILTER_SLOTS = 1 << 20

# Above this many keys per slot, the Bloom filter's false positive rate is too high for it to be useful.
_MAX_PER_SLOT = 32


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def row_key() -> Column:
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``row`` key and ``text``, both non-null."""
    return docs.select(row_key().alias("row"), text_or_empty().alias("text"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row even if ``func`` references it in a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def select_rows_with(
    docs: DataFrame, select_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``select_fn`` and return only the original columns of ``docs``, even if it adds any of the same name."""
    temp_names = [
        name if name.lower() in ("doc_id", "text", "source") else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return select_fn(docs.toDF(*temp_names)).select(temp_names).toDF(*docs.columns)


def join_annotations(
    docs: DataFrame,
    annotation_table: CheckpointedFrame,
    row: Column | None = None,
    once: str | None = None,
    **defaults: Column,
) -> DataFrame:
    """Left join ``annotation_table``, which must be unique on ``row``, filling nulls from ``defaults``.

    The ``row`` argument is the join key expression and defaults to ``row_key()``. ``once`` names a boolean column
    that stays true for only one row in each set of duplicate rows.

    Annotations too large to broadcast use a shuffle join. If defaults are given, a Bloom filter first splits off
    documents with no annotation so that their texts are not shuffled.
    """
    key_col = unique_column_name(docs, "_row")
    struct_col = unique_column_name(docs, "_found")
    annotation_cols = [name for name in annotation_table.frame.columns if name != "row"]
    packed = annotation_table.for_join().select(
        col("row").alias(key_col), struct(*annotation_cols).alias(struct_col)
    )
    new_cols = {name: col(struct_col)[name] for name in annotation_cols}
    new_cols |= {
        name: coalesce(new_cols[name], default) for name, default in defaults.items()
    }
    keyed_df = docs.withColumn(key_col, row_key() if row is None else row)
    unmatched_dfs = []
    if (
        defaults
        and not annotation_table.is_small
        and annotation_table.rows <= _MAX_PER_SLOT * _MAX_FILTER_SLOTS
    ):
        keyed_df, unmatched_df = _split_by_possible_match(
            keyed_df, key_col, annotation_table
        )
        unmatched_dfs.append(
            unmatched_df.withColumn(
                struct_col, lit(None).cast(packed.schema[struct_col].dataType)
            ).withColumns(new_cols)
        )
    if once:
        new_cols[once] &= (
            row_number().over(Window.partitionBy(key_col).orderBy(col("text").isNull()))
            == 1
        )
    return union_all(
        [keyed_df.join(packed, key_col, "left").withColumns(new_cols), *unmatched_dfs]
    ).drop(key_col, struct_col)


def _split_by_possible_match(
    keyed_df: DataFrame, key_col: str, annotation_table: CheckpointedFrame
) -> tuple[DataFrame, DataFrame]:
    """Use a Bloom filter to split rows into those that may have an annotation and those that definitely do not."""
    num_slots = min(_MAX_FILTER_SLOTS, annotation_table.rows // 3 + 1)
    slot_col = unique_column_name(keyed_df, "_slot")
    bits_col = unique_column_name(keyed_df, "_bits")

    def slot_index(column: str) -> Column:
        return expr(f"shiftrightunsigned(xxhash64(`{column}`), 24) % {num_slots}")

    def bit_mask(column: str) -> Column:
        bit_positions = (
            f"int(shiftright(xxhash64(`{column}`), {shift}) & 63)"
            for shift in (0, 6, 12)
        )
        return expr(
            " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        )

    bloom_filter = annotation_table.frame.groupBy(
        slot_index("row").alias(slot_col)
    ).agg(bit_or(bit_mask("row")).alias(bits_col))
    joined = keyed_df.join(
        broadcast(bloom_filter), slot_index(key_col) == col(slot_col), "left"
    )
    might_match = (
        col(bits_col).bitwiseAND(bit_mask(key_col)).eqNullSafe(bit_mask(key_col))
    )
    return joined.filter(might_match).drop(slot_col, bits_col), joined.filter(
        ~might_match
    ).drop(slot_col, bits_col)


def mark_group_representatives(
    space: ScratchDir, docs: DataFrame, members: DataFrame, representative_col: str
) -> DataFrame:
    """Add ``representative_col`` (the group's smallest id), ``group_size`` and ``kept`` (true for one row per group).

    ``members`` has one record per ``row`` key, with its ``group`` and occurrence count ``repeats``. Any extra columns
    are also added to ``docs``. If there are none, singleton groups use defaults and need no annotation. A row with a
    null id is kept only if its group has no non-null ids.
    """
    members_table = space.table(members, repeats=F.max("repeats"))
    representative = F.min(struct(col("row.doc_id").isNull(), "row"))["row"].alias(
        "keeper"
    )
    group_size = F.sum("repeats").alias("group_size")
    groups = GroupedTable.of(
        space,
        members_table.frame,
        "group",
        representative,
        group_size,
        having=col("members") > 1,
    )
    representative_key = coalesce("keeper", "row")
    annotations_df = groups.join(members_table.frame, "row", how="left").select(
        *[name for name in members.columns if name not in ("group", "repeats")],
        representative_key["doc_id"].alias(representative_col),
        coalesce("group_size", "repeats").alias("group_size"),
        (representative_key == col("row")).alias("kept"),
    )
    dedup_flag_col = "kept" if (members_table.metrics["repeats"] or 0) > 1 else None
    if set(members.columns) - {"row", "group", "repeats"}:
        return join_annotations(
            docs, checkpoint_with_metrics(annotations_df), once=dedup_flag_col
        )
    singleton_defaults = {
        representative_col: col("doc_id").cast("long"),
        "group_size": lit(1),
        "kept": lit(True),
    }
    return join_annotations(
        docs,
        checkpoint_with_metrics(annotations_df.filter("group_size > 1")),
        once=dedup_flag_col,
        **singleton_defaults,
    )
