"""Build a trie of shared conversation prefixes and compute the tokens saved by prefix sharing.

Each node is a distinct sequence of leading turns. Its ID is a 128-bit hash of that sequence, so each conversation
computes the node IDs on its path independently, and one aggregation builds the nodes however many conversations share
them. Subtree totals are computed by a centroid decomposition that removes the root first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    lpad,
    regexp_count,
    row_number,
    unhex,
    when,
    xxhash64,
)

from vecspark.llm.centroids import subtree_sums
from vecspark.llm.documents import WORD_PATTERN, text_or_empty
from vecspark.plans.groups import GroupedTable
from vecspark.plans.ranking import add_row_numbers
from vecspark.plans.scratch import ScratchDir, scratch
from vecspark.plans.shared import checkpoint, union_all
from vecspark.plans.skew import broadcast_or_salted_join

# Conversations with more turns than this are sorted and hashed across multiple tasks, in blocks of this size.
MAX_TURNS_PER_TASK = 100_000

_TURN_SORT_COLUMNS = ["turn", "role", "text"]

# The high and low 64 bits of a node's ID and of the ID of its ancestor at depth 1.
_HASH_COLUMNS = ["node_high", "node_low", "top_high", "top_low"]

_ROOT_NODE_ID = bytes(16)


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie: ``nodes`` has one row per node, and ``ends`` maps each ``conv_id`` to its terminal ``node``.

    A node's *members* are the conversations that start with its prefix. The columns of ``nodes`` are ``node``,
    ``parent``, ``depth``, ``conv_id`` (smallest member ID), ``parent_conv_id``, ``n_convs`` (member count), ``n_words``
    (word count of the last turn), ``n_children``, and two subtree totals that include the node itself: ``n_leaves``
    and ``saved_tokens``, the number of words saved by processing each node only once.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> PrefixTrie:
    """Build the prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with an empty root at depth 0.

    ``conv_ids`` is an optional single-column DataFrame of additional conversations. Those without turns end at the root.

    Turns are sorted by ``turn`` (nulls first), then by role and text. Duplicate rows count as separate turns. A null
    role or text is treated as empty, and texts are compared without truncation. Rows with a null ``conv_id`` are
    dropped. If there are no conversations, the trie has no nodes, not even a root. Other columns are ignored.
    """
    role = coalesce(col("role").cast("string"), lit(""))
    turns = turns.select(
        "conv_id", "turn", role.alias("role"), text_or_empty().alias("text")
    ).dropna(subset="conv_id")
    with scratch(turns.sparkSession) as space:
        prefix_rows = space.write(_build_prefix_rows(space, turns, conv_ids))
        nodes = _with_parent_and_child_count(
            space, space.write(_aggregate_subtrees(space, prefix_rows))
        )
        columns = "node parent depth conv_id parent_conv_id n_convs n_words n_children n_leaves saved_tokens".split()
        terminal_nodes = prefix_rows.filter("depth = length").select("conv_id", "node")
        return PrefixTrie(checkpoint(nodes.select(columns)), checkpoint(terminal_nodes))


def _build_prefix_rows(
    space: ScratchDir, turns: DataFrame, conv_ids: DataFrame | None
) -> DataFrame:
    """Return one row per conversation and ``depth``, from 0 to its ``length``, with the ``node`` ID of that prefix."""
    count_inputs = [turns.select("conv_id", lit(1).alias("turns"))]
    count_inputs += [] if conv_ids is None else [conv_ids.toDF("conv_id").dropna()]
    lengths = (
        union_all(count_inputs).groupBy("conv_id").agg(count("turns").alias("length"))
    )
    lengths = space.table(lengths, long=count_if(col("length") > MAX_TURNS_PER_TASK))
    zero = lit(0).cast("long")
    root = lit(_ROOT_NODE_ID)
    prefix_dfs = [
        lengths.frame.withColumns(
            {"depth": zero, "n_words": zero, "node": root, "top": root}
        )
    ]
    if lengths.metrics["long"]:
        long_convs = lengths.frame.filter(col("length") > MAX_TURNS_PER_TASK)
        long_convs = GroupedTable.written(
            space, long_convs.toDF("conv_id", "members"), "conv_id"
        )
        turns = long_convs.join(
            turns, *_TURN_SORT_COLUMNS, how="left"
        ).withColumnRenamed("members", "length")
        prefix_dfs.append(
            _build_long_prefix_rows(space, turns.filter("length IS NOT NULL"))
        )
        turns = turns.filter("length IS NULL")
    conv_window = Window.partitionBy("conv_id").orderBy(*_TURN_SORT_COLUMNS)
    length = count("*").over(
        conv_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_depth = turns.withColumns(
        {"depth": row_number().over(conv_window).cast("long"), "length": length}
    )
    return union_all(
        [
            *prefix_dfs,
            _assign_node_ids(
                _with_cumulative_hashes(_with_turn_hashes(with_depth), "conv_id")
            ),
        ]
    )


def _build_long_prefix_rows(space: ScratchDir, turns: DataFrame) -> DataFrame:
    """Build prefix rows for long conversations, numbering turns by range partitioning and carrying hashes across blocks."""
    numbered, _ = add_row_numbers(turns, ["conv_id", *_TURN_SORT_COLUMNS], "number")
    offsets = space.table(
        numbered.groupBy("conv_id").agg((F.min("number") - 1).alias("start"))
    )
    with_depth = broadcast_or_salted_join(numbered, offsets, ["conv_id"]).withColumn(
        "depth", expr("number - start")
    )
    hashed = space.write(
        _with_turn_hashes(with_depth).withColumn(
            "block", expr(f"depth div {MAX_TURNS_PER_TASK}")
        )
    )
    block_hashes = hashed.groupBy("conv_id", "block").agg(
        *[bit_xor(name).alias(name) for name in _HASH_COLUMNS]
    )
    window = Window.partitionBy("conv_id").orderBy("block")
    carry_cols = [
        bit_xor(name).over(window).bitwiseXOR(col(name)).alias(f"{name}_before")
        for name in _HASH_COLUMNS
    ]
    carry_hashes = space.table(block_hashes.select("conv_id", "block", *carry_cols))
    joined = _with_cumulative_hashes(hashed, "conv_id", "block").join(
        carry_hashes.for_join(), ["conv_id", "block"]
    )
    return _assign_node_ids(
        joined.withColumns(
            {name: expr(f"{name} ^ {name}_before") for name in _HASH_COLUMNS}
        )
    )


def _with_turn_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's hashes and word count. The hashes include the depth so that node IDs depend on turn order."""
    hashes = [xxhash64(lit(seed), "depth", "role", "text") for seed in range(2)]
    first_turn_hashes = [
        when(col("depth") == 1, hash_col).otherwise(0) for hash_col in hashes
    ]
    hash_cols = [
        hash_col.alias(name)
        for name, hash_col in zip(_HASH_COLUMNS, hashes + first_turn_hashes)
    ]
    n_words = regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("n_words")
    return turns.select("conv_id", "depth", "length", n_words, *hash_cols)


def _with_cumulative_hashes(df: DataFrame, *keys: str) -> DataFrame:
    """Replace the turn hashes with their cumulative XOR, partitioned by ``keys`` and ordered by depth."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    df = df.withColumns({"own_high": col("node_high"), "own_low": col("node_low")})
    return df.withColumns({name: bit_xor(name).over(window) for name in _HASH_COLUMNS})


def _assign_node_ids(df: DataFrame) -> DataFrame:
    def to_node_id(*hash_exprs: str) -> Column:
        return unhex(
            concat(*[lpad(F.hex(expr(hash_expr)), 16, "0") for hash_expr in hash_exprs])
        )

    return df.select(
        "conv_id",
        "depth",
        "length",
        "n_words",
        to_node_id("node_high", "node_low").alias("node"),
        to_node_id("node_high ^ own_high", "node_low ^ own_low").alias("parent"),
        to_node_id("top_high", "top_low").alias("top"),
    )


def _aggregate_subtrees(space: ScratchDir, prefix_rows: DataFrame) -> DataFrame:
    """Aggregate prefix rows into nodes with subtree totals. A subtree's weight is the number of member turns in it."""
    nodes = prefix_rows.groupBy("node", "parent", "top", "depth", "n_words").agg(
        F.min("conv_id").alias("path"),
        count("*").alias("n_convs"),
        F.sum(expr("length - depth + 1")).alias("weight"),
        F.min(expr("bigint(depth = length)")).alias("n_leaves"),
    )
    is_root = col("depth") == 0
    sum_cols = ["n_leaves", "saved_tokens"]
    nodes = nodes.withColumn("saved_tokens", expr("(n_convs - 1) * n_words"))
    nodes = nodes.withColumn("weight", when(is_root, 1).otherwise(col("weight")))
    nodes = space.table(
        nodes, heaviest=F.max("weight"), **{name: F.sum(name) for name in sum_cols}
    )
    root_totals = {
        name: when(is_root, nodes.metrics[name]).otherwise(col(name))
        for name in sum_cols
    }
    paths = prefix_rows.withColumnRenamed("conv_id", "path")
    summed = subtree_sums(
        space,
        nodes.frame.withColumns(root_totals),
        nodes.metrics["heaviest"] or 0,
        paths,
        sum_cols,
    )
    return summed.withColumnRenamed("path", "conv_id")


def _with_parent_and_child_count(space: ScratchDir, nodes: DataFrame) -> DataFrame:
    """Add ``n_children`` and ``parent_conv_id``, handling skew from nodes with many children."""
    child_counts = nodes.groupBy("parent").agg(count("*").alias("members"))
    parents = child_counts.join(
        nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id").hint("merge"),
        "parent",
    )
    parents = GroupedTable.written(space, parents, "parent")
    with_parent = parents.join(nodes, "node", how="left").drop("members")
    counts_by_node = parents.table.for_join().selectExpr(
        "parent AS node", "members AS n_children"
    )
    return with_parent.join(counts_by_node, "node", "left").fillna(0, ["n_children"])
