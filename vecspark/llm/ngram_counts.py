"""Count the words and n-grams of a corpus and store them in sorted hash arrays.

Words are counted first and assigned ids, with lower ids for frequent words. The highest-order n-grams are then
shuffled to shards. Each shard writes its counts and emits two records per distinct n-gram for the next lower order:
its suffix, whose total is the suffix's continuation count, and its context with its count. No pruning is applied.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftrightunsigned

from vecspark.llm.batches import (
    TokenizedTexts,
    hash_rows,
    hash_strings,
    splitmix64,
    lengths_to_offsets,
    ranges,
    iter_text_chunks,
)
from vecspark.llm.count_blocks import (
    Columns,
    next_hop_partitions,
    pack_blocks,
    hop_strides,
    sum_counts_by_key,
    unpack_blocks,
)
from vecspark.llm.hash_arrays import HashTable, Lookup, ChunkState, map_with_lookups
from vecspark.plans.groups import get_shuffle_partitions
from vecspark.plans.scratch import ScratchDir
from vecspark.plans.shared import union_all

# Target number of words or n-grams per shard.
SHARD_ENTRIES = 1 << 20

# Token id of the start-of-text padding. Out-of-vocabulary words have id 0.
BEGIN = 1

# Hash reserved for the end-of-text token in the vocabulary, so it cannot be confused with a word.
_END_HASH = 0

# A frequent word's n-grams are salted into splits, sized so that this many fit in one shard.
_PIECES_PER_SHARD = 4

# The second-highest order is shuffled when most of the model is already on disk, so its shards are written in rounds.
SHARDS_PER_TURN = 64
_MAX_TURNS = 3

# Small blocks compress poorly, so with many shards the n-grams of several text chunks are packed together.
SHARDS_PER_CHUNK = 256
_MAX_PACKED_CHUNKS = 3

_GRAMS, _CONTEXTS, _SUMMARY, _NOTHING = range(4)
_BLOCK_SCHEMA = "shard int, kind int, block binary, summary array<long>"
_BLOCK = pa.schema(
    {
        "shard": pa.int32(),
        "kind": pa.int32(),
        "block": pa.binary(),
        "summary": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class OrderSummary:
    """Statistics for one order: file size, distinct n-grams, total count, and counts of counts for 1-4."""

    bytes: int
    distinct: int
    total: int
    with_count: list[int]


@dataclass(frozen=True)
class ModelLayout:
    """Storage layout of a model's vocabulary and n-gram tables.

    A vocabulary row holds a word's id and count. An n-gram row holds its count (below the highest order, the number
    of distinct preceding words) and its context statistics: the total count of its successors and how many have a
    count of 1, 2 and 3+. N-grams are sharded by their second-to-last word; ``salts`` is the salt count per word id.
    """

    folder: str
    order: int
    tokens: int
    words: int
    vocabulary_shards: int
    vocabulary_bytes: int
    shards: int
    salts: list[int]

    def table(self, order: int) -> HashTable:
        return HashTable(
            f"{self.folder}/{order}-grams", 1 if order == self.order else 5
        )

    def locate(self, ngrams: Columns) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard and hash key of each n-gram."""
        keys = shard_hashes = hash_rows(ngrams)
        if len(ngrams) > 1:
            shard_hashes = splitmix64(ngrams[-2]) + keys % np.array(
                self.salts, np.uint64
            ).take(ngrams[-2], mode="clip")
        return (shard_hashes % np.uint64(self.shards)).view(np.int64), keys

    def tokenize(self, chunk: pa.RecordBatch) -> ChunkState:
        """Encode each text as start padding (code 0), its words, and an end-of-text token (code 1)."""
        words = TokenizedTexts.of(chunk["text"])
        padding = self.order - 1
        offsets = lengths_to_offsets(words.per_text + self.order)
        codes = np.zeros(offsets[-1], np.int32)
        codes[ranges(offsets[:-1] + padding, words.per_text)] = words.codes + 2
        codes[offsets[1:] - 1] = 1
        hashes = np.concatenate(
            [np.full(2, _END_HASH, np.uint64), hash_strings(words.distinct)]
        )
        return {
            "doc_id": pa.concat_arrays([chunk["doc_id"]]),
            "borders": offsets,
            "codes": codes,
            "hashes": hashes,
        }

    @property
    def word_lookup(self) -> Lookup:
        num_shards = np.uint64(self.vocabulary_shards)
        table = _vocabulary_table(self.folder)
        num_bytes = self.vocabulary_bytes
        return Lookup(
            "words",
            table,
            num_bytes,
            lambda state: ((state["hashes"] >> 1) % num_shards, state["hashes"]),
        )

    @staticmethod
    def word_ids(state: ChunkState) -> np.ndarray:
        """Return the vocabulary id of each code. Requires ``word_lookup`` to have run."""
        return np.append(BEGIN, state["words"][1:, 0])

    def grams(self, state: ChunkState, order: int) -> Columns:
        """Return the word ids of the n-gram ending at each position."""
        ids = self.word_ids(state)[state["codes"]]
        return [np.roll(ids, lag) for lag in reversed(range(order))]


def _vocabulary_table(folder: str) -> HashTable:
    return HashTable(f"{folder}/vocabulary", 2)


def count_words(
    space: ScratchDir, texts: DataFrame, folder: str, order: int
) -> ModelLayout:
    """Count words, write the vocabulary, and return a layout with shards sized from the counts."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = TokenizedTexts.of(chunk["text"])
            hashes = np.append(hash_strings(words.distinct).view(np.int64), _END_HASH)
            counts = np.append(
                np.bincount(words.codes, minlength=len(words.distinct)), chunk.num_rows
            )
            yield pa.record_batch(
                {"hash": hashes[counts > 0], "count": counts[counts > 0]}
            )

    word_counts = (
        texts.mapInArrow(count_batches, "hash long, count long")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
    )
    word_counts = space.table(word_counts, tokens=F.sum("count"))
    num_tokens = word_counts.metrics["tokens"] or 0
    num_partitions = get_shuffle_partitions(space.spark)
    vocab_shards, ngram_shards = (
        max(num_partitions, entries // SHARD_ENTRIES + 1)
        for entries in (word_counts.rows, num_tokens)
    )
    split_size = num_tokens // (_PIECES_PER_SHARD * ngram_shards) + 1

    def write_shard(rows: pa.Table) -> pa.Table:
        """Write one vocabulary shard and return its hot keys that need salting (a few per shard overall)."""
        shard = rows["shard"][0].as_py()
        rows = rows.drop_null().sort_by(
            [("count", "descending"), ("hash", "ascending")]
        )
        hashes = rows["hash"].to_numpy().view(np.uint64)
        counts = rows["count"].to_numpy()
        ids = BEGIN + 1 + shard + vocab_shards * np.arange(len(hashes))
        _vocabulary_table(folder).write(shard, hashes, [ids, counts], share_rows=False)
        ids = np.append(ids, BEGIN)
        counts = np.append(counts, counts[hashes == _END_HASH].sum())
        return pa.table(
            {
                "id": ids[counts > split_size],
                "salts": counts[counts > split_size] // split_size + 1,
            }
        )

    sharded = word_counts.frame.withColumn(
        "shard", shiftrightunsigned("hash", 1) % vocab_shards
    )
    sharded = sharded.unionByName(
        space.spark.range(vocab_shards).toDF("shard"), allowMissingColumns=True
    )
    salts_by_id = dict(
        sharded.groupBy("shard")
        .applyInArrow(write_shard, "id long, salts long")
        .collect()
    )
    salts = [
        salts_by_id.get(word_id, 1)
        for word_id in range(max(salts_by_id, default=0) + 2)
    ]
    return ModelLayout(
        folder,
        order,
        num_tokens,
        word_counts.rows,
        vocab_shards,
        24 * word_counts.rows,
        ngram_shards,
        salts,
    )


def count_ngrams(
    space: ScratchDir, texts: DataFrame, layout: ModelLayout
) -> list[OrderSummary]:
    """Write n-gram counts for all orders, with one shuffle per order and hop, and return summaries sorted by order.

    Each order is materialised separately, so its shuffle files are removed before the next order's files are written.
    """

    def pack_highest_order(state: ChunkState) -> pa.RecordBatch:
        ngrams = [
            column[state["codes"] != 0] for column in layout.grams(state, layout.order)
        ]
        return _to_block_batch(_pack_ngram_blocks(layout, _GRAMS, ngrams))

    chunks_per_pack = min(_MAX_PACKED_CHUNKS, layout.shards // SHARDS_PER_CHUNK + 1)
    blocks = map_with_lookups(
        texts,
        layout.tokenize,
        [[layout.word_lookup]],
        pack_highest_order,
        _BLOCK_SCHEMA,
        chunks_per_pack,
    )
    all_shards = texts.sparkSession.range(layout.shards).select(
        col("id").cast("int").alias("shard")
    )
    blocks = blocks.unionByName(
        all_shards.withColumn("kind", lit(_NOTHING)), allowMissingColumns=True
    )
    for order in range(layout.order, 0, -1):
        num_rounds = (
            min(_MAX_TURNS, layout.shards // SHARDS_PER_TURN + 1)
            if order == layout.order - 1
            else 1
        )
        block_round = expr(f"shard div {hop_strides(layout.shards)[0]} % {num_rounds}")
        blocks_by_round = [
            blocks.filter(block_round == round_index)
            for round_index in range(num_rounds)
        ]
        blocks = union_all(
            space.write(_write_order_shards(subset, layout, order))
            for subset in blocks_by_round
        )
    order, *stats = (col("summary")[index] for index in range(8))
    totals = sorted(blocks.groupBy(order).agg(*map(F.sum, stats)).collect())
    return [OrderSummary(*row[1:4], list(row[4:])) for row in totals]


def _pack_ngram_blocks(
    layout: ModelLayout,
    kind: int,
    columns: Columns,
    counts: np.ndarray | None = None,
    hop: int = 0,
) -> list[tuple]:
    """Pack n-grams into blocks keyed by their next-hop partition. Contexts have an extra count column."""
    counts = np.ones(len(columns[0]), np.int64) if counts is None else counts
    target_shards, _ = layout.locate(columns[:-1] if kind == _CONTEXTS else columns)
    partitions = next_hop_partitions(
        target_shards, layout.shards, hop, TaskContext.get().partitionId()
    )
    return [
        (partition, kind, block, None)
        for partition, block in pack_blocks(
            columns, counts, partitions, max(0, len(columns) - 2)
        )
    ]


def _to_block_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows))), schema=_BLOCK)


def _relay_blocks(
    blocks: DataFrame, layout: ModelLayout, order: int, hop: int
) -> DataFrame:
    """Merge the blocks in each intermediate partition, one batch at a time, and route them to the next hop."""

    def relay_batches(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            kinds = batch["kind"].to_numpy()
            widths = {_GRAMS: order, _CONTEXTS: order + 1}
            yield batch.filter(~np.isin(kinds, list(widths))).cast(_BLOCK)
            for kind, width in widths.items():
                if payloads := batch["block"].filter(kinds == kind).to_pylist():
                    yield _to_block_batch(
                        _pack_ngram_blocks(
                            layout, kind, *unpack_blocks(payloads, width), hop
                        )
                    )

    return blocks.repartitionById(layout.shards, "shard").mapInArrow(
        relay_batches, _BLOCK_SCHEMA
    )


def _write_order_shards(
    blocks: DataFrame, layout: ModelLayout, order: int
) -> DataFrame:
    """Write the shards of one order. Return the blocks for the next lower order and all summaries so far."""

    def write_shard(shard_rows: pa.Table) -> pa.Table:
        def select_by_kind(kind: int, column: str = "block") -> list:
            return (
                shard_rows[column]
                .filter(shard_rows["kind"].to_numpy() == kind)
                .to_pylist()
            )

        shard = shard_rows["shard"][0].as_py()
        ngrams, counts = sum_counts_by_key(
            *unpack_blocks(select_by_kind(_GRAMS), order)
        )
        keys, columns = hash_rows(ngrams), [counts]
        if order < layout.order:
            keys, columns = _merge_context_stats(
                keys, counts, *unpack_blocks(select_by_kind(_CONTEXTS), order + 1)
            )
        num_bytes = layout.table(order).write(shard, keys, columns, share_rows=True)
        shard_summary = [
            order,
            num_bytes,
            len(counts),
            int(counts.sum()),
            *[int((counts == n).sum()) for n in (1, 2, 3, 4)],
        ]
        rows = [
            (shard, _SUMMARY, None, summary)
            for summary in [shard_summary, *select_by_kind(_SUMMARY, "summary")]
        ]
        if order > 1:
            rows += _pack_ngram_blocks(layout, _GRAMS, ngrams[1:])
            rows += _pack_ngram_blocks(layout, _CONTEXTS, [*ngrams[:-1], counts])
        return pa.Table.from_batches([_to_block_batch(rows)])

    for hop in range(1, len(hop_strides(layout.shards))):
        blocks = _relay_blocks(blocks, layout, order, hop)
    return (
        blocks.repartitionById(layout.shards, "shard")
        .groupBy("shard")
        .applyInArrow(write_shard, _BLOCK_SCHEMA)
    )


def _merge_context_stats(
    keys: np.ndarray, counts: np.ndarray, contexts: Columns, num_successors: np.ndarray
):
    """Merge n-gram counts with context statistics and return the keys and value columns for one order.

    ``num_successors`` is the number of successors whose count equals the last column of ``contexts``.
    """
    *contexts, count = contexts
    unique_keys, inverse = np.unique(
        np.concatenate([keys, hash_rows(contexts)]), return_inverse=True
    )
    terms = [
        num_successors * count,
        *[num_successors * (np.minimum(count, 3) == n) for n in (1, 2, 3)],
    ]
    sums = [np.bincount(inverse[: len(keys)], counts, len(unique_keys))]
    sums += [
        np.bincount(inverse[len(keys) :], term, len(unique_keys)) for term in terms
    ]
    return unique_keys, [column.astype(np.int64) for column in sums]
