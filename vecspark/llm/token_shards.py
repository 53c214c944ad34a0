"""Store token ids as raw binary shards, with constant-time lookup by document key.

Directory layout:

* ``payload/<shard>.bin``: raw little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise. Reading
  the shards in order yields all documents by ascending id, each followed by the end token id.
* ``index/<part>.bin``: a minimal perfect hash function for one hash partition of the keys. Each slot stores a 64-bit
  key fingerprint, the shard, the offset and the length. The fingerprint is used to reject unknown keys.
* ``keys``: the keys as Parquet, since the index cannot enumerate them.
* ``manifest.json``: the commit marker, written last. A directory without it is incomplete.

The key is ``(doc_id, copy)``, where ``copy`` is the zero-based row number among rows with the same id.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from vecspark.functions.vectors import literal_array
from vecspark.llm import task_files
from vecspark.llm.batches import (
    from_byte_buffer,
    hash_rows,
    lengths_to_offsets,
    runs,
    iter_slices_by_size,
    iter_text_chunks,
)
from vecspark.llm.documents import text_or_empty
from vecspark.llm.perfect_hash import PerfectHash
from vecspark.llm.tokenizer import (
    ENCODE_BYTES,
    CachedTokenizer,
    load_tokenizer,
    broadcast_tokenizer,
)
from vecspark.plans.groups import GroupedTable, get_shuffle_partitions
from vecspark.plans.scratch import scratch
from vecspark.sources import files

# Approximate maximum number of keys per index partition. A single task builds each partition's hash function.
KEYS_PER_PART = 1 << 20

_TOKENS_PER_READ = 2 << 20

# The seed of Spark's xxhash64.
_SPARK_SEED = 42


@dataclass(frozen=True)
class TokenShards:
    """A fully written directory of token shards."""

    folder: str
    tokenizer: str
    id_type: str
    end_id: int
    index_parts: int
    shard_tokens: list[int]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenShards:
        return cls(
            files.qualify_path(spark, folder),
            **files.read_json(spark, f"{folder}/manifest.json"),
        )

    def reader(self, max_open_partitions: int = 64) -> Callable[..., np.ndarray | None]:
        """Return a function for data loaders that maps ``doc_id`` and ``copy`` to token ids, or None if not found.

        A lookup costs one index probe and one read, and starts no Spark job. Up to ``max_open_partitions`` index
        partitions are kept open in an LRU cache.
        """
        open_partition = lru_cache(max_open_partitions)(
            partial(_IndexPart.open, self.folder)
        )

        def get_token_ids(doc_id: int | None, copy: int = 0) -> np.ndarray | None:
            key = (doc_id or 0, 2 * copy + (doc_id is None))
            key_hash = _SPARK_SEED
            for value in key:
                key_hash = xxhash.xxh64_intdigest(
                    value.to_bytes(8, "little", signed=True), key_hash
                )
            _, locations = open_partition((key_hash >> 1) % self.index_parts).locate(
                [np.array([value]) for value in key]
            )
            if not len(locations):
                return None
            with task_files.open_file(
                _payload_path(self.folder, locations[0, 0])
            ) as payload:
                return self._read(payload, locations[:, 1], locations[:, 2])

        return get_token_ids

    def read(self, spark: SparkSession, packed: bool = False) -> DataFrame:
        """Read all stored documents, with the same schema as ``fetch``."""
        return self.fetch(
            spark.read.schema("doc_id long, copy long").parquet(f"{self.folder}/keys"),
            packed,
        )

    def fetch(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Look up the document for each distinct ``(doc_id, copy)`` key, skipping unknown keys.

        ``copy`` defaults to 0 if the column is missing. Returns ``doc_id``, ``copy``, ``shard``, ``start`` (the global
        token offset across all shards), ``n_tokens`` and ``ids``: an array or, if ``packed``, a binary value of
        little-endian 32-bit integers.
        """
        copy = coalesce("copy", lit(0)) if "copy" in keys.columns else lit(0)
        distinct_keys = keys.select(
            col("doc_id").cast("long"), copy.cast("long").alias("copy")
        ).distinct()
        lookup_keys = _with_index_key(distinct_keys, self.index_parts)
        by_partition = lookup_keys.repartitionById(
            self.index_parts, "part"
        ).sortWithinPartitions("part")
        locations = by_partition.mapInArrow(
            self._locate,
            "doc_id long, copy long, shard int, offset long, n_tokens long",
        )
        by_shard = locations.repartitionById(
            len(self.shard_tokens), "shard"
        ).sortWithinPartitions("shard", "offset")
        ids_type = "binary" if packed else "array<int>"
        schema = f"doc_id long, copy long, shard int, start long, n_tokens long, ids {ids_type}"
        return by_shard.mapInArrow(
            lambda batches: self._documents(batches, packed), schema
        )

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_partition = lru_cache(1)(_IndexPart.open)
        for batch in batches:
            for partition_id, rows in runs(batch["part"].to_numpy()):
                matched, locations = open_partition(self.folder, partition_id).locate(
                    _index_key(batch[rows])
                )
                columns = {
                    "shard": locations[:, 0].astype(np.int32),
                    "offset": locations[:, 1],
                    "n_tokens": locations[:, 2],
                }
                yield pa.record_batch(
                    {
                        name: batch[name][rows].take(matched)
                        for name in ("doc_id", "copy")
                    }
                    | columns
                )

    def _documents(
        self, batches: Iterator[pa.RecordBatch], packed: bool
    ) -> Iterator[pa.RecordBatch]:
        shard_offsets = lengths_to_offsets(np.array(self.shard_tokens))
        for shard, locations in (
            (n, batch[rows])
            for batch in batches
            for n, rows in runs(batch["shard"].to_numpy())
        ):
            offsets = locations["offset"].to_numpy()
            lengths = locations["n_tokens"].to_numpy()
            rows = locations.set_column(
                3, "start", pa.array(offsets + shard_offsets[shard])
            )
            with task_files.open_file(_payload_path(self.folder, shard)) as payload:
                for chunk in iter_slices_by_size(
                    lengths_to_offsets(lengths), _TOKENS_PER_READ
                ):
                    ids, doc_offsets = self._read(
                        payload, offsets[chunk], lengths[chunk]
                    ), lengths_to_offsets(lengths[chunk])
                    if packed:
                        column = from_byte_buffer(
                            ids.astype("<u4"), 4 * doc_offsets, pa.large_binary()
                        ).cast(pa.binary())
                    else:
                        column = pa.ListArray.from_arrays(
                            doc_offsets.astype(np.int32), ids.astype(np.int32)
                        )
                    yield rows[chunk].append_column("ids", column)

    def _read(
        self, payload: pa.NativeFile, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Read the concatenated token ids of several documents, coalescing adjacent ranges into one read."""
        itemsize = np.dtype(self.id_type).itemsize
        doc_offsets = lengths_to_offsets(lengths)
        buffers = [
            payload.read_at(
                int(doc_offsets[rows.stop] - doc_offsets[rows.start]) * itemsize,
                int(offsets[rows.start]) * itemsize,
            )
            for _, rows in runs(offsets - doc_offsets[:-1])
        ]
        return np.frombuffer(b"".join(buffers), self.id_type, doc_offsets[-1])


@dataclass(frozen=True)
class _IndexPart:
    function: PerfectHash
    fingerprints: np.ndarray
    places: np.ndarray

    @staticmethod
    def write(folder: str, records: pa.Table) -> pa.Table:
        """Write the index file for one partition of records and return their keys."""
        keys = _index_key(records)
        perfect_hash = PerfectHash.build(keys)
        slot_order = np.argsort(perfect_hash.slots(keys))
        locations = np.column_stack(
            [records[name].to_numpy() for name in ("shard", "offset", "n_tokens")]
        )
        arrays = [
            perfect_hash.level_bits,
            perfect_hash.bits,
            perfect_hash.ranks,
            hash_rows(keys)[slot_order],
            locations[slot_order],
        ]
        task_files.write_arrays(_index_path(folder, records["part"][0].as_py()), arrays)
        return records.select(["doc_id", "copy"])

    @classmethod
    def open(cls, folder: str, partition_id: int) -> _IndexPart:
        *hash_arrays, fingerprints, locations = task_files.load_arrays(
            _index_path(folder, partition_id)
        )
        return cls(
            PerfectHash(*hash_arrays),
            fingerprints,
            locations.view(np.int64).reshape(-1, 3),
        )

    def locate(self, keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the keys found in the index, and their shards, offsets and lengths."""
        slots = self.function.slots(keys)
        matched = np.flatnonzero(
            (slots >= 0)
            & (self.fingerprints[slots] == hash_rows(keys))
            & (keys[1] >= 0)
        )
        return matched, self.places[slots[matched]]


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    num_shards: int | None = None,
) -> TokenShards:
    """Tokenize each text and write the shards and their index to a new ``folder``.

    Texts are encoded without truncation or special tokens, and each is followed by ``end_id``. Up to ``num_shards``
    tasks each write one range of document ids; a retried task rewrites the same file. ``num_shards`` defaults to the
    number of input files or shuffle partitions, whichever is larger. ``tokenizer_file`` is a SentencePiece ``.model``
    or a Hugging Face tokenizers ``.json``.

    A null or empty text is stored as just ``end_id``. Null ids sort last. Rows that share an id, including exact
    duplicates, are stored contiguously with ``copy`` 0, 1 and so on. Empty input produces a valid directory with no
    documents. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    folder = files.qualify_path(spark, folder)
    tokenizer = load_tokenizer(tokenizer_file)
    if not 0 <= end_id <= np.iinfo(tokenizer.id_type).max:
        raise ValueError(f"The end id {end_id} does not fit the ids of this tokenizer")
    num_shards = num_shards or max(
        get_shuffle_partitions(spark), len(docs.inputFiles())
    )
    with scratch(spark) as scratch_space:
        records = scratch_space.write(
            _write_payload(
                docs,
                folder,
                broadcast_tokenizer(spark, tokenizer_file),
                end_id,
                num_shards,
            )
        )
        shard_stats = (
            records.groupBy("shard").agg(count("*"), F.sum("n_tokens")).collect()
        )
        shard_sizes = np.zeros(
            (max((row[0] for row in shard_stats), default=0) + 1, 2), np.int64
        )
        for shard, *counts in shard_stats:
            shard_sizes[shard] = counts
        record_offsets = lengths_to_offsets(shard_sizes[:, 0])
        num_partitions = max(
            get_shuffle_partitions(spark), int(record_offsets[-1]) // KEYS_PER_PART + 1
        )

        row_number = (
            col("ordinal")
            + literal_array(record_offsets.tolist(), "long")[col("shard")]
        )
        numbered = records.withColumns({"number": row_number, "id": struct("doc_id")})
        duplicate_ids = GroupedTable.of(
            scratch_space,
            numbered,
            "id",
            F.min("number").alias("first"),
            having=col("members") > 1,
        )
        copy = col("number") - coalesce("first", "number")
        _write_index(
            duplicate_ids.join(numbered, "number", how="left").withColumn("copy", copy),
            folder,
            num_partitions,
        )
    tokenizer_name = os.path.basename(tokenizer_file)
    token_shards = TokenShards(
        folder,
        tokenizer_name,
        tokenizer.id_type.str,
        end_id,
        num_partitions,
        shard_sizes[:, 1].tolist(),
    )
    files.write_json_atomic(
        spark,
        f"{folder}/manifest.json",
        {k: v for k, v in asdict(token_shards).items() if k != "folder"},
    )
    return token_shards


def _write_payload(
    docs: DataFrame,
    folder: str,
    get_tokenizer: Callable[[], CachedTokenizer],
    end_id: int,
    num_shards: int,
) -> DataFrame:
    """Return each document's location. Evaluating the result writes the shards as a side effect."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_text_chunks(batches, ENCODE_BYTES)
        if (first_chunk := next(chunks, None)) is None:
            return
        num_records = num_tokens = 0
        with task_files.create(
            _payload_path(folder, first_chunk["shard"][0].as_py())
        ) as payload:
            for chunk in chain([first_chunk], chunks):
                ids, doc_offsets = get_tokenizer().encode(chunk["text"])
                payload.write(np.insert(ids, doc_offsets[1:], end_id))
                ordinals = np.arange(chunk.num_rows)
                locations = {
                    "ordinal": num_records + ordinals,
                    "offset": num_tokens + doc_offsets[:-1] + ordinals,
                }
                keys = {"doc_id": chunk["doc_id"], "shard": chunk["shard"]}
                yield pa.record_batch(
                    keys | locations | {"n_tokens": np.diff(doc_offsets) + 1}
                )
                num_records, num_tokens = (
                    num_records + chunk.num_rows,
                    num_tokens + len(ids) + chunk.num_rows,
                )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    # Include the input partition id in the sort key so that even a heavily duplicated row is spread across shards.
    texts = texts.withColumns({"tie": xxhash64("text"), "origin": spark_partition_id()})
    sort_keys = [asc_nulls_last("doc_id"), "tie", "origin"]
    partitioned_df = texts.repartitionByRange(num_shards, *sort_keys)
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select(
        "doc_id", "text", spark_partition_id().alias("shard")
    )
    return sorted_df.mapInArrow(
        write_shard, "doc_id long, shard int, ordinal long, offset long, n_tokens long"
    )


def _write_index(records: DataFrame, folder: str, num_partitions: int) -> None:
    """Write the index files and the keys table.

    Each partition gets a sentinel key so that it always has a file. The sentinel has a negative ``copy`` and is never
    returned by a lookup.
    """
    keyed = _with_index_key(
        records.select("doc_id", "copy", "shard", "offset", "n_tokens"), num_partitions
    )
    sentinel_cols = [
        lit(-1).cast(field.dataType).alias(field.name)
        for field in keyed.drop("part").schema
    ]
    sentinels = records.sparkSession.range(num_partitions).select(
        *sentinel_cols, col("id").cast("int").alias("part")
    )
    by_partition = (
        keyed.unionByName(sentinels)
        .repartitionById(num_partitions, "part")
        .groupBy("part")
    )
    keys = by_partition.applyInArrow(
        lambda partition: _IndexPart.write(folder, partition), "doc_id long, copy long"
    )
    keys.filter(col("copy") >= 0).write.parquet(f"{folder}/keys")


def _with_index_key(keys: DataFrame, num_partitions: int) -> DataFrame:
    """Add the key encoded as two non-null integers, ``high`` and ``low``, and its index partition, ``part``."""
    high = coalesce("doc_id", lit(0))
    low = 2 * col("copy") + col("doc_id").isNull().cast("long")
    partition_id = (shiftrightunsigned(xxhash64(high, low), 1) % num_partitions).cast(
        "int"
    )
    return keys.withColumns({"high": high, "low": low, "part": partition_id})


def _index_key(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [rows["high"].to_numpy(), rows["low"].to_numpy()]


def _payload_path(folder: str, shard: int) -> str:
    return f"{folder}/payload/{shard:07d}.bin"


def _index_path(folder: str, partition_id: int) -> str:
    return f"{folder}/index/{partition_id:07d}.bin"
