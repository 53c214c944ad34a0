"""Read-only tables stored as sorted hash arrays, with batch lookups from Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from vecspark.llm import task_files
from vecspark.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    hash_rows,
    run_offsets,
    runs,
    stable_argsort,
    iter_text_chunks,
)
from vecspark.plans.scratch import scratch
from vecspark.plans.shared import checkpoint, union_all

# Every worker memory-maps the smallest locally mounted tables, up to this total size. Other lookups use a shuffle.
MAX_MAPPED_BYTES = 8 << 30

# Shuffled lookups use more disk than the texts, so texts are processed in passes, with shuffle files dropped between
# passes. Each unmapped table adds one pass per TURN_BYTES of its size, up to _TURNS_PER_TABLE.
TURN_BYTES = 64 << 20
_TURNS_PER_TABLE = 5

_MESSAGE_SCHEMA = "chunk long, lookup int, shard long, payload binary"
_MESSAGE = pa.schema(
    {
        "chunk": pa.int64(),
        "lookup": pa.int32(),
        "shard": pa.int64(),
        "payload": pa.binary(),
    }
)

# Sentinel lookup index for the message that passes a chunk's serialized state through the shuffle.
_CARRIED = -1

# The arrays for one chunk of texts, keyed by name.
ChunkState = dict


@dataclass(frozen=True)
class HashTable:
    """A mapping from 64-bit hashes to rows of ``columns`` integers, stored as one file per shard."""

    folder: str
    columns: int

    def write(
        self,
        shard: int,
        keys: np.ndarray,
        columns: Sequence[np.ndarray],
        share_rows: bool,
    ) -> int:
        """Write one shard and return its size.

        With ``share_rows``, rows are dictionary-encoded and each code replaces the low bits of its key, so an entry
        takes eight bytes. This works well for counts, which have only a few thousand distinct values per shard.
        """
        code_bits = 0
        if share_rows and len(keys):
            codes = pa.array(hash_rows(columns)).dictionary_encode().indices.to_numpy()
            row_indices = np.zeros(codes.max() + 1, np.int64)
            row_indices[codes] = np.arange(len(codes))
            code_bits = len(row_indices).bit_length()
            entries = np.sort(
                keys >> np.uint64(code_bits) << np.uint64(code_bits)
                | codes.astype(np.uint64)
            )
        else:
            row_indices = np.argsort(keys)
            entries = keys[row_indices]
        # Append a row of zeros as the default for missing keys.
        values = np.column_stack(
            [np.append(column[row_indices], 0) for column in columns]
        )
        return task_files.write_arrays(
            self._path(shard), [np.array([code_bits]), entries, values]
        )

    def open(self, shard: int) -> Callable[[np.ndarray], np.ndarray]:
        """Memory-map one shard and return a function that looks up each key's row (zeros if missing)."""
        (code_bits,), entries, values = task_files.load_arrays(self._path(shard))
        values, code_limit = (
            values.view(np.int64).reshape(-1, self.columns),
            np.uint64(1) << code_bits,
        )

        def lookup_rows(keys: np.ndarray) -> np.ndarray:
            if not len(entries):
                return np.zeros((len(keys), self.columns), np.int64)
            search_keys = keys >> code_bits << code_bits
            indices = np.minimum(
                _interpolation_search(entries, search_keys), len(entries) - 1
            )
            diff_bits = entries[indices] ^ search_keys
            return values.take(
                np.where(
                    diff_bits < code_limit,
                    diff_bits.view(np.int64) if code_bits else indices,
                    -1,
                ),
                axis=0,
            )

        return lookup_rows

    def _path(self, shard: int) -> str:
        return f"{self.folder}/{shard:07d}.bin"


def _interpolation_search(entries: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Compute ``entries.searchsorted(keys)``. Hashes are uniformly distributed, so most keys need only a few reads."""
    density = len(entries) / 2.0**64
    indices = (keys * density).astype(np.int64)
    for _ in range(3):
        indices += (
            (keys - entries.take(indices, mode="clip")).view(np.int64) * density
        ).astype(np.int64)
    indices -= 3
    for step in (4, 2, 1):
        indices += step * (entries.take(indices + step - 1, mode="clip") < keys)
    needs_fallback = (entries.take(indices - 1, mode="clip") >= keys) | (
        entries.take(indices, mode="clip") < keys
    )
    indices[needs_fallback] = entries.searchsorted(keys[needs_fallback])
    return indices


@dataclass(frozen=True)
class Lookup:
    """A batch lookup against a table.

    ``ask`` returns the shard and key for each item in a chunk. Results are stored in the chunk state under ``name``.
    """

    name: str
    table: HashTable
    table_bytes: int
    ask: Callable[[ChunkState], tuple[np.ndarray, np.ndarray]]

    def requests(self, work: ChunkState) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shards and keys of the deduplicated requests, sorted by shard, and each item's index into them.

        Keys are sorted by their high bits only, so duplicates can remain when a different key shares those bits.
        """
        shards, keys = self.ask(work)
        key_bits = 63 - len(keys).bit_length() - int(shards.max()).bit_length()
        order = stable_argsort(
            shards.astype(np.int64) << key_bits
            | (keys >> np.uint64(64 - key_bits)).view(np.int64)
        )
        shards, keys = shards[order], keys[order]
        offsets = run_offsets(shards, keys)
        inverse_indices = np.empty(len(order), np.int32)
        inverse_indices[order] = np.repeat(
            np.arange(len(offsets) - 1), np.diff(offsets)
        )
        return (
            shards[offsets[:-1]].astype(np.int64),
            keys[offsets[:-1]],
            inverse_indices,
        )


def map_with_lookups(
    texts: DataFrame,
    start: Callable[[pa.RecordBatch], ChunkState],
    steps: Sequence[Sequence[Lookup]],
    finish: Callable[[ChunkState], pa.RecordBatch],
    schema: str,
    chunks_per_batch: int = 1,
) -> DataFrame:
    """Run ``start``, the lookup ``steps`` and ``finish`` on each chunk of texts. A step may use earlier steps' results.

    If all tables are memory-mapped, ``chunks_per_batch`` chunks are concatenated and processed together.
    """
    lookups = [lookup for step in steps for lookup in step]
    if remote_lookups := _remote_lookups(lookups):
        num_passes = max(
            1,
            sum(
                min(_TURNS_PER_TABLE, lookup.table_bytes // TURN_BYTES)
                for lookup in remote_lookups
            ),
        )
        splits = (
            texts.filter(pmod(xxhash64(*texts.columns), lit(num_passes)) == i)
            for i in range(num_passes)
        )
        with scratch(texts.sparkSession) as space:
            results = [
                space.write(
                    _run_shuffled_lookups(
                        split, start, steps, remote_lookups, finish, schema
                    )
                )
                for split in splits
            ]
            return checkpoint(union_all(results))

    def process_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_shard = cache(HashTable.open)
        chunks = iter_text_chunks(batches)
        while chunk_group := list(islice(chunks, chunks_per_batch)):
            yield finish(
                _apply_local_lookups(
                    start(pa.concat_batches(chunk_group)), lookups, open_shard
                )
            )

    return texts.mapInArrow(process_locally, schema)


def _remote_lookups(lookups: Sequence[Lookup]) -> list[Lookup]:
    """Return the lookups that need a shuffle because their tables exceed the memory-map budget or are not local."""
    remote_lookups = []
    remaining_bytes = MAX_MAPPED_BYTES
    for lookup in sorted(lookups, key=lambda lookup: lookup.table_bytes):
        remaining_bytes -= lookup.table_bytes
        if remaining_bytes < 0 or not task_files.is_local_path(lookup.table.folder):
            remote_lookups.append(lookup)
    return remote_lookups


def _apply_local_lookups(
    work: ChunkState, lookups: Sequence[Lookup], open_shard: Callable
) -> ChunkState:
    for lookup in lookups:
        shards, keys, inverse_indices = lookup.requests(work)
        results = [
            open_shard(lookup.table, shard)(keys[span]) for shard, span in runs(shards)
        ]
        work[lookup.name] = np.concatenate(results).take(inverse_indices, axis=0)
    return work


def _run_shuffled_lookups(
    texts: DataFrame,
    start: Callable,
    steps: Sequence[Sequence[Lookup]],
    remote_lookups: Sequence[Lookup],
    finish: Callable,
    schema: str,
) -> DataFrame:
    """Shuffle remote requests to tasks that memory-map one shard at a time, then regroup the responses by chunk.

    Each step's local lookups run after its remote ones, so their results stay out of that step's shuffle.
    """
    local_stages, remote_stages = [[]], []
    for step in steps:
        if remote_stage := [lookup for lookup in step if lookup in remote_lookups]:
            remote_stages.append(remote_stage)
            local_stages.append([])
        local_stages[-1] += [lookup for lookup in step if lookup not in remote_lookups]

    def build_initial_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        open_shard = cache(HashTable.open)
        for chunk_id, chunk in enumerate(
            iter_text_chunks(batches), TaskContext.get().partitionId() << 32
        ):
            yield _build_lookup_requests(
                remote_stages[0],
                chunk_id,
                _apply_local_lookups(start(chunk), local_stages[0], open_shard),
            )

    # Sort so that a retried task produces the same chunks as the original attempt.
    messages = texts.sortWithinPartitions(texts.columns).mapInArrow(
        build_initial_requests, _MESSAGE_SCHEMA
    )
    for stage, local_lookups, next_stage in zip(
        remote_stages, local_stages[1:], remote_stages[1:]
    ):
        messages = _answered(
            messages,
            stage,
            local_lookups,
            partial(_build_lookup_requests, next_stage),
            _MESSAGE_SCHEMA,
        )
    return _answered(
        messages,
        remote_stages[-1],
        local_stages[-1],
        lambda _, work: finish(work),
        schema,
    )


def _build_lookup_requests(
    step: Sequence[Lookup], chunk: int, work: ChunkState
) -> pa.RecordBatch:
    requests = [lookup.requests(work) for lookup in step]
    serialized_state = zstandard.compress(pickle.dumps(work), 1)
    messages = [
        pa.record_batch(
            [[chunk], [_CARRIED], [chunk], [serialized_state]], schema=_MESSAGE
        )
    ]
    for i, (shards, keys, _) in enumerate(requests):
        offsets = run_offsets(shards)
        header_cols = [np.full(len(offsets) - 1, value) for value in (chunk, i)]
        messages.append(
            pa.record_batch(
                [
                    *header_cols,
                    shards[offsets[:-1]],
                    _encode_payloads(keys, 8 * offsets),
                ],
                schema=_MESSAGE,
            )
        )
    return pa.concat_batches(messages)


def _encode_payloads(numbers: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    return from_byte_buffer(
        numbers.ravel().view(np.uint8), byte_offsets, pa.large_binary()
    ).cast(pa.binary())


def _answered(
    messages: DataFrame,
    step: Sequence[Lookup],
    near: Sequence[Lookup],
    then: Callable,
    schema: str,
) -> DataFrame:
    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serve all of a batch's requests for the same shard in one lookup, however small each request is."""
        open_shard = lru_cache(1)(HashTable.open)
        for batch in batches:
            lookup_ids = batch["lookup"].to_numpy()
            shards = batch["shard"].to_numpy()
            payloads = []
            for start, end in pairwise(run_offsets(lookup_ids, shards)):
                payloads.append(batch["payload"][start:end])
                if lookup_ids[start] != _CARRIED:
                    keys, offsets = to_byte_buffer(payloads[-1])
                    rows = open_shard(
                        step[lookup_ids[start]].table, int(shards[start])
                    )(keys.copy().view(np.uint64))
                    payloads[-1] = _encode_payloads(rows, rows.shape[1] * offsets)
            yield batch.set_column(3, "payload", pa.concat_arrays(payloads))

    def process_responses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        open_shard = cache(HashTable.open)
        slices = (
            (chunk, batch[span])
            for batch in batches
            for chunk, span in runs(batch["chunk"].to_numpy())
        )
        for chunk, chunk_slices in groupby(slices, itemgetter(0)):
            responses = pa.Table.from_batches(
                [batch_slice for _, batch_slice in chunk_slices]
            )
            payload_array = responses["payload"].combine_chunks()
            payloads = {
                i: to_byte_buffer(payload_array[span])[0].tobytes()
                for i, span in runs(responses["lookup"].to_numpy())
            }
            work = pickle.loads(zstandard.decompress(payloads[_CARRIED]))
            for i, lookup in enumerate(step):
                rows = np.frombuffer(payloads[i], np.int64).reshape(
                    -1, lookup.table.columns
                )
                work[lookup.name] = rows.take(lookup.requests(work)[2], axis=0)
            yield then(chunk, _apply_local_lookups(work, near, open_shard))

    requests_by_shard = messages.repartition("lookup", "shard").sortWithinPartitions(
        "lookup", "shard"
    )
    responses = requests_by_shard.mapInArrow(
        serve_requests, _MESSAGE_SCHEMA
    ).repartition("chunk")
    return responses.sortWithinPartitions("chunk", "lookup", "shard").mapInArrow(
        process_responses, schema
    )
