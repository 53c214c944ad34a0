"""Array utilities for processing Arrow batches of text inside Spark tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

# Target bytes of text per chunk; a longer text gets its own chunk. Task memory usage is a multiple of the chunk size.
CHUNK_BYTES = 2 << 20

BATCH_BYTES = 8 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, so Spark does not send 10,000 long texts in one batch."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's data buffer, along with the value offsets."""
    values = values.cast(pa.large_binary())
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build an Arrow array from a data buffer and offsets. Inverse of ``to_byte_buffer``."""
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of each run of consecutive equal rows."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of consecutive equal integers."""
    offsets = run_offsets(values).tolist()
    return (
        (int(values[start]), slice(start, end))
        for start, end in zip(offsets, offsets[1:])
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative keys. A key and its index must fit in 63 bits together.

    Packing each index into the low bits of its key and sorting directly is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def iter_slices_by_size(offsets: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices of items with a total size of at most ``budget``. An oversized item gets its own."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_text_slices(texts: pa.Array, budget: int | None = None) -> Iterator[slice]:
    return iter_slices_by_size(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), budget or CHUNK_BYTES
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], budget: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"], budget):
            yield batch[rows]
    # Python workers outlive their tasks, so an idle one would otherwise retain the memory of its largest chunk.
    release_unused_memory()


def release_unused_memory() -> None:
    """Return freed memory to the OS from Arrow's memory pool and, where supported, the C allocator."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_rows(columns: Iterable[np.ndarray], seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash per row from 64-bit numeric columns."""
    hashes = splitmix64(np.array([seed], np.uint64))
    for column in columns:
        hashes = splitmix64(hashes ^ column.view(np.uint64))
    return hashes


def hash_strings(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.cast(pa.large_binary()).to_numpy(False)),
        np.uint64,
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened, dictionary-encoded words of a batch of texts."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase A-Z and split on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
        return cls(
            encoded.dictionary,
            codes[is_word],
            np.diff(lengths_to_offsets(is_word)[offsets]),
        )
