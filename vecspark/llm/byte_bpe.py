"""Byte-level BPE implemented as a tree reduction over the monoid of encodings.

Two tokens are *compatible* if re-encoding their bytes yields the same two tokens. A token sequence is the encoding of
its bytes if and only if all adjacent pairs are compatible: the first merge across a token boundary would also occur
for that pair in isolation. Two encodings are therefore joined by re-encoding a window around their boundary, doubling
it on each side until its outermost tokens are compatible with their outer neighbours. Tokens outside the window are
then guaranteed not to change. The join is associative, with the empty sequence as its identity, so the input is
encoded by recursively splitting it into single bytes and joining the results bottom-up.

Merges never cross matches of the split pattern, so pre-token encodings are simply concatenated. Decoding always maps
the join to concatenation. Encoding and decoding are both narrow transformations and require no shuffle.
"""

from __future__ import annotations

import base64
import heapq
import sys
from array import array
from collections.abc import Callable, Iterator, Sized
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from vecspark.llm.batches import (
    to_byte_buffer,
    from_byte_buffer,
    limit_batch_bytes,
    lengths_to_offsets,
    ranges,
    release_unused_memory,
    iter_slices_by_size,
)
from vecspark.llm.documents import text_or_empty

# Pre-tokenization regex for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum entry count and key length for each per-worker cache.
MEMO_ENTRIES = 1 << 18
_MEMO_LENGTH = 32

_DECODED_AT_ONCE = 1 << 18

Tokens = tuple[int, ...]


class _BoundedCache(dict):
    """Memoize a function for short keys, clearing all entries when the cache is full."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: Sized):
        result = self._compute(key)
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if len(key) <= _MEMO_LENGTH:
            self[key] = result
        return result


class EncodingMonoid:
    """The monoid of BPE encodings defined by ``ranks``. A token's rank is both its ID and its merge priority."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"A byte-level vocabulary needs a token for every byte, and has none for {missing[0]}"
            )
        self.ranks = ranks
        self.spellings = {rank: token_bytes for token_bytes, rank in ranks.items()}
        self._subtrees = _BoundedCache(self.reduce)
        self._afresh = _BoundedCache(
            lambda tokens: self._merged(
                b"".join(map(self.spellings.__getitem__, tokens))
            )
        )

    def reduce(self, data: bytes) -> Tokens:
        """Encode ``data`` by recursively encoding each half and joining the results."""
        if len(data) < 2:
            return (self.ranks[data],) if data else ()
        middle = len(data) // 2
        return self.join(self._subtrees[data[:middle]], self._subtrees[data[middle:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        if not (left and right) or self._fit(left[-1], right[0]):
            return left + right
        left_width = right_width = 1
        while True:
            window = self._afresh[left[-left_width:] + right[:right_width]]
            if left_width < len(left) and not self._fit(
                left[-left_width - 1], window[0]
            ):
                left_width *= 2
            elif right_width < len(right) and not self._fit(
                window[-1], right[right_width]
            ):
                right_width *= 2
            else:
                return left[:-left_width] + window + right[right_width:]

    def _fit(self, first: int, second: int) -> bool:
        return self._afresh[first, second] == (first, second)

    def _merged(self, data: bytes) -> Tokens:
        """Merge the lowest-ranked adjacent pair, leftmost on ties, until no pair is in the vocabulary."""
        # Linked list: the token starting at i ends at ends[i] (0 once merged away); its predecessor starts at prev[i].
        ends = list(range(1, len(data) + 1))
        prev = list(range(-1, len(data)))
        merge_heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := ends[start]) < len(data):
                if (rank := self.ranks.get(data[start : ends[middle]])) is not None:
                    heapq.heappush(merge_heap, (rank, start, middle, ends[middle]))

        for start in range(len(data)):
            push_candidate(start)
        while merge_heap:
            _, start, middle, end = heapq.heappop(merge_heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev[end] = end, 0, start
                push_candidate(prev[start])
                push_candidate(start)
        return tuple(
            self.ranks[data[start:end]] for start, end in enumerate(ends) if end
        )


class BytePairCodec:
    """Worker-side BPE encoder and decoder. Pre-tokenization treats ``unassigned`` characters as non-letters."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        unassigned: str = "",
    ) -> None:
        self._encodings = EncodingMonoid(ranks)
        self._pattern = regex.compile(pattern)
        self._unassigned = frozenset(unassigned)
        self._packed = _BoundedCache(self._pack)
        # The last entry is a null sentinel for out-of-vocabulary IDs.
        token_bytes = map(self._encodings.spellings.get, range(max(ranks.values()) + 2))
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def pretokens(self, text: str) -> list[str]:
        unassigned_chars = () if text.isascii() else self._unassigned.intersection(text)
        if not (unassigned_chars or self._pattern.groups):
            return self._pattern.findall(text)
        masked = text.translate(
            dict.fromkeys(map(ord, unassigned_chars), sys.maxunicode)
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        packed = [
            b"".join(map(self._packed.__getitem__, self.pretokens(text.as_py())))
            for text in texts
        ]
        offsets = lengths_to_offsets(
            np.fromiter(map(len, packed), np.int64) // 4
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to bytes, or to null if it is null or contains a null or unknown ID."""
        slices = iter_slices_by_size(
            id_lists.offsets.to_numpy().astype(np.int64), _DECODED_AT_ONCE
        )
        return pa.chunked_array(
            [self._spell(id_lists[rows]) for rows in slices], pa.binary()
        ).combine_chunks()

    def _spell(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        oov_index = len(self._spellings) - 1
        leaves = self._spellings.take(
            np.where((ids < 0) | (ids > oov_index), oov_index, ids)
        )
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        is_invalid = id_lists.is_null().to_numpy(False)
        is_invalid[
            lengths_to_offsets(counts).searchsorted(
                np.flatnonzero(leaves.is_null()), "right"
            )
            - 1
        ] = True
        return pc.if_else(
            is_invalid, None, _concat_leaves(leaves, counts).cast(pa.binary())
        )

    def _pack(self, pretoken: str) -> bytes:
        """Encode a pre-token as packed IDs. An exact vocabulary match is one token, even if no merges produce it."""
        data, monoid = pretoken.encode(), self._encodings
        return array(
            "i", [monoid.ranks[data]] if data in monoid.ranks else monoid.reduce(data)
        ).tobytes()


def encode_texts(
    docs: DataFrame,
    ranks_file: str,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Add an ``ids`` column with the token IDs of ``text``, matching tiktoken's ``encode_ordinary``.

    Each line of ``ranks_file`` holds a base64-encoded token and its rank; the file is only needed on the driver.
    There are no special tokens. With ``round_trip``, the same workers also add ``decoded`` (see ``decode_ids``).

    Null and empty texts produce empty lists, and long texts are not truncated. Invalid UTF-8 is treated as U+FFFD.
    Merges of equal rank are applied leftmost first. Only ``text`` is read, so duplicate rows and rows with null IDs
    are encoded normally. Empty input produces empty output. An existing ``ids`` column is overwritten.
    """
    get_codec = _broadcast_codec(docs.sparkSession, ranks_file, pattern)

    @arrow_udf("ids array<int>, decoded binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(get_codec().encode, batches):
            decoded = (
                get_codec().decode(ids)
                if round_trip
                else pa.nulls(len(ids), pa.binary())
            )
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])
        release_unused_memory()

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each reference to its output.
    encoded = docs.withColumn(
        "ids", encode.asNondeterministic()(make_valid_utf8(text_or_empty()))
    )
    return encoded.withColumns(
        {
            name: col("ids")[name]
            for name in (["ids", "decoded"] if round_trip else ["ids"])
        }
    )


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, which is binary because a token sequence may end mid-character.

    An empty list decodes to empty bytes. A null list, or one containing a null or unknown ID, decodes to null. Rows
    of any length are decoded independently. Empty input produces empty output. An existing ``decoded`` column is
    overwritten.
    """
    get_codec = _broadcast_codec(encoded.sparkSession, ranks_file, SPLIT_PATTERN)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(get_codec().decode, batches)
        release_unused_memory()

    return encoded.withColumn("decoded", decode("ids"))


def read_ranks(path: str) -> dict[bytes, int]:
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@cache
def newer_characters() -> str:
    """Return the characters assigned in the ``regex`` module's Unicode tables but not yet in tiktoken's."""
    assigned = "".join(
        regex.findall(r"[^\p{Cn}\p{Cs}]+", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "unassigned", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return bytes(encoding.encode_ordinary(assigned)).decode()


def _broadcast_codec(
    spark: SparkSession, ranks_file: str, pattern: str
) -> Callable[[], BytePairCodec]:
    """Broadcast a vocabulary and return a getter that reuses one ``BytePairCodec``, and its caches, per worker."""
    limit_batch_bytes(spark)
    ranks = EncodingMonoid(read_ranks(ranks_file)).ranks
    broadcast_state = spark.sparkContext.broadcast(
        {"arguments": (ranks, pattern, newer_characters())}
    )

    def get_codec() -> BytePairCodec:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = BytePairCodec(*state["arguments"])
        return state["built"]

    return get_codec


def _concat_leaves(leaves: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate groups of ``counts`` leaves by tree reduction. Leaves are contiguous, so joins just drop offsets."""
    data, offsets = to_byte_buffer(leaves)
    while counts.max(initial=0) > 1:
        n_parents = (counts + 1) // 2
        left_children = np.repeat(
            lengths_to_offsets(counts)[:-1], n_parents
        ) + 2 * ranges(0 * n_parents, n_parents)
        offsets = np.append(offsets[left_children], len(data))
        counts = n_parents
    return from_byte_buffer(
        data, offsets[lengths_to_offsets(counts)], pa.large_binary()
    )
