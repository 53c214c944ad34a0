"""Pack integer keys and their counts into one compressed block per shuffle destination.

Most n-grams occur only once, so map-side aggregation cannot combine them. With sorting, delta encoding and per-byte-
plane compression, a trigram takes about 4 bytes, compared with 40 as a Spark row.

This compression ratio requires large blocks, so with very many shards rows are shuffled in multiple hops. Each row
first goes to a task in its target shard's group, which merges blocks from many senders and repacks them for the next
level of smaller groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import count

import numpy as np
import zstandard

from vecspark.llm.batches import run_offsets, runs, stable_argsort

Columns = list[np.ndarray]

# Maximum number of blocks per chunk of rows. Above this fan-out, an extra hop costs less than using smaller blocks.
MAX_DESTINATIONS = 4096


def sum_counts_by_key(
    columns: Sequence[np.ndarray], counts: np.ndarray
) -> tuple[Columns, np.ndarray]:
    """Group by non-negative integer columns, returning the distinct keys in ascending order and their total counts."""
    digits = _radix_digits(columns, 63 - len(counts).bit_length())
    order = stable_argsort(digits[0])
    for digit in digits[1:]:
        order = order[stable_argsort(digit[order])]
    group_starts = run_offsets(*[digit[order] for digit in digits])[:-1]
    unique_indices = order[group_starts]
    return [column[unique_indices] for column in columns], np.add.reduceat(
        counts[order], group_starts
    )


def _radix_digits(columns: Sequence[np.ndarray], bits: int) -> Columns:
    """Bit-pack each row into one key and split it into ``bits``-wide radix digits, least significant first."""
    digits = [np.zeros(len(columns[0]), np.int64)]
    used_bits = 0
    for column in reversed(columns):
        remainder = column.astype(np.int64, copy=False)
        remaining_bits = int(column.max(initial=0)).bit_length()
        while remaining_bits > (free_bits := bits - used_bits):
            digits[-1] |= (remainder & (1 << free_bits) - 1) << used_bits
            digits.append(np.zeros(len(remainder), np.int64))
            remainder = remainder >> free_bits
            remaining_bits = remaining_bits - free_bits
            used_bits = 0
        digits[-1] |= remainder << used_bits
        used_bits += remaining_bits
    return digits


def pack_blocks(
    columns: Columns, counts: np.ndarray, shards: np.ndarray, lead: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(shard, block)`` pairs. Compression is best when column ``lead`` has low cardinality within a shard."""
    (shards, *columns), counts = sum_counts_by_key(
        [shards, *columns[lead:], *columns[:lead]], counts
    )
    same_prefix = np.diff(shards, prepend=-1) == 0
    fields = []
    for column in columns:
        fields.append(np.where(same_prefix, np.diff(column, prepend=0), column))
        same_prefix &= fields[-1] == 0
    fields.append(counts)
    widths = [int(field.max(initial=0)).bit_length() // 8 + 1 for field in fields]
    planes = [
        (field >> 8 * byte).astype(np.uint8)
        for field, width in zip(fields, widths)
        for byte in range(width)
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    for shard, rows in runs(shards):
        stream = compressor.compressobj(len(planes) * (rows.stop - rows.start))
        parts = [
            stream.compress(plane[rows])
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        yield shard, b"".join([bytes([lead, *widths]), *parts, stream.flush()])


def unpack_blocks(blocks: Iterable[bytes], width: int) -> tuple[Columns, np.ndarray]:
    """Decode and concatenate blocks, returning ``width`` key columns and their counts."""
    decompressor = zstandard.ZstdDecompressor()
    parts = [[np.zeros(0, np.int64)] * (width + 1)]
    for block in blocks:
        lead, *widths = block[: width + 2]
        planes = iter(
            np.frombuffer(
                decompressor.decompress(block[width + 2 :]), np.uint8
            ).reshape(sum(widths), -1)
        )
        *fields, counts = (
            sum(next(planes).astype(np.int64) << 8 * byte for byte in range(n))
            for n in widths
        )
        is_new_prefix = np.arange(len(counts)) == 0
        columns = []
        for field in fields:
            running_sum = np.cumsum(field)
            columns.append(
                running_sum
                - np.maximum.accumulate((running_sum - field) * is_new_prefix)
            )
            is_new_prefix |= field != 0
        parts.append([*columns[width - lead :], *columns[: width - lead], counts])
    *columns, counts = map(np.concatenate, zip(*parts))
    return columns, counts


def hop_strides(shards: int) -> list[int]:
    """Return the number of adjacent shards that share a block at each hop, given the total shard count."""
    num_hops = next(
        num_hops for num_hops in count(1) if MAX_DESTINATIONS**num_hops >= shards
    )
    return [
        math.ceil(shards ** (1 / num_hops)) ** hop for hop in reversed(range(num_hops))
    ]


def next_hop_partitions(
    target_shards: np.ndarray, shards: int, hop: int, sender_id: int
) -> np.ndarray:
    """Return the partition to which task ``sender_id`` routes each row. The final hop reaches ``target_shards``.

    Senders are assigned round-robin to the partitions in each shard group to balance the load. Routing is independent
    of row order, so a retried task sends each row to the same partition as the failed attempt.
    """
    stride = hop_strides(shards)[hop]
    groups = target_shards // stride
    return groups * stride + (sender_id + groups) % np.minimum(
        stride, shards - groups * stride
    )
