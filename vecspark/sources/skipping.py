"""File-level data skipping for key lookups.

A file's *summary* holds its min/max id and a Bloom filter of its keys. The min/max range prunes most files for
sequential ids, and the Bloom filter does so for unordered ids such as UUIDs. Each key sets bits in only one *stripe*
of a filter, so key sets too large to broadcast can be joined to the filters by stripe.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    substring,
    xxhash64,
)

from vecspark.functions.matrices import (
    group_positions_by_value,
    factorize,
    to_contiguous_array,
)
from vecspark.operators.lookups import lookup_records
from vecspark.plans.buckets import BucketMatches, map_buckets
from vecspark.plans.shared import CheckpointedFrame, checkpoint_with_metrics
from vecspark.sources import files
from vecspark.sources.positions import FILE
from vecspark.sources.snapshots import Snapshot

_log = logging.getLogger(__name__)

# Up to this many bytes of a table's newest files may lack summaries; scanning them is cheaper than pruning them.
UNSUMMARIZED_BYTES = 32 << 20

# These settings give large Bloom filters a false positive rate of about 1 in 50,000.
_BITS_PER_KEY = 24
_BITS_SET = 11

_STRIPES = 64
_SPARE_STRIPE_BYTES = 16


@dataclass(frozen=True)
class KeyedTable:
    """Key-based access to the snapshot table ``name``. The last column in ``keys`` is the id."""

    snapshot: Snapshot
    name: str
    keys: tuple[str, ...]

    def summarize(self, lazily: bool = False) -> None:
        """Add missing file summaries to a draft. With ``lazily``, wait until the files exceed the size threshold."""
        draft = self.snapshot
        new_parts = self._parts(summarized=False)
        if not new_parts or (
            lazily
            and sum(files.size_in_bytes(draft.spark, part) for part in new_parts)
            <= UNSUMMARIZED_BYTES
        ):
            return
        write = draft.append if self._parts(summarized=True) else draft.replace
        write(
            self._summaries,
            summarize(draft.read(self.name, new_parts, located=True), self.keys),
        )
        draft.notes(self.name)[self._summaries] = draft.parts(self.name)

    def summaries(self) -> DataFrame:
        return self.snapshot.read(self._summaries)

    def paths_for(self, lookup_keys: DataFrame) -> list[str]:
        """Return the files that may contain any of ``lookup_keys``, plus all folders without summaries."""
        paths = self._parts(summarized=False)
        summarized_parts = self._parts(summarized=True)
        if summarized_parts:
            candidates = (
                candidate_files(self.distinct(lookup_keys), self.summaries())
                .select("file")
                .distinct()
            )
            # Merging folders leaves stale summaries behind, so keep only files that are still in the table.
            active_parts = {
                files.qualify_path(self.snapshot.spark, part)
                for part in summarized_parts
            }
            candidate_paths = (
                files.from_uri(uri) for uri in candidates.toArrow()["file"].to_pylist()
            )
            paths += sorted(
                path
                for path in candidate_paths
                if not active_parts.isdisjoint(files.iter_path_and_parents(path))
            )
            _log.info("Opening %d files or folders of %s", len(paths), self.name)
        return paths

    def rows_near(self, lookup_keys: DataFrame) -> DataFrame:
        """Return all live rows from the files that may contain any of ``lookup_keys``."""
        return self.snapshot.unmarked(self.name, self.paths_for(lookup_keys))

    def fetch(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows matching ``lookup_keys``. Duplicate, null and unmatched keys are ignored."""
        distinct_keys = self.distinct(lookup_keys)
        rows = self.rows_near(distinct_keys.frame)
        return lookup_records(distinct_keys, rows, self.keys).select(rows.columns)

    def distinct(self, lookup_keys: DataFrame) -> CheckpointedFrame:
        """Return the distinct non-null keys, cast to the stored column types so that their hashes match."""
        schema = self.snapshot.schema(self.name)
        return checkpoint_with_metrics(
            lookup_keys.select(
                *[col(key).try_cast(schema[key].dataType) for key in self.keys]
            )
            .dropna()
            .distinct()
        )

    def _parts(self, summarized: bool) -> list[str]:
        summarized_parts = set(self.snapshot.notes(self.name).get(self._summaries, []))
        return [
            part
            for part in self.snapshot.parts(self.name)
            if (part in summarized_parts) == summarized
        ]

    @property
    def _summaries(self) -> str:
        return f"{self.name}_files/{'-'.join(self.keys)}"


def summarize(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Compute per ``file`` the non-null key count (``rows``), id range (``low``, ``high``) and Bloom ``filters``.

    The input must include file positions. To avoid shuffling keys, each task builds a filter for the file split it
    reads, so a large file has several filters.
    """
    hashed = (
        rows.dropna(subset=list(key_columns))
        .select(FILE, key_columns[-1], xxhash64(*key_columns))
        .toDF("file", "id", "hash")
    )

    def summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_batches = (
            (
                batch["file"][indices[0]].as_py(),
                batch.drop_columns("file").take(indices),
            )
            for batch in batches
            for _, indices in group_positions_by_value(factorize(batch["file"]))
        )
        for file, group in groupby(file_batches, itemgetter(0)):
            table = pa.Table.from_batches([batch for _, batch in group])
            low, high = (
                pa.array([bound]) for bound in pc.min_max(table["id"]).values()
            )
            bloom = _build_bloom_filter(table["hash"].to_numpy())
            yield pa.record_batch(
                {
                    "file": [file],
                    "rows": [len(table)],
                    "low": low,
                    "high": high,
                    "filter": [bloom],
                }
            )

    schema = hashed.selectExpr(
        "file", "0L AS rows", "id AS low", "id AS high", "X'' AS filter"
    ).schema
    aggregations = F.sum("rows"), F.min("low"), F.max("high"), collect_list("filter")
    summaries = (
        hashed.mapInArrow(summarize_splits, schema).groupBy("file").agg(*aggregations)
    )
    return summaries.toDF("file", "rows", "low", "high", "filters")


def candidate_files(lookup_keys: CheckpointedFrame, summaries: DataFrame) -> DataFrame:
    """Pair each of the deduplicated ``lookup_keys`` with every ``file`` whose summary indicates a possible match."""
    key_columns = lookup_keys.frame.columns
    is_striped = not lookup_keys.is_small
    stripe = pmod("_hash", lit(_STRIPES)).alias("_stripe")
    hashed = lookup_keys.frame.select(
        "*", xxhash64(*key_columns).alias("_hash")
    ).select("*", stripe)
    filters = summaries.select(
        "file", "low", "high", explode("filters").alias("filter")
    )
    if is_striped:
        stripe_bytes = expr(f"length(filter) div {_STRIPES}")
        filters = filters.withColumn(
            "_stripe", expr(f"explode(sequence(0L, {_STRIPES - 1}))")
        )
        filters = filters.withColumn(
            "filter",
            substring("filter", col("_stripe") * stripe_bytes + 1, stripe_bytes),
        )

    def probe_filters(
        key_table: pa.Table, bucket_matches: BucketMatches
    ) -> Iterator[pa.RecordBatch]:
        hashes = key_table["_hash"].to_numpy()
        for batch, buckets in bucket_matches:
            ids_and_bounds = [
                to_contiguous_array(key_table[key_columns[-1]]),
                to_contiguous_array(batch["low"]),
                to_contiguous_array(batch["high"]),
            ]
            ranks = pc.rank(
                pa.concat_arrays(ids_and_bounds), tiebreaker="dense"
            ).to_numpy()
            id_ranks, low_ranks, high_ranks = np.split(
                ranks, [len(key_table), len(key_table) + len(batch)]
            )
            for key_indices, filter_indices in buckets:
                key_indices = key_indices[np.argsort(id_ranks[key_indices])]
                starts, stops = id_ranks[key_indices].searchsorted(
                    low_ranks[filter_indices]
                ), id_ranks[key_indices].searchsorted(
                    high_ranks[filter_indices], "right"
                )
                for row, in_range in (
                    (row, key_indices[start:stop])
                    for row, start, stop in zip(filter_indices, starts, stops)
                    if start < stop
                ):
                    bits = np.frombuffer(batch["filter"][row].as_buffer(), np.uint8)
                    candidate_indices = in_range[
                        _probe_bloom_filter(
                            bits, hashes[in_range], 1 if is_striped else _STRIPES
                        )
                    ]
                    candidate_keys = key_table.select(key_columns).take(
                        candidate_indices
                    )
                    yield from candidate_keys.append_column(
                        "file", pa.repeat(batch["file"][row], len(candidate_indices))
                    ).to_batches()

    schema = lookup_keys.frame.withColumn("file", lit("")).schema
    left = CheckpointedFrame(hashed, lookup_keys.rows, lookup_keys.bytes, {})
    return map_buckets(
        left,
        filters,
        ["_stripe"] * is_striped,
        probe_filters,
        schema,
        right_is_stored=True,
    )


def _bloom_bit_positions(
    hashes: np.ndarray, hash_index: int, filter_bytes: int, num_stripes: int
) -> np.ndarray:
    """Return each key's bit position under the multiplicative hash function selected by ``hash_index``."""
    hashes = hashes.view(np.uint64)
    stripe_bits = np.uint64(8 * filter_bytes // num_stripes)
    mixed_hashes = hashes * np.uint64(
        pow(0x9E3779B97F4A7C15, hash_index + 1, 1 << 64)
    ) >> np.uint64(32)
    return (
        hashes % np.uint64(num_stripes) * stripe_bits
        + (mixed_hashes * stripe_bits >> np.uint64(32))
    ).view(np.int64)


def _build_bloom_filter(hashes: np.ndarray) -> bytes:
    filter_bytes = _STRIPES * (
        _SPARE_STRIPE_BYTES + len(hashes) * _BITS_PER_KEY // 8 // _STRIPES
    )
    bits = np.zeros(8 * filter_bytes, bool)
    for hash_index in range(_BITS_SET):
        bits[_bloom_bit_positions(hashes, hash_index, filter_bytes, _STRIPES)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _probe_bloom_filter(
    bits: np.ndarray, hashes: np.ndarray, num_stripes: int
) -> np.ndarray:
    candidate_indices = np.arange(len(hashes))
    for hash_index in range(_BITS_SET):
        bit_positions = _bloom_bit_positions(
            hashes[candidate_indices], hash_index, len(bits), num_stripes
        )
        candidate_indices = candidate_indices[
            bits[bit_positions >> 3] >> (bit_positions & 7) & 1 == 1
        ]
        if not len(candidate_indices):
            break
    return candidate_indices
