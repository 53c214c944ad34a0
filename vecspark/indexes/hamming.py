"""Exact Hamming search over sign codes using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each code is split into m substrings and indexed in one table per substring. If no substring is within r bits of the
query's, the codes differ in at least m(r + 1) bits. A search therefore probes the substrings at an increasing radius,
and a query is complete once its last hit is closer than any code not yet seen.

Substrings are roughly long enough to distinguish the codes. Their high bits form the bucket key used to store and
join the tables, and their low bits are looked up within each task. Duplicate codes are indexed and queried only once.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from vecspark.functions.matrices import (
    ArrowColumn,
    group_positions_by_value,
    rank_within_runs,
    iter_row_blocks,
    to_byte_matrix,
)
from vecspark.indexes.codecs import SignCodec
from vecspark.indexes.stored import StoredIndex, select_indexable_records
from vecspark.operators.space import Space
from vecspark.plans.buckets import BucketMatches, map_buckets
from vecspark.plans.ranking import top_n_per_group
from vecspark.plans.shared import (
    CheckpointedFrame,
    checkpoint,
    empty_dataframe,
    checkpoint_with_metrics,
    union_all,
)
from vecspark.plans.skew import broadcast_or_salted_join
from vecspark.sources.snapshots import STAMP, Draft, WriteId, with_stamp

LOW_BITS = 12
_MAX_HIGH_BITS = 22

# Sentinel for the number of bits to flip: compare every code in the bucket.
_ALL = -1

# The substring layout is recomputed once the number of codes has grown or shrunk by this factor.
_MAX_DRIFT = 4


class HammingIndex(StoredIndex):
    """Stores the ``records`` with their ``code`` and the substring ``tables`` of the distinct codes, but no vectors."""

    @classmethod
    def build(cls, records: DataFrame, space: Space, path: str) -> HammingIndex:
        draft = cls._start(records.sparkSession, path, space)
        draft.replace(
            "records", with_stamp(_encode_records(records, space), draft.version)
        )
        _write_substring_tables(draft, space.dim)
        return cls(draft.publish())

    def update(
        self,
        added: DataFrame | None = None,
        deleted_ids: DataFrame | None = None,
        write_id: WriteId | None = None,
    ) -> HammingIndex:
        """Publish a version with the deletes and inserts applied. Added records must have new or deleted ids.

        The tables are updated only for codes that are added, removed or get a different minimum id. They are rebuilt
        once most records are tombstoned, or the number of codes requires a different substring length.
        """
        if self.snapshot.has_applied(write_id):
            return self
        draft = self.snapshot.draft()
        before = self.records()
        changes = [before.limit(0)]
        if deleted_ids is not None:
            ids = checkpoint_with_metrics(deleted_ids.toDF("record_id").distinct())
            changes.append(
                checkpoint(before.join(ids.for_join(), "record_id", "left_semi"))
            )
            draft.mark("records", changes[-1].select("record_id"), draft.version)
        if added is not None:
            changes.append(checkpoint(_encode_records(added, self.space)))
            draft.append("records", with_stamp(changes[-1], draft.version))

        affected_codes = checkpoint_with_metrics(
            union_all(changes).select("code").distinct()
        )
        after = draft.unmarked("records")
        old, new = (
            checkpoint_with_metrics(
                _min_id_per_code(
                    df.join(affected_codes.for_join(), "code", "left_semi")
                )
            )
            for df in (before, after)
        )
        draft.properties["codes"] += new.rows - old.rows
        drift = (draft.properties["codes"] + 1) / (draft.properties["laid_out_for"] + 1)
        tombstone_count = draft.notes("records").get("marks", 0)
        if not 1 / _MAX_DRIFT <= drift <= _MAX_DRIFT or (
            tombstone_count > draft.properties["codes"]
            and tombstone_count > after.count()
        ):
            draft.replace("records", after)
            _write_substring_tables(draft, self.space.dim)
        else:
            draft.mark(
                "tables", old.frame.subtract(new.frame).select("code"), draft.version
            )
            draft.append(
                "tables",
                _build_table_entries(draft, checkpoint(new.frame.subtract(old.frame))),
                sorted_by="bucket",
            )
        return HammingIndex(draft.publish(write_id))

    def records(self) -> DataFrame:
        """Return each ``record_id`` with its ``code``."""
        return self.snapshot.unmarked("records").drop(STAMP)

    @property
    def distinct_codes(self) -> int:
        return self.snapshot.properties["codes"]

    def search(
        self,
        queries: DataFrame,
        k: int,
        on_pass: Callable[[int], object] = lambda pairs: None,
    ) -> DataFrame:
        """Return each valid query's ``k`` nearest records, scored by the Hamming distance between their codes.

        ``on_pass`` is called with the number of pairs of distinct codes compared at each radius.
        """
        return self._search(self._coded_queries(queries), k, on_pass)

    def within(
        self,
        queries: DataFrame,
        bits: int,
        on_pass: Callable[[int], object] = lambda pairs: None,
    ) -> DataFrame:
        """Return ``query_id``, ``record_id`` and ``score`` for records within Hamming distance ``bits`` of a valid query."""
        if bits < 0:
            raise ValueError(
                f"A number of differing bits cannot be negative, got {bits}"
            )
        encoded_queries, radii = self._coded_queries(queries), range(
            min(bits, self.space.dim) // self._layout.tables + 1
        )
        pending = checkpoint_with_metrics(
            encoded_queries.selectExpr("code AS asked", f"{bits}L AS bound").distinct()
        )
        if sum(map(self._layout.lookups, radii)) > self.distinct_codes:
            radii = [_ALL]
        hits = union_all(
            self._codes_at(radius, pending, sys.maxsize, on_pass) for radius in radii
        )
        code_pairs = checkpoint_with_metrics(
            hits.select("asked", "code", "score").distinct()
        )
        query_hits = checkpoint_with_metrics(
            broadcast_or_salted_join(
                encoded_queries.toDF("query_id", "asked"), code_pairs, ["asked"]
            ).drop("asked")
        )
        return broadcast_or_salted_join(self.records(), query_hits, ["code"]).select(
            "query_id", "record_id", "score"
        )

    def neighbours(
        self, k: int, on_pass: Callable[[int], object] = lambda pairs: None
    ) -> DataFrame:
        """Run ``search`` with each record as a query, excluding self-matches."""
        hits = self._search(self.records().toDF("query_id", "code"), k + 1, on_pass)
        non_self_hits = hits.filter("query_id != record_id").drop("rank")
        return top_n_per_group(
            non_self_hits, ["query_id"], ["score", "record_id"], k
        ).select(hits.columns)

    @property
    def _layout(self) -> _SubstringLayout:
        return _SubstringLayout(*self.snapshot.properties["layout"])

    @property
    def _hit_schema(self) -> StructType:
        hits = self.records().selectExpr(
            "code AS asked", "code", "record_id", "0L score", "0L compared"
        )
        return hits.schema.toNullable()

    def _coded_queries(self, queries: DataFrame) -> DataFrame:
        valid_queries = queries.filter(self.space.usable("query_vector"))
        return checkpoint(
            valid_queries.select("query_id", _sign_code(self.space, "query_vector"))
        )

    def _search(
        self, encoded_queries: DataFrame, k: int, on_pass: Callable[[int], object]
    ) -> DataFrame:
        """Return the top ``k`` records, which are always among the ``k`` lowest ids of each of the top ``k`` codes."""
        if k < 1:
            raise ValueError(f"At least one hit must be asked for, got {k}")
        code_hits = self._nearest_codes(
            encoded_queries.selectExpr("code AS asked").distinct(), k, on_pass
        ).drop("record_id", "rank")
        matched_codes = checkpoint_with_metrics(code_hits.select("code").distinct())
        matched_records = self.records().join(
            matched_codes.for_join(), "code", "left_semi"
        )
        lowest_ids = checkpoint_with_metrics(
            top_n_per_group(matched_records, ["code"], ["record_id"], k).drop("rank")
        )
        hits = (
            broadcast_or_salted_join(code_hits, lowest_ids, ["code"])
            .drop("code")
            .withColumnRenamed("asked", "code")
        )
        top_hits = checkpoint_with_metrics(
            top_n_per_group(hits, ["code"], ["score", "record_id"], k)
        )
        return broadcast_or_salted_join(encoded_queries, top_hits, ["code"]).select(
            "query_id", "rank", "record_id", "score"
        )

    def _nearest_codes(
        self, query_codes: DataFrame, k: int, on_pass: Callable[[int], object]
    ) -> DataFrame:
        layout = self._layout
        pending = checkpoint_with_metrics(
            query_codes.withColumn("bound", lit(layout.bits).cast("long"))
        )
        top_hits = empty_dataframe(query_codes.sparkSession, self._hit_schema).drop(
            "compared"
        )
        for radius in count():
            if not pending.rows:
                return top_hits
            # Fall back to a full scan when an outlier query would probe more substrings than there are codes.
            use_full_scan = (
                layout.lookups(radius) > self.distinct_codes or self.distinct_codes <= k
            )
            merged_hits = self._codes_at(
                _ALL if use_full_scan else radius, pending, k, on_pass
            ).unionByName(top_hits.drop("rank"))
            top_hits = checkpoint(
                top_n_per_group(
                    merged_hits.distinct(), ["asked"], ["score", "record_id"], k
                )
            )
            if use_full_scan:
                return top_hits
            kth_scores = top_hits.filter(col("rank") == k).select("asked", "score")
            bounds = pending.frame.join(kth_scores, "asked", "left").selectExpr(
                "asked", "coalesce(score, bound) AS bound"
            )
            pending = checkpoint_with_metrics(
                bounds.filter(col("bound") >= (radius + 1) * layout.tables)
            )

    def _codes_at(
        self,
        radius: int,
        pending: CheckpointedFrame,
        k: int,
        on_pass: Callable[[int], object],
    ) -> DataFrame:
        """Return codes within a query's ``bound`` that have a substring at this radius, including at least the top ``k``."""
        probes = checkpoint_with_metrics(
            pending.frame.mapInArrow(
                partial(self._layout.visits, radius), _VISIT_SCHEMA
            )
        )
        tables = self.snapshot.unmarked("tables").drop(STAMP)
        find_top_hits = partial(self._layout.best_hits, k)
        hits = map_buckets(
            probes,
            tables,
            ["bucket"],
            find_top_hits,
            self._hit_schema,
            right_is_stored=True,
        )
        hits = checkpoint_with_metrics(hits, compared=F.sum("compared"))
        on_pass(hits.metrics["compared"] or 0)
        return hits.frame.dropna(subset="asked").drop("compared")


def _encode_records(records: DataFrame, space: Space) -> DataFrame:
    return select_indexable_records(records, space).select(
        "record_id", _sign_code(space, "vector")
    )


def _min_id_per_code(encoded_records: DataFrame) -> DataFrame:
    return encoded_records.groupBy("code").agg(F.min("record_id").alias("record_id"))


def _write_substring_tables(draft: Draft, bits: int) -> None:
    """Choose the substring layout for the pending snapshot's records and index all their distinct codes."""
    distinct_codes = checkpoint_with_metrics(
        _min_id_per_code(draft.unmarked("records"))
    )
    num_tables = math.ceil(
        bits / min(max(1, distinct_codes.rows.bit_length()), LOW_BITS + _MAX_HIGH_BITS)
    )
    draft.properties |= {
        "codes": distinct_codes.rows,
        "laid_out_for": distinct_codes.rows,
        "layout": [bits, num_tables, LOW_BITS],
    }
    draft.replace("tables", _build_table_entries(draft, distinct_codes.frame))


def _build_table_entries(draft: Draft, distinct_codes: DataFrame) -> DataFrame:
    schema = distinct_codes.selectExpr("*", "0L AS bucket", "0L AS low").schema
    entries = distinct_codes.mapInArrow(
        _SubstringLayout(*draft.properties["layout"]).entries, schema
    )
    return with_stamp(entries.orderBy("bucket", "code"), draft.version)


_VISIT_SCHEMA = "asked binary, bound long, bucket long, low long, flips long"


@dataclass(frozen=True)
class _SubstringLayout:
    """The split of ``bits``-bit codes across ``tables``, with the executor-side logic to index and probe them."""

    bits: int
    tables: int
    low_bits: int

    @property
    def lengths(self) -> list[int]:
        return [
            len(substring)
            for substring in np.array_split(range(self.bits), self.tables)
        ]

    def lookups(self, radius: int) -> int:
        return sum(math.comb(length, radius) for length in self.lengths)

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buckets, low_keys in self._keys(batch["code"]):
                yield batch.append_column("bucket", pa.array(buckets)).append_column(
                    "low", pa.array(low_keys)
                )

    def visits(
        self, radius: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's buckets to probe, with the number of low bits to flip to reach exactly this radius.

        A code first seen in table t at radius r differs in at least mr + t bits, so the table is skipped for queries
        with a smaller bound.
        """
        for batch in batches:
            for table, (buckets, low_keys) in enumerate(
                self._keys(batch["asked"])[: 1 if radius == _ALL else None]
            ):
                high_bits = max(0, self.lengths[table] - self.low_bits)
                query_idx = np.flatnonzero(
                    batch["bound"].to_numpy() >= radius * self.tables + table
                )
                high_flip_counts = range(
                    max(0, radius - self.low_bits), min(radius, high_bits) + 1
                )
                for high_flips, low_flips in (
                    [(_ALL, _ALL)]
                    if radius == _ALL
                    else [(n, radius - n) for n in high_flip_counts]
                ):
                    masks = _generate_flip_masks(high_bits, high_flips)
                    for block in iter_row_blocks(len(query_idx), 8 * len(masks)):
                        row_idx = np.repeat(query_idx[block], len(masks))
                        probe_columns = (
                            (buckets[query_idx[block], None] ^ masks).ravel(),
                            low_keys[row_idx],
                            np.full(len(row_idx), low_flips),
                        )
                        columns = [*batch.take(row_idx).columns, *probe_columns]
                        yield pa.record_batch(
                            columns, [*batch.column_names, "bucket", "low", "flips"]
                        )

    def best_hits(
        self, k: int, probes: pa.Table, bucket_matches: BucketMatches
    ) -> Iterator[pa.RecordBatch]:
        """Yield each probe's top hits per batch, plus a metrics-only row with the number of pairs ``compared``."""
        query_codes = self._bytes(probes["asked"])
        bounds = probes["bound"].to_numpy()
        for entries, buckets in bucket_matches:
            codes = self._bytes(entries["code"])
            id_ranks = pc.rank(entries["record_id"]).to_numpy()
            hits = [np.empty((3, 0), np.int64)]
            num_compared = 0
            for probe_idx, entry_idx in (
                pair
                for bucket in buckets
                for pair in self._pairs(probes, entries, *bucket)
            ):
                num_compared += len(probe_idx)
                scores = np.bitwise_count(
                    query_codes[probe_idx] ^ codes[entry_idx]
                ).sum(axis=1, dtype=np.int64)
                hit_idx = np.flatnonzero(scores <= bounds[probe_idx])
                hit_idx = hit_idx[
                    np.lexsort(
                        (
                            id_ranks[entry_idx[hit_idx]],
                            scores[hit_idx],
                            probe_idx[hit_idx],
                        )
                    )
                ]
                hit_idx = hit_idx[rank_within_runs(probe_idx[hit_idx]) < k]
                hits.append(
                    np.stack([probe_idx[hit_idx], entry_idx[hit_idx], scores[hit_idx]])
                )
            probe_idx, entry_idx, scores = np.hstack(hits)
            matched_entries = (
                entries.select(["code", "record_id"])
                .take(entry_idx)
                .append_column("score", pa.array(scores))
            )
            parts = matched_entries.add_column(
                0, "asked", probes["asked"].take(probe_idx)
            ), pa.table({"compared": [num_compared]})
            yield from pa.concat_tables(parts, promote_options="default").to_batches()

    def _pairs(
        self,
        probes: pa.Table,
        entries: pa.Table,
        probe_idx: np.ndarray,
        entry_idx: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a bucket's (probe, entry) index pairs whose low bits differ in exactly the probe's ``flips`` positions."""
        bucket_probes = probes.select(["bucket", "low", "flips"]).take(probe_idx)
        low_bits = min(
            self.low_bits,
            self.lengths[bucket_probes["bucket"][0].as_py() >> _MAX_HIGH_BITS],
        )
        probe_keys = bucket_probes["low"].to_numpy()
        entry_keys = entries["low"].take(entry_idx).to_numpy()
        entry_idx = entry_idx[np.argsort(entry_keys)]
        key_counts = np.bincount(entry_keys, minlength=1 << low_bits)
        end_offsets = np.cumsum(key_counts)
        for num_flips, group_idx in group_positions_by_value(
            bucket_probes["flips"].to_numpy()
        ):
            masks = _generate_flip_masks(low_bits, num_flips)
            for block in iter_row_blocks(len(group_idx), len(masks) + len(entry_idx)):
                lookup_keys = (probe_keys[group_idx[block], None] ^ masks).ravel()
                match_counts = key_counts[lookup_keys]
                positions = np.arange(match_counts.sum()) + np.repeat(
                    end_offsets[lookup_keys] - np.cumsum(match_counts), match_counts
                )
                yield np.repeat(
                    np.repeat(probe_idx[group_idx[block]], len(masks)), match_counts
                ), entry_idx[positions]

    def _bytes(self, codes: ArrowColumn) -> np.ndarray:
        return to_byte_matrix(codes, (self.bits + 7) // 8)

    def _keys(self, codes: ArrowColumn) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the bucket keys and low bits of the codes for each table."""
        substrings = np.array_split(
            np.unpackbits(self._bytes(codes), axis=1, count=self.bits),
            self.tables,
            axis=1,
        )
        key_parts = [
            np.divmod(
                substring @ (1 << np.arange(substring.shape[1])), 1 << self.low_bits
            )
            for substring in substrings
        ]
        return [
            (table << _MAX_HIGH_BITS | high, low)
            for table, (high, low) in enumerate(key_parts)
        ]


def _generate_flip_masks(bits: int, num_flips: int) -> np.ndarray:
    """Return all ``bits``-bit masks with exactly ``num_flips`` bits set, or every mask for ``_ALL``."""
    masks = np.arange(1 << bits)
    return masks if num_flips == _ALL else masks[np.bitwise_count(masks) == num_flips]


def _sign_code(space: Space, vector: str) -> Column:
    return SignCodec(space.dim).encoded(space, vector).alias("code")
