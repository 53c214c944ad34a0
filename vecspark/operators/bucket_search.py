"""The step shared by all searches: find each query's top-k hits among the records in the buckets it probes.

Exact search, cell indexes, forests and filtered search differ only in how they assign queries and records to
buckets. They all use these columns:

* queries: ``query_id`` (unique) and ``query_vector``
* records: ``record_id`` (unique) and ``vector``
* results: ``query_id``, ``rank``, ``record_id`` and ``score``

Ties are always broken by ascending ``record_id``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from vecspark.functions.vectors import INFINITY
from vecspark.operators.best_hits import TopKAccumulator
from vecspark.operators.scope import Scope
from vecspark.operators.space import Space
from vecspark.plans.buckets import (
    PrepartitionedBundles,
    BucketMatches,
    map_buckets,
    explode_bucket_key,
    filter_by_probed_keys,
    scan_buckets,
)
from vecspark.plans.ranking import MAX_WINDOW_LIMIT, top_n_per_group
from vecspark.plans.shared import checkpoint_with_metrics


@dataclass(frozen=True)
class Search:
    """Search configuration. ``carry`` lists record columns that are passed through to the hits to avoid a join.

    ``keeper`` is the factory for the per-task top-k accumulator.
    """

    space: Space
    scope: Scope = Scope()
    carry: tuple[str, ...] = ()
    keeper: Callable[..., TopKAccumulator] = TopKAccumulator

    def prepare(
        self, queries: DataFrame, records: DataFrame, k: int | Column
    ) -> tuple[DataFrame, DataFrame]:
        """Drop queries that cannot have hits, and add ``k`` and an initially infinite cost ``bound`` to the rest."""
        if isinstance(k, int) and k < 0:
            raise ValueError(f"k cannot be negative, got {k}")
        queries, records = self.scope.align(queries, records)
        queries = queries.select(
            "query_id",
            "query_vector",
            lit(k).cast("long").alias("k"),
            lit(INFINITY).alias("bound"),
            *self.scope.query_columns,
        )
        return (
            queries.filter(self.space.usable("query_vector") & (col("k") > 0)),
            records,
        )

    def scan(self, queries: DataFrame, records: DataFrame, *keys: str) -> DataFrame:
        """Return unranked hits for a query set known to be small, in one pass over the records with no shuffle.

        A query is compared only with records that match on ``keys``. The query's last key may be an array.
        """
        schema = self._hit_schema(queries.schema, records.schema)
        records = self.needed(records, *keys)
        return scan_buckets(
            queries.toArrow(),
            records,
            [*self.scope.same, *keys],
            self._best_hits,
            schema,
        )

    def in_bundles(
        self, probes: DataFrame, records: PrepartitionedBundles
    ) -> DataFrame:
        """Return unranked hits. ``probes`` has one row per query and record bundle, listing the buckets to probe."""
        return records.meet(
            probes,
            self._best_hits,
            self._hit_schema(probes.schema, records.right.schema),
        )

    def in_buckets(
        self, probes: DataFrame, records: DataFrame, key: str, thinned: bool = False
    ) -> DataFrame:
        """Return unranked hits. ``probes`` has one row per query and probed bucket, identified by ``key``.

        A record's ``key`` may be an array of buckets. Set ``thinned`` if the records are already checkpointed and
        pruned of redundant duplicates.
        """
        schema = self._hit_schema(probes.schema, records.schema)
        checkpoint = checkpoint_with_metrics(probes, largest_k=F.max("k"))
        records = self.needed(records, key)
        join_keys = [*self.scope.same, key]
        if not (checkpoint.is_small or thinned):
            probed_records = filter_by_probed_keys(
                explode_bucket_key(records, join_keys), checkpoint.frame, join_keys
            )
            records = self.without_spare_copies(
                probed_records, checkpoint.metrics["largest_k"], key
            )
        return map_buckets(
            checkpoint, records, join_keys, self._best_hits, schema, thinned
        )

    def ranked(self, hits: DataFrame, k: int, exclude_self: bool = False) -> DataFrame:
        """Merge unranked hits into each query's ranked top ``k`` results."""
        if exclude_self:
            hits = hits.filter(col("query_id") != col("record_id"))
        top_hits = top_n_per_group(hits, ["query_id"], ["cost", "record_id"], k)
        return top_hits.select(
            "query_id",
            "rank",
            "record_id",
            self.space.score(col("cost")).alias("score"),
            *self.carry,
        )

    def without_spare_copies(self, records: DataFrame, k: int, *keys: str) -> DataFrame:
        """Keep the ``k`` lowest ids among records with the same point, scope and keys; the rest can never be hits."""
        if k > MAX_WINDOW_LIMIT:
            return records
        keyed = records.withColumn("_point", self.space.identity("vector"))
        dedup_keys = ["_point", *self.scope.record_columns, *keys]
        return top_n_per_group(keyed, dedup_keys, ["record_id"], k).drop(
            "_point", "rank"
        )

    def needed(self, records: DataFrame, *keys: str) -> DataFrame:
        """Select only the record columns that this search reads."""
        return records.select(
            *dict.fromkeys(
                ["record_id", "vector", *self.scope.record_columns, *self.carry, *keys]
            )
        )

    def _hit_schema(self, queries: StructType, records: StructType) -> StructType:
        record_fields = [records[name] for name in ("record_id", *self.carry)]
        fields = [
            queries["query_id"],
            queries["k"],
            StructField("cost", DoubleType()),
            *record_fields,
        ]
        return StructType([StructField(field.name, field.dataType) for field in fields])

    def _best_hits(
        self, queries: pa.Table, bucket_matches: BucketMatches
    ) -> Iterator[pa.RecordBatch]:
        accumulator = self.keeper(queries, self.space, self.scope, self.carry)
        for records, buckets in bucket_matches:
            yield from accumulator.update(records, buckets)
        yield from accumulator.flush()
