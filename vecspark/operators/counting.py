"""Count the records in each query's scope without a cross join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from vecspark.functions.matrices import iter_row_blocks, to_contiguous_array
from vecspark.operators.scope import Bound, Scope, compute_range_mask
from vecspark.operators.slabs import RangeBins
from vecspark.plans.buckets import BucketMatches, map_buckets
from vecspark.plans.shared import checkpoint_with_metrics

# Up to this many queries, each is compared directly with all distinct values in its group.
MAX_DIRECT_QUERIES = 16_384


def count_in_scope(queries: DataFrame, records: DataFrame, scope: Scope) -> DataFrame:
    """Return ``query_id`` and ``matches`` for each query with at least one record in scope.

    Records are pre-aggregated into weighted distinct values, so a hot value takes only one row.
    """
    queries, records = scope.align(queries, records)
    checkpointed = checkpoint_with_metrics(
        queries.select("query_id", *scope.query_columns)
    )
    value_counts = records.groupBy(*scope.record_columns).agg(
        count("*").alias("_weight")
    )
    if checkpointed.rows > MAX_DIRECT_QUERIES and scope.bounds:
        probes, value_counts, scope = _rewrite_with_range_bins(
            checkpointed.frame, value_counts, scope
        )
        checkpointed = checkpoint_with_metrics(probes)

    def count_matches(
        query_table: pa.Table, bucket_matches: BucketMatches
    ) -> Iterator[pa.RecordBatch]:
        matches = np.zeros(query_table.num_rows, np.int64)
        for values, buckets in bucket_matches:
            ranges = scope.ranges(query_table, values)
            weights = values["_weight"].to_numpy()
            for query_rows, value_rows in buckets:
                for block in iter_row_blocks(len(query_rows), len(value_rows)):
                    matches[query_rows[block]] += (
                        compute_range_mask(ranges, query_rows[block], value_rows)
                        @ weights[value_rows]
                    )
        yield pa.record_batch(
            [to_contiguous_array(query_table["query_id"]), matches],
            ["query_id", "matches"],
        ).filter(matches > 0)

    schema = checkpointed.frame.selectExpr("query_id", "0L AS matches").schema
    partial_counts = map_buckets(
        checkpointed, value_counts, scope.same, count_matches, schema
    )
    return partial_counts.groupBy("query_id").agg(F.sum("matches").alias("matches"))


def _rewrite_with_range_bins(
    queries: DataFrame, value_counts: DataFrame, scope: Scope
) -> tuple[DataFrame, DataFrame, Scope]:
    """Rewrite the count so that a query is compared with individual values only in its boundary bins.

    Bounded fields are processed in order. A matching record is counted by value at the first field whose bin
    contains an endpoint of the query's range, in the bucket (``_step`` = that field, ``_edge`` = that bin). If all
    its bins lie strictly inside the ranges, it is counted in a final step from the grid of per-bin totals.
    In each step, earlier fields are compared by bin only.
    """
    values = checkpoint_with_metrics(value_counts)
    fields = scope.bounded_fields
    step = col("_step")
    bins = RangeBins.sampled(
        values.frame,
        scope.record_columns,
        values.rows,
        scope,
        math.ceil(2 * math.cbrt(values.rows)),
    )
    value_counts = values.frame
    interior_bucket = _bucket_key(len(fields), lit(0))
    record_buckets = [interior_bucket]
    record_columns = {}
    query_buckets = [interior_bucket]
    query_columns = {}
    bounds = []
    for field_index, field in enumerate(fields):
        bin_column = f"_{field}_slab"
        value_counts = value_counts.withColumn(bin_column, bins.number(field, field))
        record_buckets.append(_bucket_key(field_index, col(bin_column)))
        record_columns[field] = when(step <= field_index, col(field))
        record_columns[bin_column] = when(step > field_index, col(bin_column))
        for bound_index, bound in enumerate(scope.bounds_on(field)):
            endpoint = f"_{field}_end_{bound_index}"
            endpoint_bin = f"{bin_column}_end_{bound_index}"
            queries = queries.withColumn(
                endpoint_bin, bins.number(field, bound.operand)
            )
            query_buckets.append(_bucket_key(field_index, col(endpoint_bin)))
            query_columns[endpoint] = when(step <= field_index, col(bound.operand))
            query_columns[endpoint_bin] = when(step > field_index, col(endpoint_bin))
            bounds.append(Bound(field, bound.op, endpoint, optional=True))
            bounds.append(
                Bound(
                    bin_column,
                    "gt" if bound.is_lower else "lt",
                    endpoint_bin,
                    optional=True,
                )
            )

    scope = Scope((*scope.same, "_step", "_edge"), tuple(bounds))
    grouped = _explode_buckets(value_counts, record_buckets, record_columns).groupBy(
        *scope.record_columns
    )
    probes = _explode_buckets(queries, query_buckets, query_columns).select(
        "query_id", *scope.query_columns
    )
    return probes, grouped.agg(F.sum("_weight").alias("_weight")), scope


def _bucket_key(step: int, bin_index: Column) -> Column:
    return struct(lit(step).alias("_step"), bin_index.cast("long").alias("_edge"))


def _explode_buckets(
    df: DataFrame, buckets: list[Column], columns: dict[str, Column]
) -> DataFrame:
    exploded = df.select("*", inline(array_distinct(array(*buckets))))
    return exploded.filter(col("_edge").isNotNull()).withColumns(columns)
