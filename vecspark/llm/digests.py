"""Compute checksums of arbitrarily large sets of ids."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_list, expr, sha2, sort_array

from vecspark.plans.groups import GroupedTable
from vecspark.plans.ranking import add_row_numbers
from vecspark.plans.scratch import ScratchDir

# Maximum number of ids collected into a single list.
IDS_PER_RUN = 4096


def compute_id_digests(
    space: ScratchDir, df: DataFrame, key: str, id_column: str
) -> DataFrame:
    """Return ``sha256`` per ``key``: the hex digest of its comma-separated decimal ids in ascending order.

    The ids of a large group are sorted and serialized in parallel. Hashing is sequential, so the sorted runs are
    then streamed through a single task, which holds one batch in memory at a time.
    """
    joined_ids = array_join(
        sort_array(collect_list(id_column)).cast("array<string>"), ","
    )
    digest = sha2(joined_ids, 256).alias("sha256")
    large_groups = GroupedTable.of(space, df, key, having=col("members") > IDS_PER_RUN)
    if not large_groups.table.rows:
        return df.groupBy(key).agg(digest)
    df = large_groups.join(df, id_column, how="left")
    small_group_digests = df.filter("members IS NULL").groupBy(key).agg(digest)
    numbered, _ = add_row_numbers(
        df.filter("members IS NOT NULL"), [key, id_column], "_number"
    )
    runs = numbered.groupBy(key, expr(f"_number div {IDS_PER_RUN}").alias("_run")).agg(
        joined_ids.alias("_ids")
    )

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(batch[key], batch["_ids"]))
        for key_value, group_runs in groupby(pairs, itemgetter(0)):
            hasher = hashlib.sha256()
            for i, (_, ids) in enumerate(group_runs):
                hasher.update((b"," if i else b"") + ids.as_buffer())
            yield pa.record_batch(
                {key: pa.array([key_value]), "sha256": [hasher.hexdigest()]}
            )

    return small_group_digests.union(
        runs.repartition(key)
        .sortWithinPartitions(key, "_run")
        .mapInArrow(hash_runs, small_group_digests.schema)
    )
