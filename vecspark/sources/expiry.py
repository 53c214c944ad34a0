"""Expire old versions of a store and physically remove deleted records.

Data files containing records that are deleted in every retained version are first rewritten without those records. A
single metadata file then atomically points the retained versions to the new files and expires the other versions.
Files are removed only after that commit, so expiry can be interrupted at any point and safely rerun.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    col,
    collect_set,
    concat,
    count,
    lit,
    regexp_extract,
    sort_array,
    substr,
)

from vecspark.plans.scratch import ScratchDir, scratch
from vecspark.plans.shared import run_concurrently, union_all
from vecspark.sources import files, positions
from vecspark.sources.positions import FILE
from vecspark.sources.snapshots import Draft, Snapshot, oldest_version, publish_expiry
from vecspark.sources.store import TABLE_FOLDERS, Store, records_table


class FreedFileStats(NamedTuple):
    """Counts of the files, records and bytes removed from a collection; ``collection`` is None for other tables."""

    collection: str | None
    files: int
    records: int
    bytes: int


@dataclass(frozen=True)
class ExpiryResult:
    """Summary of an expiry run. ``purged`` counts, per collection, the records no longer in any referenced file.

    ``leftovers`` lists unreferenced files written by an earlier run. The caller is responsible for deleting them.
    """

    kept: range
    purged: dict[str, int]
    freed: list[FreedFileStats]
    leftovers: list[str]


def expire_versions(store: Store, keep: int) -> ExpiryResult:
    """Retain the latest ``keep`` versions with their records unchanged, and remove the files they do not reference.

    Only files written by this process are removed. Adopted and loaded files are never touched, and a copy saved to
    another folder has its own files. Expiry is a write operation, and must not run while readers still use older files.
    """
    if keep < 1:
        raise ValueError(f"At least one version must be kept, got {keep}")
    spark = store.spark
    latest = store.snapshot.version
    oldest = oldest_version(store.spark, store.path)
    versions = range(max(oldest, latest - keep + 1), latest + 1)
    kept = [
        Snapshot.at(spark, store.path, version).draft(same_version=True)
        for version in versions
    ]
    names = sorted({name for snapshot in kept for name in snapshot.properties})
    with scratch(spark) as scratch_dir:
        purged = dict(
            zip(
                names,
                run_concurrently(
                    spark,
                    [
                        partial(_purge_deleted_records, scratch_dir, kept, name)
                        for name in names
                    ],
                ),
            )
        )
    if versions.start > oldest or any(purged.values()):
        publish_expiry(kept)
    return ExpiryResult(
        versions,
        purged,
        *_remove_unreferenced_files(
            store, [Snapshot.at(spark, store.path, version) for version in versions]
        ),
    )


def _purge_deleted_records(
    space: ScratchDir, kept: list[Draft], collection: str
) -> int:
    """Rewrite files to drop records deleted in every retained version that references them; return the record count."""
    table = records_table(collection)
    kept = [snapshot for snapshot in kept if snapshot.parts(table)]
    for snapshot in kept:
        snapshot.settle(table)
    deletion_bitmaps = [
        positions.merged(bitmaps)
        for snapshot in kept
        if (bitmaps := snapshot.bitmaps(table)) is not None
    ]
    if not deletion_bitmaps:
        return 0
    file_versions = union_all(
        _list_data_files(space.spark, s.parts(table)).withColumn(
            "version", lit(s.version)
        )
        for s in kept
    )
    file_versions = file_versions.groupBy(FILE, positions.file_key()).agg(
        sort_array(collect_set("version")).alias("versions")
    )
    intersection_aggs = bit_and("_bits").alias("_bits"), count("*").alias("hiding")
    common_deletes = (
        union_all(deletion_bitmaps)
        .groupBy("_file_key", "_word")
        .agg(*intersection_aggs)
    )
    bitmap_folder = space.new_path()
    purge_bitmaps = common_deletes.join(file_versions, "_file_key").filter(
        "hiding = size(versions) AND _bits != 0"
    )
    purge_bitmaps.orderBy("_file_key").write.parquet(bitmap_folder)
    count_aggs = count("*").alias("words"), F.sum(bit_count("_bits")).alias("records")
    files_to_rewrite = (
        space.spark.read.parquet(bitmap_folder)
        .groupBy(FILE, "versions")
        .agg(*count_aggs)
        .collect()
    )

    files_by_versions = defaultdict(list)
    for file in files_to_rewrite:
        files_by_versions[tuple(file.versions)].append(file)
    for versions, file_group in files_by_versions.items():
        paths = [files.from_uri(file[FILE]) for file in file_group]
        snapshots = [s for s in kept if s.version in versions]
        schema = snapshots[0].schema(table)
        stored_df = positions.with_file_positions(
            space.spark.read.schema(schema).parquet(*paths)
        )
        remaining_df = positions.without(
            stored_df, [bitmap_folder], sum(file.words for file in files_to_rewrite)
        )
        new_part = snapshots[0].write_part(table, remaining_df.select(schema.names))
        for snapshot in snapshots:
            snapshot.swap_files(table, paths, new_part)
            for counter in ("stored", "marked"):
                properties = snapshot.properties[collection]
                properties[counter] = max(
                    0, properties[counter] - sum(file.records for file in file_group)
                )
    return sum(file.records for file in files_to_rewrite)


def _remove_unreferenced_files(
    store: Store, kept: list[Snapshot]
) -> tuple[list[FreedFileStats], list[str]]:
    spark = store.spark
    files_by_collection = defaultdict(list)
    unowned_paths = []
    for file in _find_unreferenced_files(store, kept):
        if files.is_owned_path(file.path):
            files_by_collection[file.collection or None].append(file)
        else:
            unowned_paths.append(file.path)

    def remove_files(collection: str | None, unreferenced: list[Row]) -> FreedFileStats:
        record_paths = [
            file.path
            for file in unreferenced
            if f"/{records_table(collection)}/" in file.path
        ]
        record_count = (
            spark.read.schema("_stamp long").parquet(*record_paths).count()
            if record_paths
            else 0
        )
        files.remove_own(spark, {file.path for file in unreferenced})
        return FreedFileStats(
            collection,
            len(unreferenced),
            record_count,
            sum(file.length for file in unreferenced),
        )

    return (
        run_concurrently(
            spark,
            [partial(remove_files, *entry) for entry in files_by_collection.items()],
        ),
        unowned_paths,
    )


def _find_unreferenced_files(store: Store, kept: list[Snapshot]) -> list[Row]:
    """Find files that no retained version references by path or folder, excluding files of unpublished versions."""
    spark = store.spark
    root = files.qualify_path(store.spark, store.path)
    folders = [
        f"{root}/{name}"
        for name in TABLE_FOLDERS
        if files.exists(spark, f"{root}/{name}")
    ]
    if not (folders and kept):
        return []
    parts = {
        part
        for snapshot in kept
        for table in snapshot.tables
        for part in snapshot.parts(table)
    }
    referenced_df = spark.createDataFrame(
        pa.table(
            {
                "part": pa.array(
                    [files.qualify_path(spark, p) for p in parts], pa.string()
                )
            }
        )
    )

    def extract_from_path(pattern: str) -> Column:
        return regexp_extract(substr("path", lit(len(root) + 1)), pattern, 1)

    candidates_df = _list_data_files(spark, folders).filter(
        extract_from_path(r"/write=v(\d+)-").try_cast("long") <= kept[-1].version
    )
    for join_key in (
        col("path"),
        concat(lit(root), extract_from_path("^(.*/write=v[^/]+)/")),
    ):
        candidates_df = candidates_df.join(
            referenced_df, join_key == col("part"), "left_anti"
        )
    return candidates_df.select(
        "path",
        "length",
        extract_from_path("^/collections/([^/]+)/").alias("collection"),
    ).collect()


def _list_data_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """List the ``FILE``, ``path`` and ``length`` of all data files under ``paths`` without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
    )
    return files_df.select(col("_metadata.file_path").alias(FILE), "path", "length")
