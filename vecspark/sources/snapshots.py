"""Versioned snapshots of a folder of Parquet tables, with atomic multi-table commits.

Spark writes every change to new subfolders. Each version is a small JSON manifest listing the subfolders of each
table; until it exists, readers see the previous version. Files are immutable and only removed by snapshot expiration.

Deletes are written as tombstones (``marks``), so their cost is proportional to the number of deleted rows. Rows and
tombstones carry a sequence number (``STAMP``), and a tombstone deletes rows with the same key and a lower stamp.
Readers apply *pending* tombstones with a broadcast join. Before these grow too large to broadcast, the writer
materializes them (``settle``) as deletion bitmaps, which record the positions of the deleted rows.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from copy import deepcopy
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit
from pyspark.sql.types import StructType

from vecspark.plans.shared import (
    fits_broadcast,
    empty_dataframe,
    checkpoint_with_metrics,
)
from vecspark.sources import files, positions

_log = logging.getLogger(__name__)

STAMP = "_stamp"

# Merge this many appended folders of one level into one folder of the next, to limit folder counts when streaming.
MERGED_AT_ONCE = 16


class ExpiredVersionError(LookupError):
    """The requested version has expired, and its files may have been deleted."""


class WriteId(NamedTuple):
    """Idempotency key for a write. Batch numbers must increase for each writer."""

    writer: str
    batch: int = 0


@dataclass
class Snapshot:
    """One version of the tables in a folder. Version 0 is the empty folder."""

    spark: SparkSession
    path: str
    version: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    properties: dict = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, path: str) -> Snapshot:
        return cls.at(
            spark, path, _find_last_file_number(spark, partial(_version_file, path))
        )

    @classmethod
    def at(cls, spark: SparkSession, path: str, version: int) -> Snapshot:
        if not version:
            return cls(spark, path)
        retained = _read_retained_manifests(spark, path)
        if version < min(retained, default=1):
            raise ExpiredVersionError(
                f"Version {version} of {path} has expired; the oldest is {min(retained)}"
            )
        return cls(
            spark,
            path,
            version,
            **(
                retained.get(version)
                or files.read_json(spark, _version_file(path, version))
            ),
        )

    def has_applied(self, write_id: WriteId | None) -> bool:
        return (
            write_id is not None
            and self.applied.get(write_id.writer, -1) >= write_id.batch
        )

    def parts(self, name: str) -> list[str]:
        """Return a table's data paths, or an empty list if the table does not exist."""
        table = self.tables.get(name, {})
        return [
            *table.get("adopted", []),
            *(f"{self.path}/{part}" for part in table.get("parts", [])),
        ]

    def schema(self, name: str) -> StructType:
        if name not in self.tables:
            raise LookupError(f"There is no table {name} in {self.path}")
        return StructType.fromJson(self.tables[name]["schema"])

    def notes(self, name: str) -> dict:
        """Return metadata about a table's current files, such as the tombstone count (``marks``)."""
        return self.tables[name].setdefault("notes", {})

    def read(
        self, name: str, parts: Sequence[str] | None = None, located: bool = False
    ) -> DataFrame:
        """Read a table, or only the folders or files in ``parts``, with deletion bitmaps applied.

        Set ``located`` to include each row's file and position; see ``positions.with_file_positions``.
        """
        schema = self.schema(name)
        parts = self.parts(name) if parts is None else parts
        if located:
            schema = schema.add(positions.FILE, "string").add(
                positions.POSITION, "long"
            )
        if not parts:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(self.schema(name))
        if self.tables[name].get("partition_by"):
            reader = reader.option("basePath", f"{self.path}/{name}")
        rows = reader.parquet(*parts)
        num_bitmap_words = self.notes(name).get("bitmap_words")
        if located or num_bitmap_words:
            rows = positions.with_file_positions(rows)
        if num_bitmap_words:
            rows = positions.without(
                rows, self.parts(_bitmaps_table(name)), num_bitmap_words
            )
        return rows.select(*schema.names)

    def marks(self, name: str) -> DataFrame | None:
        """Return the key and stamp of all of a table's tombstones, pending or materialized, or None if it has none."""
        return (
            self.read(_tombstones_table(name))
            if _tombstones_table(name) in self.tables
            else None
        )

    def bitmaps(self, name: str) -> DataFrame | None:
        return (
            self.read(_bitmaps_table(name))
            if self.notes(name).get("bitmap_words")
            else None
        )

    def unmarked(self, name: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the live rows, applying both deletion bitmaps and pending tombstones."""
        rows = self.read(name, parts)
        pending = self._pending_marks(name)
        return (
            rows
            if pending is None
            else rows.join(*_prepare_tombstone_join(pending), "left_anti")
        )

    def _pending_marks(self, name: str) -> DataFrame | None:
        if _tombstones_table(name) not in self.tables or not (
            pending_bytes := self.notes(name).get("pending_bytes", math.inf)
        ):
            return None
        pending = self.marks(name).filter(
            col(STAMP) >= self.notes(name).get("pending_from", 0)
        )
        return broadcast(pending) if fits_broadcast(pending_bytes) else pending

    def draft(self, same_version: bool = False) -> Draft:
        """Create a draft of the next version. Expiration uses ``same_version`` to replace this version's files."""
        state = deepcopy([self.tables, self.properties, self.applied])
        return Draft(self.spark, self.path, self.version + (not same_version), *state)


class Draft(Snapshot):
    """An uncommitted draft of the next version. Different tables may be written from different threads."""

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        sorted_by: str | None = None,
    ) -> None:
        """Append rows to a table. If ``sorted_by`` is set, merged folders are sorted by that column."""
        new_entry = self._write(name, rows, partition_by)
        existing_entry = self.tables.get(name, {})
        parts, level = [*existing_entry.get("parts", []), *new_entry["parts"]], 0
        self.tables[name] = {**new_entry, **existing_entry, "parts": parts}
        # Never merge the first folder, as it usually holds the bulk of the table.
        while len(parts) > MERGED_AT_ONCE and all(
            part.endswith(f"-{level}") for part in parts[-MERGED_AT_ONCE:]
        ):
            level += 1
            recent_rows = self.read(name, self.parts(name)[-MERGED_AT_ONCE:])
            merged = (
                recent_rows.orderBy(sorted_by)
                if sorted_by
                else recent_rows.hint("rebalance", *filter(None, [partition_by]))
            )
            parts[-MERGED_AT_ONCE:] = [
                self.write_part(name, merged, partition_by, level)
            ]

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Overwrite a table with ``rows`` and clear its tombstones and deletion bitmaps."""
        new_entry = self._write(name, rows, partition_by)
        self.drop(name)
        self.tables[name] = new_entry

    def drop(self, *names: str) -> None:
        for name in names:
            for table in (name, _tombstones_table(name), _bitmaps_table(name)):
                self.tables.pop(table, None)

    def mark(self, name: str, keys: DataFrame, stamp: int) -> int:
        """Tombstone the rows older than ``stamp`` that match the single-column ``keys``; return the tombstone count."""
        key_field = self.schema(name)[keys.columns[0]]
        metadata = self.notes(name)
        tombstones = with_stamp(
            keys.select(col(key_field.name).cast(key_field.dataType)), stamp
        )
        pending_bytes = (
            metadata.get("pending_bytes", math.inf)
            if _tombstones_table(name) in self.tables
            else 0
        )
        written = checkpoint_with_metrics(
            tombstones, partial(self.append, _tombstones_table(name))
        )
        # Pending and materialized tombstones are distinguished by stamp, so they cannot share one.
        stamp_is_materialized = not pending_bytes and metadata.get("last_mark") == stamp
        if not pending_bytes:
            metadata["pending_from"] = stamp
        if written.rows:
            metadata["last_mark"] = stamp
        metadata |= {
            "pending_bytes": pending_bytes + written.bytes,
            "marks": metadata.get("marks", 0) + written.rows,
        }
        if stamp_is_materialized or not fits_broadcast(metadata["pending_bytes"]):
            self.settle(name)
        return written.rows

    def settle(self, name: str) -> None:
        """Materialize pending tombstones as deletion bitmaps, scanning only the table's keys and stamps."""
        if (pending := self._pending_marks(name)) is not None:
            self._note_positions(name, self.parts(name), pending)
            self.notes(name)["pending_bytes"] = 0

    def swap_files(self, name: str, paths: Sequence[str], part: str) -> None:
        """Replace files of an unpartitioned table with an already written ``part``. Existing tombstones apply to it."""
        table = self.tables[name]
        root = files.qualify_path(self.spark, self.path) + "/"
        removed_paths = set(paths)
        affected_paths = {
            parent for path in paths for parent in files.iter_path_and_parents(path)
        }

        def list_remaining_paths(path: str) -> list[str]:
            if path not in affected_paths:
                return [path]
            file_uris = (
                self.spark.read.schema(self.schema(name)).parquet(path).inputFiles()
            )
            return sorted(set(map(files.from_uri, file_uris)) - removed_paths)

        table["adopted"] = [
            remaining
            for path in table.get("adopted", [])
            for remaining in list_remaining_paths(path)
        ]
        table["parts"] = [
            remaining.removeprefix(root)
            for relative_path in table.get("parts", [])
            for remaining in list_remaining_paths(root + relative_path)
        ]
        table["parts"].insert(0, part)
        self._note_positions(name, [f"{self.path}/{part}"], self.marks(name))

    def adopt(
        self, name: str, schema: StructType, *paths: str, notes: dict | None = None
    ) -> None:
        """Register existing Parquet files as a table without copying them. With no paths, the table is empty."""
        qualified_paths = [files.qualify_path(self.spark, path) for path in paths]
        self.tables[name] = {
            "schema": schema.jsonValue(),
            "adopted": qualified_paths,
            "notes": notes or {},
        }

    def copy(self, name: str, source: Snapshot) -> None:
        """Copy an unpartitioned table from ``source``, reusing any parts already under this snapshot's path."""
        root = files.qualify_path(self.spark, self.path) + "/"
        schema = source.schema(name)
        parts = [files.qualify_path(self.spark, part) for part in source.parts(name)]
        managed_parts = [
            part.removeprefix(root) for part in parts if part.startswith(root)
        ]
        self.tables[name] = {
            "schema": schema.jsonValue(),
            "parts": managed_parts,
            "notes": {},
        }
        if external_parts := [part for part in parts if not part.startswith(root)]:
            managed_parts.append(
                self.write_part(name, source.read(name, external_parts))
            )
        self.notes(name).update(source.notes(name))

    def publish(self, write_id: WriteId | None = None) -> Snapshot:
        """Commit all changes atomically. Raises FileExistsError if a concurrent writer has committed first."""
        if write_id is not None:
            self.applied[write_id.writer] = write_id.batch
        files.write_json_atomic(
            self.spark, _version_file(self.path, self.version), _build_manifest(self)
        )
        _log.info("Published version %d of %s", self.version, self.path)
        return Snapshot.at(self.spark, self.path, self.version)

    def write_part(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        level: int = 0,
    ) -> str:
        """Write rows to a new folder of a table without adding it to the manifest."""
        # Use Hive-style partition naming so that all parts of a partitioned table can be read together.
        folder = files.new_owned_subfolder(
            self.spark, f"{self.path}/{name}", f"write=v{self.version}-{{}}-{level}"
        )
        # Disable dictionary encoding for vectors, since their elements rarely repeat.
        vector_columns = [
            name
            for name, dtype in rows.dtypes
            if dtype in ("array<float>", "array<double>")
        ]
        options = {
            f"parquet.enable.dictionary#{name}.list.element": "false"
            for name in vector_columns
        }
        rows.write.options(**options).parquet(
            f"{self.path}/{name}/{folder}", partitionBy=partition_by
        )
        return f"{name}/{folder}"

    def _write(self, name: str, rows: DataFrame, partition_by: str | None) -> dict:
        part = self.write_part(name, rows, partition_by)
        return {
            "schema": rows.schema.jsonValue(),
            "partition_by": partition_by,
            "parts": [part],
        }

    def _note_positions(
        self, name: str, parts: Sequence[str], marks: DataFrame
    ) -> None:
        deleted_rows = self.read(name, parts, located=True).join(
            *_prepare_tombstone_join(marks), "left_semi"
        )
        written = checkpoint_with_metrics(
            positions.build_position_bitmaps(deleted_rows),
            partial(self.append, _bitmaps_table(name), sorted_by="_file_key"),
        )
        self.notes(name)["bitmap_words"] = (
            self.notes(name).get("bitmap_words", 0) + written.rows
        )


def oldest_version(spark: SparkSession, path: str) -> int:
    """Return the oldest version that has not expired."""
    return min(_read_retained_manifests(spark, path), default=1)


def publish_expiry(kept: Sequence[Draft]) -> None:
    """Atomically expire all versions before ``kept`` and publish the retained versions' updated manifests.

    ``kept`` must extend through the latest version.
    """
    spark = kept[0].spark
    expiry_path = partial(_expiry_file, kept[0].path)
    manifests = {str(snapshot.version): _build_manifest(snapshot) for snapshot in kept}
    files.write_json_atomic(
        spark, expiry_path(_find_last_file_number(spark, expiry_path) + 1), manifests
    )


def with_stamp(rows: DataFrame, stamp: int) -> DataFrame:
    return rows.withColumn(STAMP, lit(stamp).cast("long"))


def _prepare_tombstone_join(marks: DataFrame) -> tuple[DataFrame, Column]:
    """Return the aliased tombstones and the join condition matching deleted rows. A null row stamp counts as 0."""
    is_deleted = (col(marks.columns[0]) == col("_marked")) & (
        coalesce(STAMP, lit(0)) < col("_marked_at")
    )
    return marks.toDF("_marked", "_marked_at"), is_deleted


def _build_manifest(snapshot: Snapshot) -> dict:
    return {
        "tables": snapshot.tables,
        "properties": snapshot.properties,
        "applied": snapshot.applied,
    }


def _read_retained_manifests(spark: SparkSession, path: str) -> dict[int, dict]:
    number = _find_last_file_number(spark, partial(_expiry_file, path))
    retained = files.read_json(spark, _expiry_file(path, number)) if number else {}
    return {int(version): manifest for version, manifest in retained.items()}


def _find_last_file_number(spark: SparkSession, numbered: Callable[[int], str]) -> int:
    """Find the last file number (1-based) by exponential search, since streaming produces too many files to list."""
    last_found, step = 0, 1
    while files.exists(spark, numbered(last_found + step)):
        last_found, step = last_found + step, step * 2
    while step := step // 2:
        last_found += step * files.exists(spark, numbered(last_found + step))
    return last_found


def _tombstones_table(name: str) -> str:
    return f"{name}_marks"


def _bitmaps_table(name: str) -> str:
    return f"{name}_bitmaps"


def _version_file(path: str, version: int) -> str:
    return f"{path}/_versions/{version:010d}.json"


def _expiry_file(path: str, number: int) -> str:
    return f"{path}/_expiries/{number:010d}.json"
