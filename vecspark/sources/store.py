"""A database that stores collection schemas, records and id counters in a single folder."""

from __future__ import annotations

import math
import uuid
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import LongType, StructType

from vecspark.functions.ids import fingerprint, generate_uuid
from vecspark.plans.ranking import add_row_numbers
from vecspark.plans.shared import run_concurrently
from vecspark.schema import CollectionSchema
from vecspark.sources import files
from vecspark.sources.skipping import KeyedTable
from vecspark.sources.snapshots import STAMP, Draft, Snapshot, WriteId, with_stamp

# Metadata column: the sequence number of the call that inserted the record, or null if it was loaded with its own id.
INSERT_NO = "insert_no"

TARGET_FILE_BYTES = 128 << 20

# All of a store's tables are located under these subfolders.
TABLE_FOLDERS = "collections", "side", "ledgers"

_SIDE_KEY = "_key"

# Range partitioning picks id boundaries by sampling, which is too imprecise for files with fewer records than this.
_MIN_FILE_RECORDS = 16


class Revision(NamedTuple):
    """A collection revision: the ``number`` of changes in the lineage ``origin``, assigned on create or load."""

    origin: str
    number: int


class _SnapshotReader:
    """Base class providing read access to the collections in a snapshot."""

    snapshot: Snapshot

    def declarations(self) -> list[CollectionSchema]:
        return [
            CollectionSchema.from_dict(metadata["declaration"])
            for metadata in self.snapshot.properties.values()
        ]

    def declaration(self, name: str) -> CollectionSchema:
        return CollectionSchema.from_dict(
            _get_collection_metadata(self.snapshot, name)["declaration"]
        )

    def next_id(self, name: str) -> int:
        """Return the next sequential id. Ids are never reused, even after deletes."""
        return (_get_collection_metadata(self.snapshot, name)["last_id"] or 0) + 1

    def records(self, name: str, with_insert_no: bool = False) -> DataFrame:
        records = _read_live_records(self.snapshot, name).drop(STAMP)
        return records if with_insert_no else records.drop(INSERT_NO)

    def fetch(self, name: str, ids: DataFrame) -> DataFrame:
        """Look up records by a single-column DataFrame of ids, using file summaries to skip files that cannot match."""
        return (
            self._by_id(name)
            .fetch(ids.toDF(self.declaration(name).id_column))
            .drop(INSERT_NO, STAMP)
        )

    def collections(self) -> dict[CollectionSchema, DataFrame]:
        """Return the records of all collections from a single consistent snapshot."""
        snapshot = self.snapshot
        return {
            CollectionSchema.from_dict(metadata["declaration"]): _read_live_records(
                snapshot, name
            ).drop(INSERT_NO, STAMP)
            for name, metadata in snapshot.properties.items()
        }

    def revision(self, name: str) -> Revision:
        metadata = _get_collection_metadata(self.snapshot, name)
        return Revision(metadata["origin"], metadata["revision"])

    def written_since(self, name: str, revision_number: int) -> DataFrame:
        """Return the records inserted or replaced after a revision. Older files are skipped."""
        return (
            _read_live_records(self.snapshot, name)
            .filter(col(STAMP) > revision_number)
            .drop(INSERT_NO, STAMP)
        )

    def has_removed_since(self, name: str, revision_number: int) -> bool:
        """Return whether any record may have been deleted or replaced after a revision. Reads only metadata."""
        metadata = _get_collection_metadata(self.snapshot, name)
        return metadata.get("last_removal", metadata["revision"]) > revision_number

    def removed_since(self, name: str, revision_number: int) -> DataFrame | None:
        """Return ids deleted or replaced after a revision, or None if compaction dropped any of their tombstones."""
        snapshot = self.snapshot
        if _get_collection_metadata(snapshot, name)["compacted"] > revision_number:
            return None
        tombstones = snapshot.marks(records_table(name))
        tombstones = (
            snapshot.read(records_table(name)).limit(0)
            if tombstones is None
            else tombstones.filter(col(STAMP) > revision_number)
        )
        return tombstones.select(tombstones.columns[0])

    def side_table(self, name: str) -> DataFrame:
        """Read an auxiliary table written alongside the records, such as a quarantine table."""
        return self.snapshot.unmarked(f"side/{name}").drop(_SIDE_KEY, STAMP)

    def _by_id(self, name: str) -> KeyedTable:
        return KeyedTable(
            self.snapshot, records_table(name), (self.declaration(name).id_column,)
        )


class Version(_SnapshotReader):
    """A read-only view of a store at a fixed version."""

    def __init__(self, snapshot: Snapshot) -> None:
        self.snapshot = snapshot


class Store(_SnapshotReader):
    """The database at ``path``. Reads always see the latest version. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    @property
    def snapshot(self) -> Snapshot:
        return Snapshot.latest(self.spark, self.path)

    def at(self, version: int) -> Version:
        """Return the store as of ``version`` (time travel). Raises ExpiredVersionError if that version has expired."""
        return Version(Snapshot.at(self.spark, self.path, version))

    def change(self) -> Transaction:
        """Begin a transaction that writes atomically to any number of collections."""
        return Transaction(self.snapshot.draft())

    def register(self, *declarations: CollectionSchema, exists_ok: bool = True) -> None:
        """Create any collections that do not exist yet; see ``Transaction.register``."""
        transaction = self.change()
        created = [
            transaction.register(declaration, exists_ok) for declaration in declarations
        ]
        if any(created):
            transaction.commit()

    def save(self, path: str) -> None:
        """Copy the database to another folder. Any previous save there stays loadable until this one completes.

        If the database was loaded from that folder, only data written since the load is copied.
        """
        source = self.snapshot
        target = Snapshot.latest(self.spark, path).draft()
        target.tables, target.properties, target.applied = (
            {},
            source.properties,
            source.applied,
        )
        run_concurrently(
            self.spark, [partial(target.copy, name, source) for name in source.tables]
        )
        target.publish()

    def load(self, path: str) -> None:
        """Replace this store's contents with a saved database, referencing its files in place."""
        source = Snapshot.latest(self.spark, path)
        target = self.snapshot.draft()
        if source.version == 0:
            raise FileNotFoundError(f"No database was saved in {path}")
        target.tables, target.applied = {}, source.applied
        target.properties = {
            name: metadata | {"origin": uuid.uuid4().hex}
            for name, metadata in source.properties.items()
        }
        for name in source.tables:
            target.adopt(
                name, source.schema(name), *source.parts(name), notes=source.notes(name)
            )
        target.publish()


class Transaction(_SnapshotReader):
    """A set of writes that become visible on ``commit``. Different collections may be written concurrently."""

    def __init__(self, draft: Draft) -> None:
        self.snapshot: Draft = draft

    def register(self, declaration: CollectionSchema, exists_ok: bool = True) -> bool:
        """Create an empty collection if it does not exist, and return whether it was created."""
        name = declaration.name
        if name in self.snapshot.properties:
            if not exists_ok:
                raise ValueError(f"Collection {name} exists already")
            if self.declaration(name) != declaration:
                raise ValueError(
                    f"Collection {name} exists with a different declaration"
                )
            return False
        if INSERT_NO in declaration.columns:
            raise ValueError(
                f"Collection {name} cannot have a column {INSERT_NO}; the store uses that name"
            )
        self.snapshot.properties[name] = {
            "declaration": asdict(declaration),
            "last_id": None,
            "first_ids": {},
            "origin": uuid.uuid4().hex,
            **dict.fromkeys(
                ["revision", "compacted", "last_removal", "stored", "marked"], 0
            ),
        }
        self.snapshot.adopt(records_table(name), _stored_schema(declaration))
        return True

    def adopt(self, declaration: CollectionSchema, path: str) -> None:
        """Create a collection from existing Parquet files without copying them. Record ids must be unique."""
        self.register(declaration, exists_ok=False)
        self.snapshot.adopt(
            records_table(declaration.name), _stored_schema(declaration), path
        )
        record_count, max_id = (
            self.records(declaration.name)
            .agg(count("*"), F.max(declaration.id_column))
            .first()
        )
        _get_collection_metadata(self.snapshot, declaration.name)[
            "stored"
        ] = record_count
        self._count_from(declaration, max_id)
        self._by_id(declaration.name).summarize(lazily=True)

    def upsert(self, name: str, records: DataFrame) -> None:
        """Upsert records by id without validation. The supplied ids must be unique."""
        declaration = self.declaration(name)
        had_records = bool(self.snapshot.parts(records_table(name)))
        stamp = self._append(declaration, records, lit(None))
        if had_records:
            self._mark(
                name,
                self.written_since(name, stamp - 1).select(declaration.id_column),
                stamp,
            )

    def insert(self, name: str, rows: DataFrame, order_by: str) -> DataFrame:
        """Append rows and return them with their generated ids. ``order_by`` must name a unique integer column."""
        declaration = self.declaration(name)
        if declaration.ids == "uuid":
            rows = rows.withColumn(declaration.id_column, generate_uuid(col(order_by)))
        else:
            rows, _ = add_row_numbers(
                rows, [order_by], declaration.id_column, after=self.next_id(name) - 1
            )
        self._append(declaration, rows, col(order_by))
        return rows

    def delete(self, name: str, ids: DataFrame) -> None:
        """Delete the records matching a single-column DataFrame of ids. Unmatched ids are ignored.

        Only tombstones are written. A collection is compacted once its tombstone count exceeds half its stored record
        count, so the amortized cost of a delete is proportional to the number of deleted records.
        """
        self._mark(
            name, ids.toDF(self.declaration(name).id_column), self._next_revision(name)
        )

    def erase(self, name: str, ids: DataFrame) -> None:
        """Like ``delete``, but write deletion bitmaps immediately and never rewrite data files."""
        self._mark(
            name,
            ids.toDF(self.declaration(name).id_column),
            self._next_revision(name),
            may_compact=False,
        )
        self.snapshot.settle(records_table(name))

    def summarize(self, name: str) -> None:
        """Build per-file id summaries for ``fetch``. Writes do this automatically once enough data lacks summaries."""
        self._by_id(name).summarize()

    def compact(self, name: str, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Rewrite a collection into id ranges with similar record counts, dropping deleted records and tombstones."""
        if target_file_bytes < 1:
            raise ValueError(
                f"The target file size must be positive, got {target_file_bytes}"
            )
        metadata = _get_collection_metadata(self.snapshot, name)
        live_records = _read_live_records(self.snapshot, name)
        total_bytes = sum(
            files.size_in_bytes(live_records.sparkSession, part)
            for part in self.snapshot.parts(records_table(name))
        )
        live_count = live_records.count()
        id_column = self.declaration(name).id_column
        target_file_count = math.ceil(
            total_bytes * live_count / max(metadata["stored"], 1) / target_file_bytes
        )
        partitioned = live_records.repartitionByRange(
            max(1, min(target_file_count, live_count // _MIN_FILE_RECORDS)), id_column
        )
        self.snapshot.replace(
            records_table(name), partitioned.sortWithinPartitions(id_column)
        )
        metadata |= {
            "compacted": metadata["revision"],
            "stored": live_count,
            "marked": 0,
        }
        self._by_id(name).summarize(lazily=True)

    def first_id_of(self, name: str, log_name: str) -> int:
        """Return the starting id for a log, recording the collection's ``next_id`` on the first call."""
        return _get_collection_metadata(self.snapshot, name)["first_ids"].setdefault(
            log_name, self.next_id(name)
        )

    def append_side_table(self, name: str, rows: DataFrame) -> None:
        self.snapshot.append(f"side/{name}", rows)

    def revise_side_table(
        self, name: str, rows: DataFrame, superseded_keys: DataFrame
    ) -> None:
        """Append rows and delete existing rows that match ``superseded_keys`` on all of its columns."""
        draft = self.snapshot
        table = f"side/{name}"
        key = fingerprint(*map(col, superseded_keys.columns)).alias(_SIDE_KEY)
        had_rows = table in draft.tables
        draft.append(table, with_stamp(rows.select("*", key), draft.version))
        if had_rows:
            draft.mark(table, superseded_keys.select(key), draft.version)

    def commit(self, write_id: WriteId | None = None) -> None:
        self.snapshot.publish(write_id)

    def _next_revision(self, name: str) -> int:
        metadata = _get_collection_metadata(self.snapshot, name)
        metadata["revision"] += 1
        return metadata["revision"]

    def _append(
        self, declaration: CollectionSchema, rows: DataFrame, insert_no: Column
    ) -> int:
        """Append records as a new revision and return the revision number."""
        stamp = self._next_revision(declaration.name)
        observation = Observation()
        metrics = count("*").alias("records"), F.max(declaration.id_column).alias(
            "highest"
        )
        rows = with_stamp(
            _select_stored_columns(rows, declaration, insert_no), stamp
        ).observe(observation, *metrics)
        self.snapshot.append(records_table(declaration.name), rows)
        _get_collection_metadata(self.snapshot, declaration.name)[
            "stored"
        ] += observation.get["records"]
        self._count_from(declaration, observation.get["highest"])
        self._by_id(declaration.name).summarize(lazily=True)
        return stamp

    def _mark(
        self, name: str, ids: DataFrame, stamp: int, may_compact: bool = True
    ) -> None:
        metadata = _get_collection_metadata(self.snapshot, name)
        if tombstone_count := self.snapshot.mark(records_table(name), ids, stamp):
            metadata |= {
                "marked": metadata["marked"] + tombstone_count,
                "last_removal": stamp,
            }
        if may_compact and 2 * metadata["marked"] > metadata["stored"]:
            self.compact(name)

    def _count_from(
        self, declaration: CollectionSchema, max_id: int | str | None
    ) -> None:
        metadata = _get_collection_metadata(self.snapshot, declaration.name)
        if declaration.ids == "sequential" and max_id is not None:
            metadata["last_id"] = (
                max_id
                if metadata["last_id"] is None
                else max(max_id, metadata["last_id"])
            )


def _get_collection_metadata(snapshot: Snapshot, name: str) -> dict:
    if name not in snapshot.properties:
        raise LookupError(f"Collection {name} is not registered")
    return snapshot.properties[name]


def records_table(name: str) -> str:
    return f"collections/{name}/records"


def _read_live_records(snapshot: Snapshot, name: str) -> DataFrame:
    return snapshot.unmarked(
        records_table(_get_collection_metadata(snapshot, name)["declaration"]["name"])
    )


def _stored_schema(declaration: CollectionSchema) -> StructType:
    return declaration.schema.add(INSERT_NO, LongType()).add(STAMP, LongType())


def _select_stored_columns(
    rows: DataFrame, declaration: CollectionSchema, insert_no: Column
) -> DataFrame:
    for field in declaration.vectors:
        if field.kind == "vector" and dict(rows.dtypes)[field.name] == "array<double>":
            raise ValueError(
                f"Field {field.name} holds single precision; cast the vectors or declare a double vector"
            )
    columns = [
        col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata)
        for f in declaration.schema
    ]
    return rows.select(*columns, insert_no.cast("long").alias(INSERT_NO))
