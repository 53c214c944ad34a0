"""Utilities for small metadata files on any file system that Spark can write to."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Set
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Folders allocated and written by this process. Files outside them are never removed.
_own_folders: set[str] = set()


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in any session."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def from_uri(uri: str) -> str:
    """Convert a file URI reported by a scan to the format returned by ``qualify_path``."""
    return re.sub("^([^:/]+):///", r"\1:/", unquote(uri))


def iter_path_and_parents(path: str) -> Iterator[str]:
    while path:
        yield path
        path = path.rpartition("/")[0]


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_json(spark: SparkSession, path: str) -> dict:
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, content: dict) -> None:
    """Write JSON atomically by renaming a temporary file into place. An existing file is never overwritten."""
    file_system, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.pending")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"{path} was written by someone else in the meantime")


def new_owned_subfolder(spark: SparkSession, parent: str, pattern: str) -> str:
    """Format ``pattern`` with a UUID, register that subfolder of ``parent`` to this process, and return its name."""
    name = pattern.format(uuid.uuid4().hex)
    _own_folders.add(qualify_path(spark, f"{parent}/{name}"))
    return name


def is_owned_path(path: str) -> bool:
    return not _own_folders.isdisjoint(iter_path_and_parents(path))


def remove_own(spark: SparkSession, unneeded: Set[str]) -> None:
    """Delete the ``unneeded`` files in folders owned by this process, and any such folder left without data files."""
    for folder in _own_folders & {
        parent for path in unneeded for parent in iter_path_and_parents(path)
    }:
        file_system, hadoop_path = _locate(spark, folder)
        listing, all_files = file_system.listFiles(hadoop_path, True), []
        while listing.hasNext():
            all_files.append(listing.next().getPath())
        data_files = [
            file for file in all_files if not file.getName().startswith(("_", "."))
        ]
        files_to_delete = [file for file in data_files if file.toString() in unneeded]
        for target in (
            [hadoop_path]
            if len(files_to_delete) == len(data_files)
            else files_to_delete
        ):
            file_system.delete(target, True)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named folder under ``parent`` and delete it on exit."""
    path = f"{parent.rstrip('/')}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)
