"""Write and memory-map binary files from tasks, using a directory shared across the cluster."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress

import numpy as np
import pyarrow as pa
from pyarrow import fs


def is_local_path(path: str) -> bool:
    """Return whether the path is on a locally mounted file system rather than in an object store."""
    return path.startswith(("/", "file:"))


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    if is_local_path(path):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Open an output stream that writes the file atomically. A retried task overwrites the same file.

    A failed task deletes its temporary file. If an executor is lost, its hidden temporary file is left behind.
    """
    file_system, resolved_path = _locate(path)
    directory, filename = posixpath.split(resolved_path)
    file_system.create_dir(directory)
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}.pending"
    try:
        with file_system.open_output_stream(temp_path) as stream:
            yield stream
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, resolved_path)


def open_file(path: str) -> pa.NativeFile:
    file_system, resolved_path = _locate(path)
    return file_system.open_input_file(resolved_path)


def write_arrays(path: str, arrays: Sequence[np.ndarray]) -> int:
    """Write arrays as 64-bit integers, after a header with their count and lengths. Return the file size in bytes."""
    header = np.array([len(arrays), *[array.size for array in arrays]])
    with create(path) as stream:
        return sum(
            stream.write(array.astype("<u8").tobytes()) for array in [header, *arrays]
        )


def load_arrays(path: str) -> list[np.ndarray]:
    """Load ``write_arrays`` output as flat uint64 arrays. Local files are memory-mapped; others are read into memory."""
    with (
        pa.memory_map(_locate(path)[1]) if is_local_path(path) else open_file(path)
    ) as file:
        values = np.frombuffer(file.read_buffer(), "<u8")
    header_length = 1 + int(values[0])
    return np.split(
        values[header_length:], np.cumsum(values[1 : header_length - 1], dtype=np.int64)
    )
