"""Direct file I/O from Spark tasks on any Arrow-supported filesystem (local, HDFS, S3, GCS, Azure)."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _resolve_path(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location)


@contextmanager
def create(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so readers never see a failed task's partial output."""
    file_system, path = _resolve_path(location)
    parent_dir = posixpath.dirname(path)
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_unfinished-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    file_system.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    file_system, path = _resolve_path(location)
    return file_system.open_input_file(path)


def unique_name(suffix: str) -> str:
    """Return a file name unique across task attempts. Only files from the attempt Spark commits are listed."""
    return f"{uuid.uuid4().hex}{suffix}"
