"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any storage Spark supports."""

import hashlib
import uuid
from contextlib import closing
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

DONE_MARKER = "_DONE"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that every process resolves it identically."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def matching(spark: SparkSession, pattern: str) -> list[PurePosixPath]:
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [
        PurePosixPath(status.getPath().toString())
        for status in fs.globStatus(hadoop_path) or []
    ]


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Missing input: {path}")
    return path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def path_signature(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of every file at or under ``path``, which must exist."""
    fs, hadoop_path = _resolve_path(spark, require_path(spark, path))
    file_iterator = fs.listFiles(hadoop_path, True)
    entries = []
    while file_iterator.hasNext():
        status = file_iterator.next()
        entries.append(
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
        )
    return hashlib.sha256(repr(sorted(entries)).encode()).hexdigest()


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder that the caller created during this run."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


def mark_done(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to record that ``folder`` is fully written."""
    fs, marker_path = _resolve_path(spark, f"{folder}/{DONE_MARKER}")
    fs.create(marker_path).close()


def is_done(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{DONE_MARKER}")


def done_timestamp(spark: SparkSession, folder: str) -> int:
    """Return the modification time of the folder's completion marker, in epoch milliseconds."""
    fs, marker_path = _resolve_path(spark, f"{folder}/{DONE_MARKER}")
    return fs.getFileStatus(marker_path).getModificationTime()


def list_done_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subfolders that have a completion marker."""
    return sorted(
        marker.parent.name for marker in matching(spark, f"{folder}/*/{DONE_MARKER}")
    )


class TemporaryFolder:
    """A new, uniquely named folder that is deleted on application exit or by calling ``remove``."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/flatmarket-scratch-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
