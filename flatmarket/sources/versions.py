"""Versioned outputs that a rerun can replace without deleting data.

Each write goes to the next numbered subfolder (``v000001``, ``v000002``, ...) and is committed by a completion marker.
Readers use the latest committed version. As a result, an interrupted write leaves the previous version current, a job
can read the table it replaces, and in-progress scans never lose their files.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from flatmarket import files

_VERSION_DIGITS = 6


@contextmanager
def next_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the next version's folder under ``path`` and commit it if the block exits without an error."""
    folder = _folder(path, max(_numbers(spark, path), default=0) + 1)
    yield folder
    files.mark_done(spark, folder)


def find_latest_version(spark: SparkSession, path: str) -> str | None:
    """Return the latest committed version's folder, falling back to ``path`` if it holds unversioned data, else None."""
    versions = _numbers(spark, path)
    for version in sorted(versions, reverse=True):
        if files.is_done(spark, _folder(path, version)):
            return _folder(path, version)
    has_unversioned_data = (
        len(files.matching(spark, f"{path}/*")) > len(versions)
        if versions
        else files.exists(spark, path)
    )
    return path if has_unversioned_data else None


def current(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` with ``find_latest_version``, raising FileNotFoundError if there is nothing to read."""
    latest_path = find_latest_version(spark, path)
    if latest_path is None:
        raise FileNotFoundError(f"Missing input: {path}")
    return latest_path


def _numbers(spark: SparkSession, path: str) -> list[int]:
    return [
        int(folder.name[1:])
        for folder in files.matching(spark, f"{path}/v{'[0-9]' * _VERSION_DIGITS}")
    ]


def _folder(path: str, version: int) -> str:
    return f"{path}/v{version:0{_VERSION_DIGITS}d}"
