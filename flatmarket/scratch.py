"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import PurePosixPath
from typing import ParamSpec

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from flatmarket.files import TemporaryFolder

Arguments = ParamSpec("Arguments")

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flatmarket-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return ``chosen`` if given, otherwise a unique output path under the shared folder."""
    return chosen or f"{get_shared_folder(spark)}/flatmarket-output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a Parquet table that lasts until the ``scratch_scope`` or application ends, and read it back.

    This truncates the lineage, tolerates executor loss, enables column pruning in later passes, and gives the
    optimizer an accurate size for join planning.

    The result is bound to the ``reader`` session, which defaults to the session of ``rows``.
    """
    spark = reader or rows.sparkSession
    return _write_and_read(rows, spark, _create_scratch_folder(spark))


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the table with the row count observed during the write."""
    observation = Observation()
    table = materialize(rows.observe(observation, count("*").alias("rows")))
    return table, observation.get["rows"]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Prefer ``materialize`` unless partitioning and row order must be preserved."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block on exit.

    Yields a ``retain`` function. Tables read by a DataFrame passed to it are transferred to the enclosing scope
    instead of being deleted.
    """
    parent_scope = _scope.get()
    folders = []
    retained_names = set()

    def retain(rows: DataFrame) -> DataFrame:
        retained_names.update(
            PurePosixPath(file).parent.name for file in rows.inputFiles()
        )
        return rows

    token = _scope.set(folders)
    try:
        yield retain
    finally:
        _scope.reset(token)
        for folder in folders:
            if PurePosixPath(folder.path).name not in retained_names:
                folder.remove()
            elif parent_scope is not None:
                parent_scope.append(folder)


def frees_scratch(
    build: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Wrap the function so that scratch tables its result does not read are deleted after each call."""

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with scratch_scope() as retain:
            return retain(build(*args, **kwargs))

    return wrapper


class IterationCheckpointer:
    """Materializes the state of each loop iteration, then deletes the previous iteration's state."""

    def __init__(self) -> None:
        self._current: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        previous_folder = self._current
        self._current = _create_scratch_folder(spark)
        state = _write_and_read(rows, spark, self._current)
        if previous_folder:
            previous_folder.remove()
        return state


def _create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    if (folders := _scope.get()) is not None:
        folders.append(folder)
    return folder


def _write_and_read(
    rows: DataFrame, spark: SparkSession, folder: TemporaryFolder
) -> DataFrame:
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)
