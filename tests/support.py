"""Helpers for building test rows and comparing results."""

import datetime
import math
import os
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from fnmatch import fnmatch
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flatmarket import files, schemas
from flatmarket.operators.reshape import create_small_df

NAN = float("nan")
MAX_STAGE_ATTEMPTS = 100

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_sale(**overrides) -> dict:
    """Build a synthetic register row whose defaults pass every cleaning rule."""
    return {
        "id_mutation": "2022-1",
        "date_mutation": "2022-03-07",
        "nature_mutation": "Vente",
        "valeur_fonciere": 500_000.0,
        "adresse_nom_voie": "RUE DES ESSAIS",
        "code_postal": 75001,
        "type_local": "Appartement",
        "surface_reelle_bati": 50.0,
        "nombre_pieces_principales": 2.0,
        "longitude": 2.35,
        "latitude": 48.85,
        **overrides,
    }


def make_feed_record(record_id: int, deed: str, day: int, **overrides) -> dict:
    """Build a synthetic feed record published on the given day of January 2026."""
    return make_sale(
        record_id=record_id,
        id_mutation=deed,
        published_at=datetime.datetime(2026, 1, day, 23, 30),
        **overrides,
    )


def make_station(
    label: str, line: str, longitude: float | None, latitude: float | None, **overrides
) -> dict:
    """Build a synthetic row for a Paris station."""
    return {
        "id_line": f"L{line}",
        "libelle_line": line,
        "libelle_station": label,
        "commune_nom": "Paris 1er",
        "commune_code_insee": 75101,
        "longitude": longitude,
        "latitude": latitude,
        **overrides,
    }


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: schemas.Schema
) -> DataFrame:
    return create_small_df(
        spark, [[row.get(name) for name in schema] for row in rows], schema
    )


def write_rows(path: Path, rows: Iterable[Mapping], schema: schemas.Schema) -> None:
    """Write one Parquet file without Spark."""
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema), path)


def get_latest_version_path(output_dir: Path) -> Path:
    """Return the path of the latest committed version of a stored table or export."""
    return max(output_dir.glob(f"v*/{files.DONE_MARKER}")).parent


def run_sql(folder: str, statement: str, **views: str) -> pa.Table:
    """Run DuckDB SQL over the tables in a folder. ``views`` maps table names to queries that override them."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE TABLE {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        for name, view_sql in views.items():
            connection.execute(f"CREATE OR REPLACE TABLE {name} AS {view_sql}")
        return connection.sql(statement).to_arrow_table()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the number of Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@contextmanager
def losing_executors(spark: SparkSession, label: str) -> Iterator[None]:
    """Repeatedly simulate the loss of all shuffle output, then assert that at least one stage was retried."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def simulate_worker_loss() -> None:
        for _ in range(MAX_STAGE_ATTEMPTS - 1):
            if stop_event.wait(0.25):
                return
            scheduler.workerRemoved("worker", host, "made up for the test")

    thread = threading.Thread(target=simulate_worker_loss)
    thread.start()
    sc.setLocalProperty("spark.jobGroup.id", label)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        stop_event.set()
        thread.join()

    tracker = sc.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(label)))
    stages = filter(
        None,
        [tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds],
    )
    assert any(
        stage.currentAttemptId > 0 for stage in stages
    ), "no stage had to be run again"


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_marking(pattern: str) -> Iterator[None]:
    """Fail a job after it writes a folder whose path ends with the glob ``pattern``, but before the commit marker."""
    original_mark_done = files.mark_done

    def fail_or_mark_done(spark: SparkSession, folder: str) -> None:
        if fnmatch(folder, f"*{pattern}"):
            raise SimulatedJobFailure(folder)
        original_mark_done(spark, folder)

    with mock.patch.object(files, "mark_done", fail_or_mark_done):
        yield


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table, expected_table = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual_table.column_names == expected_table.column_names
    assert [_type_name(field.type) for field in actual_table.schema] == [
        _type_name(field.type) for field in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        differences = {
            name: (value, expected_row[name])
            for name, value in actual_row.items()
            if not _is_close(value, expected_row[name], tolerance)
        }
        assert not differences, f"{differences} in {actual_row}"


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sorted_rows(table: pa.Table) -> list[dict]:
    """Sort rows by the non-float columns first, so that floating-point error rarely affects the order."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    non_float_columns = [
        name for name in table.column_names if name not in float_columns
    ]

    def sort_key(row: dict) -> list[str]:
        rounded = [
            "" if row[name] is None else f"{row[name] + 0.0:.8g}"
            for name in float_columns
        ]
        return [repr(row[name]) for name in non_float_columns] + rounded

    return sorted(table.to_pylist(), key=sort_key)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 10
        )
    return actual == expected
