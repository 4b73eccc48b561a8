import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from flatmarket import limits
from flatmarket.operators.reshape import create_small_df
from flatmarket.scratch import IterationCheckpointer, materialize, scratch_scope
from flatmarket.session import run_concurrently
from flatmarket.sources.incremental import MIN_BUCKETS, AppendTable, KeyedTable
from flatmarket.sources.tables import read_table, write_table_version
from tests.support import SimulatedJobFailure, settings, stop_before_marking

SCHEMA = {"key": "int", "value": "int"}


def get_source_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def contents(df) -> list[tuple]:
    return sorted(tuple(row) for row in df.collect())


def test_scratch_tables_use_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    with settings(
        session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert get_source_folder(materialize(session.range(3))).parent == tmp_path


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_dfs = run_concurrently(
            spark, lambda: materialize(outer_df), lambda: materialize(outer_df)
        )
        folders = [get_source_folder(df) for df in inner_dfs]
    assert not any(folder.exists() for folder in folders)
    assert outer_df.count() == 3


def test_retained_tables_exist_until_enclosing_scope_exits(spark):
    with scratch_scope():
        with scratch_scope() as retain:
            intermediate_df = materialize(spark.range(3))
            result_df = retain(
                materialize(intermediate_df).join(materialize(intermediate_df), "id")
            )
        assert (
            not get_source_folder(intermediate_df).exists() and result_df.count() == 3
        )
    assert not get_source_folder(result_df).exists()


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.advance(spark.range(3))
    second_df = checkpointer.advance(first_df.filter("id > 0"))
    assert not get_source_folder(first_df).exists() and second_df.count() == 2


def test_keyed_table_upserts_and_deletes_as_bucket_count_grows(spark, tmp_path):
    rng = random.Random(2)
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA)
    snapshots = [[]]
    for version in range(8):
        rows, deletes = [
            (rng.randint(0, 7), version) for _ in range(rng.randint(0, 6))
        ], rng.sample(range(8), 2)
        with settings(spark, {limits.BUCKET_ROWS.key: 1}):
            table.upsert(
                create_small_df(spark, rows, SCHEMA),
                clear=create_small_df(spark, zip(deletes), {"key": "int"}),
            )
        affected_keys = {*deletes, *(key for key, _ in rows)}
        snapshots.append(
            sorted([row for row in snapshots[-1] if row[0] not in affected_keys] + rows)
        )
        assert contents(table.read()) == snapshots[-1]
    assert (
        max(int(path.name.split("=")[1]) for path in tmp_path.glob("*/*/_bucket=*"))
        >= MIN_BUCKETS
    )
    assert [contents(table.read(before=version)) for version in (0, 2, 5)] == [
        snapshots[0],
        snapshots[2],
        snapshots[5],
    ]


def test_small_upsert_reads_and_rewrites_only_affected_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA)
    batch_df = create_small_df(spark, [(7, -1)], SCHEMA)
    with settings(spark, {limits.BUCKET_ROWS.key: 100}):
        table.upsert(spark.range(3000).selectExpr("int(id) AS key", "0 AS value"))
        (target_file,) = [
            path
            for path in table.matching(batch_df).inputFiles()
            if str(tmp_path) in path
        ]
        backups = {
            path: path.read_bytes()
            for path in tmp_path.rglob("*.parquet")
            if not target_file.endswith(str(path))
        }
        # Corrupt the other buckets so that any attempt to read them fails.
        for path in backups:
            path.write_bytes(b"unreadable")
        table.upsert(batch_df)
    for path, content in backups.items():
        path.write_bytes(content)
    assert len(backups) == 31 and len(list(tmp_path.glob("*1/*/_bucket=*"))) == 1
    assert contents(table.read()) == [(key, -(key == 7)) for key in range(3000)]


def test_writer_deletes_only_its_own_superseded_buckets(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["key"], SCHEMA).upsert(
        create_small_df(spark, [(1, 0)], SCHEMA)
    )
    table = KeyedTable(spark, str(tmp_path), ["key"], SCHEMA, keep_versions=1)
    for value in (1, 2, 3):
        table.upsert(create_small_df(spark, [(1, value)], SCHEMA))
    assert sorted(
        int(path.parents[1].name) for path in tmp_path.glob("*/*/_bucket=*")
    ) == [0, 2, 3]
    assert (contents(table.read(before=3)), contents(table.read())) == (
        [(1, 2)],
        [(1, 3)],
    )


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    batch_df = create_small_df(spark, [(1, 1), (1, 1)], SCHEMA)
    with stop_before_marking("0"), pytest.raises(SimulatedJobFailure):
        table.append(batch_df, 0)
    assert contents(table.read()) == []
    uncommitted_paths = set(tmp_path.rglob("*"))
    table.append(batch_df, 0)
    table.append(batch_df, 0)
    assert contents(table.read()) == [(1, 1), (1, 1)]
    assert uncommitted_paths < set(tmp_path.rglob("*"))


def test_replacing_table_from_itself_preserves_reader_snapshots(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/numbers.parquet")
    first_df = read_table(spark, str(tmp_path), "numbers")
    second_df = write_table_version(first_df.filter("id > 0"), str(tmp_path), "numbers")
    write_table_version(second_df.filter("id > 1"), str(tmp_path), "numbers")
    assert contents(read_table(spark, str(tmp_path), "numbers")) == [(2,)]
    assert (contents(first_df), contents(second_df)) == (
        [(0,), (1,), (2,)],
        [(1,), (2,)],
    )


@pytest.mark.parametrize("stored_before", ["plain", "version", None])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, stored_before):
    if stored_before == "plain":
        spark.range(1).write.parquet(f"{tmp_path}/numbers.parquet")
    elif stored_before == "version":
        write_table_version(spark.range(1), str(tmp_path), "numbers")
    with stop_before_marking("/numbers.parquet/*"), pytest.raises(SimulatedJobFailure):
        write_table_version(spark.range(5), str(tmp_path), "numbers")

    if stored_before:
        assert contents(read_table(spark, str(tmp_path), "numbers")) == [(0,)]
    else:
        with pytest.raises(FileNotFoundError, match="Missing input: .*numbers.parquet"):
            read_table(spark, str(tmp_path), "numbers")
    write_table_version(spark.range(2), str(tmp_path), "numbers")
    assert contents(read_table(spark, str(tmp_path), "numbers")) == [(0,), (1,)]
