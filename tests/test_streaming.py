"""Check that streaming results match batch results regardless of ordering, batching, duplicates and restarts."""

import random
from pathlib import Path

import pytest

from flatmarket import schemas
from flatmarket.queries import sql
from flatmarket.streaming.deeds import maintain_latest_deeds
from flatmarket.streaming.runner import read_stream
from tests.support import make_feed_record, run_sql, write_rows


def stage_stream_files(source_dir: str, folder: Path, table_name: str):
    """Symlink the other tables into ``folder`` and write ``table_name`` as three shuffled files, yielding after each."""
    folder.mkdir()
    for path in Path(source_dir).iterdir():
        if path.stem != table_name:
            (folder / path.name).symlink_to(path)
    rows = run_sql(source_dir, f"FROM {table_name}").to_pylist()
    random.Random(4).shuffle(rows)
    for i in range(3):
        write_rows(
            folder / f"{table_name}.parquet" / f"{i}.parquet",
            rows[i::3],
            schemas.TABLES[table_name],
        )
        yield i


def test_late_arriving_version_does_not_overwrite_newer_version(spark, tmp_path):
    batches = [
        [make_feed_record(1, "deed", 9)],
        [make_feed_record(2, "deed", 2, valeur_fonciere=9e6)],
        [make_feed_record(3, "deed", 9), make_feed_record(1, "deed", 9)],
    ]
    for batch_id, rows in enumerate(batches):
        write_rows(
            tmp_path / "mutation_feed.parquet" / f"{batch_id}.parquet",
            rows,
            schemas.FEED,
        )
    feed = read_stream(spark, str(tmp_path), "mutation_feed", files_per_batch=1)
    (deed,) = maintain_latest_deeds(feed, f"{tmp_path}/out").catch_up().collect()
    assert (
        deed.n_versions,
        deed.published_on.day,
        deed.n_records,
        deed.valeur_fonciere,
    ) == (2, 9, 2, 500_000)
    assert len(list(tmp_path.glob("out/latest_deeds/*"))) == 3
