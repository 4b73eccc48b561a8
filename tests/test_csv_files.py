import csv
import random
from pathlib import Path

import pytest

from flatmarket import schemas
from flatmarket.operators.reshape import create_small_df
from flatmarket.plans.ingestion import SaleFileArchive, parse_sale_lines
from flatmarket.queries import loading
from flatmarket.sources.csv_lines import parse_lines, read_lines
from flatmarket.sources.tables import read_with_declared_schema, read_table
from tests.odd_tables import SALE_HEADER
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    data_dir,
    settings,
    stop_before_marking,
)


def make_lines_df(spark, file_name: str, lines: list[str]):
    return create_small_df(
        spark,
        [(file_name, line_no, line) for line_no, line in enumerate(lines, start=1)],
        schemas.FILE_LINE,
    )


def test_fields_match_python_csv_reader_on_random_text(spark):
    rng = random.Random(5)
    lines = [
        "".join(rng.choices('ab ,,""\\é', k=rng.randint(1, 12))) for _ in range(4000)
    ]
    parsed_rows = parse_lines(
        make_lines_df(spark, "f", ["a,b,c", *lines]), dict.fromkeys("abc", "string")
    ).lines.collect()

    assert len(parsed_rows) == len(lines)
    for row in parsed_rows:
        # csv.reader continues a record onto the next line if and only if a quote is unclosed.
        fields, *remaining_records = csv.reader([lines[row.line_no - 2], "next"])
        assert row.reason == (
            "open_quote"
            if not remaining_records
            else "field_count" if len(fields) != 3 else None
        )
        if row.reason is None:
            assert [row.a, row.b, row.c] == [field or None for field in fields]


def test_long_quoted_fields_are_not_truncated(spark):
    text = 'x", ' * 50_000
    quoted = '"' + text.replace('"', '""') + '"'
    parsed = parse_lines(
        make_lines_df(spark, "f", ["a,b", f"{quoted},1", f"1,{quoted[:-1]}"]),
        {"a": "string"},
    )
    assert parsed.accepted.first().a == text
    assert parsed.rejected.first().reason == "open_quote"


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "a.csv": [f"line {line_no}" * (line_no % 4) for line_no in range(1, 2000)],
        "b é+5%.csv": ["only", "two"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\r\n".join(lines), encoding="utf-8")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        actual = sorted(
            tuple(row) for row in read_lines(spark, str(tmp_path)).collect()
        )
    assert actual == [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def test_ingesting_csv_directory_matches_ingesting_lines_table(spark, tmp_path):
    csv_dir = Path(tmp_path, "mutation_files")
    csv_dir.mkdir()
    for row in sorted(
        read_with_declared_schema(
            spark, data_dir("sf0.001"), "mutation_file_lines"
        ).collect()
    ):
        with open(csv_dir / row.file_name, "a", encoding="utf-8") as file:
            print(row.line_text, file=file)
    ingested_df = loading.ingest_yearly_files(spark, str(tmp_path))
    assert_same_rows(
        ingested_df, loading.ingest_yearly_files(spark, data_dir("sf0.001"))
    )


def test_ingestion_quarantines_rejected_lines(spark, odd_dir, tmp_path):
    loading.ingest_yearly_files(spark, odd_dir, str(tmp_path))
    rejected_df = (
        loading.rejected_lines(spark, odd_dir)
        .filter("source = 'mutations'")
        .drop("source")
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), "raw_sales_quarantine"), rejected_df
    )
    assert {row.reason for row in rejected_df.collect()} == {
        "no_header",
        "open_quote",
        "field_count",
        "bad_number",
    }


def test_redelivered_file_replaces_its_rows_atomically(spark, tmp_path):
    make_line = "2022-{},2022-03-07,Vente,1,A,75001,Appartement,50,2,2.35,48.85".format
    file_a_df = make_lines_df(
        spark, "a.csv", [SALE_HEADER, make_line(1), make_line(2), "cut"]
    )
    file_b_df = make_lines_df(spark, "b.csv", [SALE_HEADER, make_line(3), make_line(3)])
    updated_file_a_df = make_lines_df(spark, "a.csv", [SALE_HEADER, make_line(4)])
    archive = SaleFileArchive(spark, str(tmp_path))
    archive.deliver(file_a_df)
    archive.deliver(file_b_df)

    with stop_before_marking("0002"), pytest.raises(SimulatedJobFailure):
        archive.deliver(updated_file_a_df)
    assert_same_rows(
        archive.contents().accepted,
        parse_sale_lines(file_a_df.union(file_b_df)).accepted,
    )
    assert archive.contents().rejected.count() == 1

    archive.deliver(updated_file_a_df)
    assert_same_rows(
        archive.contents().accepted,
        parse_sale_lines(updated_file_a_df.union(file_b_df)).accepted,
    )
    archive.deliver(make_lines_df(spark, "b.csv", [SALE_HEADER]))
    assert [row.id_mutation for row in archive.contents().lines.collect()] == ["2022-4"]


def test_archiving_is_idempotent(spark, odd_dir, tmp_path):
    first_result = loading.archive_yearly_files(spark, odd_dir, str(tmp_path)).toArrow()
    assert_same_rows(
        loading.archive_yearly_files(spark, odd_dir, str(tmp_path)), first_result
    )
    assert (
        sum(first_result["n_loaded"].to_pylist())
        == loading.ingest_yearly_files(spark, odd_dir).count()
    )
