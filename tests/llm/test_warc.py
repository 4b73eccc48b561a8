import gzip
import hashlib
import io
import shutil
import tracemalloc
import zlib

import pytest

from flatmarket import limits
from flatmarket.llm import warc
from flatmarket.llm.kernels import records
from tests.llm.support import sort_rows, collect_sorted_rows, table
from tests.support import settings

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}


def read_warc_folder(spark, folder, chunk_bytes=warc.CHUNK_BYTES):
    return warc.read_chunks(warc.list_archives(spark, str(folder)), chunk_bytes)


def make_http_record(block: bytes) -> bytes:
    return (
        b"WARC/1.1\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (len(block), block)
    )


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_round_trip_stores_duplicates_as_revisit_records(
    spark, tmp_path, broadcast_rows
):
    # Synthetic adversarial inputs: a page that mimics a WARC record and a URL that attempts header injection.
    fake_records = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
    pages_and_original_ids = [
        ((5, "http://a/5", "é" * 50), 3),
        ((3, "http://a/3", "é" * 50), None),
        ((3, "http://a/3", "é" * 50), None),
        ((None, None, "é" * 50), 3),
        ((6, "", "x" * 99), None),
        ((7, "http://a/7", "x" * 99), None),
        ((8, "http://a/\r\nWARC-Type: revisit", None), None),
        ((9, "http://a/9", "long " * 600_000), None),
        *(
            ((n, "http://hot/", fake_records), 10 if n > 10 else None)
            for n in range(10, 60)
        ),
    ]
    with settings(spark, {limits.BROADCAST_ROWS.key: broadcast_rows}):
        warc.write_warc(
            table(spark, [page for page, _ in pages_and_original_ids], PAGE_SCHEMA),
            str(tmp_path),
        )
        metadata_df = warc.describe_pages(read_warc_folder(spark, tmp_path))

    def make_expected_row(page, original_id):
        payload = (page[2] or "").encode()
        record_type = "revisit" if original_id else "response"
        return (
            page[0],
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
        )

    actual = collect_sorted_rows(
        metadata_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert actual == sort_rows(
        make_expected_row(*entry) for entry in pages_and_original_ids
    )


def test_chunks_include_running_digest(spark, tmp_path):
    payload = "αβγ".encode() * 40
    warc.write_warc(
        table(spark, [(1, "http://a/", payload.decode())], PAGE_SCHEMA),
        str(tmp_path),
        chunk_bytes=7,
    )
    chunks = (
        read_warc_folder(spark, tmp_path, chunk_bytes=100).orderBy("chunk_no").collect()
    )
    assert [(chunk.bytes_so_far, chunk.is_last) for chunk in chunks] == [
        (100, False),
        (200, False),
        (240, True),
    ]
    assert b"".join(chunk.data for chunk in chunks) == payload
    assert all(
        chunk.digest_so_far == hashlib.sha256(payload[: chunk.bytes_so_far]).hexdigest()
        for chunk in chunks
    )
    assert (
        chunks[-1].headers["warc-payload-digest"]
        == f"sha256:{chunks[-1].digest_so_far}"
    )


def test_writes_gzip_member_per_record_and_ignores_orphan_files(spark, tmp_path):
    pages = table(spark, [(n, "http://a/", f"page {n}") for n in range(6)], PAGE_SCHEMA)
    warc.write_warc(pages, str(tmp_path), chunk_bytes=2, archive_bytes=1)
    archives = sorted(tmp_path.glob("*.warc.gz"))
    assert len(archives) == 6
    header, block = zlib.decompress(archives[0].read_bytes(), wbits=31).split(
        b"\r\n\r\n", 1
    )
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4)) and block.endswith(
        b"\r\n\r\n"
    )

    shutil.copy(archives[0], tmp_path / "of-a-lost-task.warc.gz")
    assert read_warc_folder(spark, tmp_path).count() == 6


def test_reads_third_party_records_and_rejects_truncated_archives():
    archive = b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: a\r\n b\r\nContent-Length: 4\r\n\r\na\r\nb\r\n\r\n"
    (chunk,) = records.read_chunks(
        gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(archive))), 10
    )
    assert chunk[3] == b"a\r\nb" and chunk[-1]["x-note"] == "a b"
    for length in (20, len(archive) - 6):
        with pytest.raises(EOFError):
            list(records.read_chunks(io.BytesIO(archive[:length]), 10))


@pytest.mark.parametrize("chunk_bytes", [1, 2, 3, 7, 100])
@pytest.mark.parametrize("line_break", [b"\r\n", b"\n"])
def test_payload_starts_after_first_empty_line(chunk_bytes, line_break):
    block = line_break.join(
        [b"HTTP/1.1 200 OK", b"Server: made up", b"", b"body", b"", b"end"]
    )
    chunks = records.read_chunks(io.BytesIO(make_http_record(block)), chunk_bytes)
    assert b"".join(chunk[3] for chunk in chunks) == line_break.join(
        [b"body", b"", b"end"]
    )


def test_memory_is_bounded_for_block_without_line_breaks():
    # Synthetic inputs: a malformed HTTP response and a file that is not a WARC archive.
    long_line = b"x" * (8 << 20)
    malformed_stream = io.BytesIO(
        make_http_record(long_line) + make_http_record(b"\r\nnext")
    )
    non_warc_stream = io.BytesIO(long_line + b"\n.")
    tracemalloc.start()
    try:
        assert [chunk[3] for chunk in records.read_chunks(malformed_stream, 1024)] == [
            b"",
            b"next",
        ]
        with pytest.raises(ValueError, match="Expected a WARC record"):
            list(records.read_chunks(non_warc_stream, 1024))
        assert tracemalloc.get_traced_memory()[1] < len(long_line) / 8
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "field", [b"Content-Length: -5", b"Content-Length: many", b"X-Note: no length"]
)
def test_missing_or_invalid_content_length_raises(field):
    with pytest.raises(ValueError, match="no valid Content-Length"):
        list(
            records.read_chunks(
                io.BytesIO(b"WARC/1.1\r\n%s\r\n\r\nthe rest of the file" % field), 10
            )
        )


def test_empty_input(spark, tmp_path):
    warc.write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert warc.describe_pages(read_warc_folder(spark, tmp_path)).collect() == []
