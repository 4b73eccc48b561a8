"""Stream chunk rows to and from gzipped WARC 1.1 files. Records are processed one chunk at a time to bound memory."""

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa

from flatmarket.llm.kernels import storage
from flatmarket.llm.kernels.batches import (
    SLICE_BYTES,
    to_record_batch,
    bounded_slices,
    iter_tuples,
)

ARCHIVE_SCHEMA = pa.schema(
    {"file": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
    }
)

_RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_LINE_BYTES = 40


def write_archives(
    batches: Iterable[pa.RecordBatch], folder: str, archive_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    """Write chunks to WARC files and yield one manifest row per file.

    Each record's chunks must be contiguous and in order. Files roll over only at record boundaries.
    """
    slices = bounded_slices(batches, "data")
    chunks = chain.from_iterable(
        iter_tuples(batch, "head", "data", "final_digest") for batch in slices
    )
    for first_file_chunk in chunks:
        file_name = storage.unique_name(".warc.gz")
        n_records = 0
        n_bytes = 0
        with storage.create(f"{folder}/{file_name}") as file:
            for first_record_chunk in chain([first_file_chunk], chunks):
                n_records += 1
                n_bytes += _write_record(
                    file, chain([first_record_chunk], chunks), level
                )
                if n_bytes >= archive_bytes:
                    break
        yield to_record_batch([(file_name, n_records, n_bytes)], ARCHIVE_SCHEMA)


def _write_record(file: BinaryIO, chunks: Iterator[tuple], level: int) -> int:
    """Write one record's chunks as a single gzip member and return its compressed size in bytes."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    digest = hashlib.sha256()
    size = 0
    for header, data, final_digest in chunks:
        digest.update(data)
        size += file.write(
            compressor.compress(header or b"") + compressor.compress(data)
        )
        if final_digest is not None:
            if final_digest != digest.hexdigest():
                break
            return size + file.write(
                compressor.compress(_RECORD_END) + compressor.flush()
            )
    raise ValueError("The chunks of a record are incomplete or out of order")


def read_archives(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Read the WARC files listed in the ``path`` column and yield batches of record chunks."""
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with io.BufferedReader(storage.open_file(path), 1 << 20) as file:
            stream = (
                gzip.GzipFile(fileobj=file)
                if file.peek(2).startswith(_GZIP_MAGIC)
                else file
            )
            rows, buffered_bytes = [], 0
            for row in read_chunks(stream, chunk_bytes):
                rows.append(row)
                buffered_bytes += len(row[3]) + 1024
                if buffered_bytes >= SLICE_BYTES:
                    yield to_record_batch(rows, CHUNK_SCHEMA)
                    rows, buffered_bytes = [], 0
            yield to_record_batch(rows, CHUNK_SCHEMA)


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Yield each record's payload as ``CHUNK_SCHEMA`` rows.

    The payload is the body for HTTP messages and the entire content block otherwise.
    """
    while version := stream.readline(_VERSION_LINE_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version!r}")
        headers = _read_headers(stream)
        if not headers.get("content-length", "").isdecimal():
            raise ValueError(
                f"The record {headers.get('warc-record-id')} has no valid Content-Length"
            )
        remaining = int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            remaining -= _skip_http_header(stream, remaining, chunk_bytes)

        digest, size = hashlib.sha256(), remaining
        for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
            stop = min(start + chunk_bytes, size)
            data = stream.read(stop - start)
            if len(data) < stop - start:
                raise EOFError("The archive ends inside a record")
            digest.update(data)
            is_last = stop == size
            yield (
                headers.get("warc-record-id"),
                chunk_no,
                is_last,
                data,
                stop,
                digest.hexdigest(),
                headers if is_last else None,
            )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    for line in stream:
        text = line.decode(errors="replace")
        if text in ("\r\n", "\n"):
            return headers
        if text[0] in " \t" and name:
            headers[name] += f" {text.strip()}"
        else:
            field, _, value = text.partition(":")
            name = field.lower()
            headers[name] = value.strip()
    raise EOFError("The archive ends inside a record")


def _skip_http_header(stream: BinaryIO, block_bytes: int, chunk_bytes: int) -> int:
    """Skip past the first blank line and return the number of bytes consumed.

    A malformed response may contain no line breaks, so lines are also read in chunks.
    """
    skipped, tail = 0, b"\n"
    while chunk := stream.readline(min(block_bytes - skipped, chunk_bytes)):
        skipped = skipped + len(chunk)
        tail = tail[-2:] + chunk
        if tail.endswith((b"\n\r\n", b"\n\n")):
            break
    return skipped
