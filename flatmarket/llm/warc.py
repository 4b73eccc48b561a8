"""Write and read WARC archives using a DataFrame of payload chunks.

Each record is a sequence of rows with the same record id and increasing chunk numbers. Its digest is updated
incrementally per chunk, so payloads of any size can be streamed through a bounded buffer.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    expr,
    format_string,
    length,
    lit,
    md5,
    nullif,
    regexp_replace,
    replace,
    sequence,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flatmarket import files
from flatmarket.llm import groups
from flatmarket.llm.batching import configure_arrow_batch_size
from flatmarket.llm.kernels import records
from flatmarket.llm.text import null_to_empty, sha256
from flatmarket.operators.joins import Lookup
from flatmarket.scratch import materialize

CHUNK_BYTES = 64 << 10
PAGE_ID_FIELD = "WARC-Page-ID"

_MANIFEST = "manifest.parquet"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = 1 << 30,
    gzip_level: int = 3,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder accessible to all executors.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as
    a response and the others as revisits that refer to it. The manifest, which Spark commits last, lists the valid
    archives; failed or retried tasks may leave orphan files in the folder.

    A null ``html`` becomes an empty payload, and a null or empty ``url`` becomes ``about:blank``. Line breaks in URLs
    are percent-encoded. Duplicate rows produce duplicate records with the same record id, and all rows with a
    payload's smallest id are responses. Null ids sort last. Other columns are ignored, and empty input produces an
    empty manifest.
    """
    location = files.qualify_path(pages.sparkSession, folder)
    write_partition = partial(
        records.write_archives,
        folder=location,
        archive_bytes=archive_bytes,
        level=gzip_level,
    )
    chunks = _split_into_chunks(
        _build_records(
            configure_arrow_batch_size(pages), captured_at, min_revisit_bytes
        ),
        chunk_bytes,
    )
    chunks.mapInArrow(
        write_partition, from_arrow_schema(records.ARCHIVE_SCHEMA)
    ).write.parquet(f"{location}/{_MANIFEST}")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each archive that ``write_warc`` committed to a folder."""
    location = files.qualify_path(spark, folder)
    manifest = spark.read.schema(from_arrow_schema(records.ARCHIVE_SCHEMA)).parquet(
        f"{location}/{_MANIFEST}"
    )
    return manifest.select(concat(lit(f"{location}/"), "file").alias("path"))


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read payload chunks from the plain or gzipped WARC files in the ``path`` column, one task per file.

    Returns ``record_id``, ``chunk_no``, ``is_last``, ``data``, and the payload's ``bytes_so_far`` and SHA-256
    ``digest_so_far``. The last chunk also has the record's ``headers``, keyed by lowercase name. An empty payload
    produces one empty chunk. A truncated or malformed archive raises an error.
    """
    paths = archives.select("path").repartition(max(1, archives.count()))
    return paths.mapInArrow(
        partial(records.read_archives, chunk_bytes=chunk_bytes),
        from_arrow_schema(records.CHUNK_SCHEMA),
    )


def describe_pages(chunks: DataFrame) -> DataFrame:
    """Return one metadata row per response or revisit record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``.
    Size and digest are computed from the bytes actually read. A revisit gets its size, digest and ``refers_to`` page
    id from the referenced response; all three are null if that response is missing.
    """
    headers = col("headers")
    metadata = materialize(
        chunks.where("is_last").select(
            headers[PAGE_ID_FIELD.lower()].try_cast("long").alias("page_id"),
            col("bytes_so_far").alias("payload_bytes"),
            col("digest_so_far").alias("payload_digest"),
            headers["warc-type"].alias("record_type"),
            lit(None).cast("long").alias("refers_to"),
            headers["warc-target-uri"].alias("url"),
            coalesce(headers["warc-refers-to"], "record_id").alias("original"),
        )
    )
    responses, revisits = (
        metadata.where(col("record_type") == kind) for kind in ("response", "revisit")
    )
    revisited = responses.join(
        revisits.select("original").distinct(), "original", "left_semi"
    )
    originals = revisited.select(
        "original", "payload_bytes", "payload_digest", col("page_id").alias("refers_to")
    )
    unresolved = revisits.drop("payload_bytes", "payload_digest", "refers_to")
    resolved = Lookup.of(originals.distinct(), ["original"]).join(unresolved, "left")
    return responses.unionByName(resolved).drop("original")


def _build_records(
    pages: DataFrame, captured_at: str, min_revisit_bytes: int
) -> DataFrame:
    """Return ``record_id``, ``head`` (all bytes before the payload), the ``payload`` to store, and its ``digest``."""
    url = coalesce(nullif(null_to_empty("url"), lit("")), lit("about:blank"))
    captures = pages.select(
        col("page_id").cast("long"),
        replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A")).alias(
            "url"
        ),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha256("payload"))
    record_key = concat_ws(" ", "digest", "page_id", "url", lit(captured_at))
    captures = captures.withColumn("record_id", _record_id(record_key))

    dedup_candidates = captures.where(length("payload") >= min_revisit_bytes)
    first_capture = F.min(
        when(col("page_id").isNotNull(), struct("page_id", "record_id"))
    ).alias("first")
    duplicates = (
        groups.summarize(dedup_candidates, ["digest"], first_capture)
        .where("group_rows > 1")
        .dropna(subset="first")
    )
    captures = Lookup.of(duplicates.select("digest", "first"), ["digest"]).join(
        captures, "left"
    )

    is_revisit = col("first").isNotNull() & ~col("page_id").eqNullSafe(
        col("first.page_id")
    )
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_header = format_string(_HTTP_HEADER, length("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": col("url"),
        PAGE_ID_FIELD: col("page_id"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("first.record_id")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header).cast("long") + length(stored_payload),
    }
    # A null field value produces a null line, which concat_ws skips.
    header_lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return captures.select(
        "record_id",
        concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), http_header)
        .cast("binary")
        .alias("head"),
        stored_payload.alias("payload"),
        when(is_revisit, sha256(lit(""))).otherwise(col("digest")).alias("digest"),
    )


def _record_id(name: Column) -> Column:
    """Return a name-based (version 3) UUID, which is deterministic across task retries."""
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _split_into_chunks(warc_records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each payload into chunks. The first has the record's ``head`` and the last its expected ``final_digest``."""
    last_chunk_no = expr(f"int(greatest(length(payload) - 1, 0) div {chunk_bytes})")
    chunk_no = col("chunk_no")
    return warc_records.withColumn(
        "chunk_no", explode_outer(sequence(lit(0), last_chunk_no))
    ).select(
        "record_id",
        "chunk_no",
        when(chunk_no == 0, col("head")).alias("head"),
        substring("payload", chunk_no * chunk_bytes + 1, chunk_bytes).alias("data"),
        when(chunk_no == last_chunk_no, col("digest")).alias("final_digest"),
    )
