"""Byte-level BPE encoding and decoding using a merge ranks file. Neither requires a shuffle."""

import base64
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from flatmarket.llm.batching import configure_arrow_batch_size
from flatmarket.llm.codepoints import codepoint_classes
from flatmarket.llm.kernels.batches import WorkerCachedBroadcast, bounded_slices
from flatmarket.llm.kernels.byte_pairs import Codec, decode_rows, encode_rows
from flatmarket.llm.text import null_to_empty

Ranks = Mapping[bytes, int]

_ENCODED_SCHEMA = "doc_id long, token_ids array<int>, token_offsets array<int>"
_DECODED_SCHEMA = "doc_id long, token_ids array<int>, packed_ids binary, decoded binary"


def read_ranks(path: str) -> Ranks:
    """Read merge ranks from a local file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(fields[0]): int(fields[1]) for fields in lines if fields}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} does not rank every single byte")
    return ranks


def encode_texts(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Tokenize rows of ``doc_id`` and ``text``, without special tokens.

    Returns ``doc_id``, ``token_ids`` and ``token_offsets`` (the UTF-8 byte offset at which each token starts).

    Null or empty text yields no tokens, and invalid UTF-8 is replaced with U+FFFD. Texts are never truncated.
    Each input row produces one output row, including duplicates and rows with a null id. Other columns are ignored,
    and empty input produces empty output.
    """
    return _apply_codec_steps(
        _prepare_texts(docs), ranks, [encode_rows], _ENCODED_SCHEMA
    )


def decode_tokens(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each row produced by ``encode_texts``.

    Returns ``doc_id``, ``token_ids``, ``packed_ids`` (the ids as little-endian uint32) and the ``decoded`` bytes.
    Null arrays are treated as empty. Ids or offsets that are inconsistent with the vocabulary raise an error.
    """
    return _apply_codec_steps(
        df.select("doc_id", "token_offsets", "token_ids"),
        ranks,
        [decode_rows],
        _DECODED_SCHEMA,
    )


def encode_and_decode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_tokens`` so that each task uses one Python worker instead of two."""
    return _apply_codec_steps(
        _prepare_texts(docs), ranks, [encode_rows, decode_rows], _DECODED_SCHEMA
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), make_valid_utf8(null_to_empty("text")).alias("text")
    )


def _apply_codec_steps(
    df: DataFrame, ranks: Ranks, steps: Sequence[Callable], schema: str
) -> DataFrame:
    """Apply ``steps`` in order to size-bounded Arrow batches. The large payload column must come last in ``df``."""
    codec = WorkerCachedBroadcast(
        df.sparkSession, Codec, dict(ranks), codepoint_classes()
    )
    payload_column = df.columns[-1]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, payload_column):
            for step in steps:
                batch = step(codec.get(), batch)
            yield batch

    return configure_arrow_batch_size(df).mapInArrow(process_batches, schema)
