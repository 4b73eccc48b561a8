import hashlib
import struct
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from flatmarket.llm import bpe, queries
from flatmarket.llm.codepoints import codepoint_classes
from flatmarket.llm.kernels import pretokenize
from flatmarket.llm.kernels.batches import to_bytes_and_offsets
from flatmarket.llm.kernels.byte_pairs import Codec
from tests.llm.support import (
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
    tokenizer_path,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS = st.lists(
    st.text("  \n\t\xa0\x1c''strevmldSé9٣!😀", max_size=12), max_size=6
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(ranks):
    return Codec(ranks, codepoint_classes())


@pytest.fixture(scope="module")
def pretokenizer():
    return pretokenize.Pretokenizer(codepoint_classes())


@given(texts=EDGE_CASE_TEXTS)
@settings(max_examples=600, deadline=None, database=None)
def test_pretokenizer_splits_match_regex(pretokenizer, texts):
    data, offsets = to_bytes_and_offsets(pa.array(texts, pa.string()))
    boundaries = pretokenizer.cuts(data, offsets)
    pieces = [
        data[start:stop].tobytes().decode()
        for start, stop in zip(boundaries, boundaries[1:])
    ]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


@given(texts=EDGE_CASE_TEXTS | st.lists(st.text()))
@settings(max_examples=200, deadline=None, database=None)
def test_token_ids_match_tiktoken_and_round_trip(codec, library, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize(
    ("pattern", "kind"),
    [
        (r"\p{L}", pretokenize.LETTER),
        (r"\p{N}", pretokenize.NUMBER),
        (r"\s", pretokenize.SPACE),
    ],
)
def test_codepoint_classes_match_tiktoken(pattern, kind):
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    all_chars = "".join(
        chr(codepoint)
        for codepoint in range(sys.maxunicode + 1)
        if not 0xD800 <= codepoint < 0xE000
    )
    matched = bytes(matcher.encode_ordinary(all_chars)).decode()
    assert (codepoint_classes() == kind).nonzero()[0].tolist() == list(
        map(ord, matched)
    )


def test_decode_rejects_offsets_from_different_vocabulary(codec):
    ids, offsets = codec.encode(pa.array(["né hello"]))
    assert offsets.to_pylist() == [[0, 1, 3]]
    with pytest.raises(ValueError, match="offsets"):
        codec.decode(ids, pa.array([[0, 2, 3]]))


def test_encode_and_verify_handles_edge_cases(spark, library):
    docs = [
        (1, None),
        (2, ""),
        (None, "<|endoftext|>"),
        (3, "it's"),
        (3, "it's"),
        (4, "ab" * 15_000),
    ]
    docs += [(5, generate_text(5, 400_000)), (6, "after the long one ")]

    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        return doc_id, len(ids), *digests

    actual = collect_sorted_rows(
        queries.encode_and_verify(table(spark, docs)),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == sort_rows(
        build_expected_row(doc_id, text or "") for doc_id, text in docs
    )
    assert queries.encode_and_verify(table(spark, [])).count() == 0


def test_replaces_invalid_utf8_bytes(spark, ranks):
    # The text is corrupted on purpose.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    assert (
        bpe.decode_tokens(bpe.encode_texts(docs, ranks), ranks).first().decoded
        == "a\ufffdb".encode()
    )
