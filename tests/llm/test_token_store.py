import shutil
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flatmarket.llm.kernels.perfect_hash import PerfectHash
from flatmarket.llm.kernels.token_files import TextEncoder
from flatmarket.llm.token_store import TokenStore
from tests.llm.support import (
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
    tokenizer_path,
)

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def load(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module", params=[BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def tokenizer_and_encoder(request):
    tokenizer = load(request.param)
    return tokenizer, TextEncoder(tokenizer.to_str())


@given(
    texts=st.lists(
        st.text("   \n\t\xa0'slé9!😀", max_size=15)
        | st.text()
        | st.just("a <|endoftext|>"),
        max_size=5,
    )
)
@settings(max_examples=1000, deadline=None, database=None)
def test_piecewise_encoding_matches_full_text_encoding(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("n_keys", [1, 2, 65, 50_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = np.arange(n_keys) * 1024 - 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert 64 * len(perfect_hash.words) <= 3.5 * n_keys + 256


def test_documents_are_stored_in_order_and_fetched_by_key(spark, tmp_path):
    texts = {7 * n - 50: generate_text(n, n) for n in range(200)} | {
        -(2**63): None,
        2**63 - 1: generate_text("long", 100_000),
    }
    rows = [
        *texts.items(),
        (20, texts[20]),
        (27, "zzz is not the smallest text"),
        (None, "no key"),
    ]
    TokenStore.write(
        table(spark, rows),
        str(tmp_path),
        tokenizer_path(BYTE_LEVEL_TOKENIZER),
        end_id=0,
        keys_per_part=10,
    )
    shutil.copy(
        next(tmp_path.glob("shards/*.ids")), tmp_path / "shards" / "of-a-lost-task.ids"
    )

    tokenizer = load(BYTE_LEVEL_TOKENIZER)
    expected = {}
    start = 0
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected[doc_id] = (doc_id, start, len(ids), struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)

    store = TokenStore.open(spark, str(tmp_path))
    columns = ("doc_id", "start", "n_tokens", "packed_ids")
    assert collect_sorted_rows(store.fetch(store.keys()), *columns) == sort_rows(
        expected.values()
    )
    lookup_keys = table(
        spark, [(key, "") for key in (None, 20, 20, 1000, *range(2000, 4000))]
    )
    assert collect_sorted_rows(store.fetch(lookup_keys), *columns) == [
        expected[1000],
        expected[20],
    ]
    with pytest.raises(FileExistsError):
        TokenStore.write(
            table(spark, rows),
            str(tmp_path),
            tokenizer_path(BYTE_LEVEL_TOKENIZER),
            end_id=0,
        )


def test_does_not_overwrite_index_from_interrupted_write(spark, tmp_path):
    (tmp_path / "index").mkdir()
    with pytest.raises(FileExistsError, match="part of one"):
        TokenStore.write(
            table(spark, [(1, "a")]),
            str(tmp_path),
            tokenizer_path(BYTE_LEVEL_TOKENIZER),
            end_id=0,
        )


@pytest.mark.parametrize("rows", [[], [(1, "")]])
def test_tiny_stores_with_token_ids_above_uint16(spark, tmp_path, rows):
    store = TokenStore.write(
        table(spark, rows),
        str(tmp_path),
        tokenizer_path(BYTE_LEVEL_TOKENIZER),
        end_id=70_000,
    )
    fetched_df = store.fetch(spark.range(50).toDF("doc_id"))
    assert collect_sorted_rows(fetched_df, "doc_id", "packed_ids") == [
        (doc_id, struct.pack("<I", 70_000)) for doc_id, _ in rows
    ]
