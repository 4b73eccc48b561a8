"""Read and write token store files: shards of raw token IDs and index parts.

An index part contains the magic bytes, the level and word counts (8 bytes each), the ``PerfectHash``, and one
``SLOT_DTYPE`` entry per key. All numbers are little-endian.
"""

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from flatmarket.llm.kernels import storage
from flatmarket.llm.kernels.batches import (
    SLICE_BYTES,
    bounded_slices,
    to_bytes_and_offsets,
    to_binary_array,
    lengths_to_offsets,
)
from flatmarket.llm.kernels.perfect_hash import PerfectHash, splitmix64
from flatmarket.llm.kernels.piece_cache import PieceCache

MAGIC = b"TOKMPH01"
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)


class TextEncoder:
    """Encodes text with a Hugging Face tokenizer. Special token strings are treated as ordinary text.

    For a plain byte-level tokenizer, texts are first split at guaranteed token boundaries, so the library encodes
    each distinct piece once.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = PieceCache(self._encode_piece)
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._is_plain_byte_level = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and all(token["special"] for token in config["added_tokens"])
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token offset of each text."""
        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._is_plain_byte_level:
            is_boundary[1:-1] = _guaranteed_boundaries(data, text_offsets)
        is_boundary[text_offsets] = True
        return self._cache.encode(data, np.flatnonzero(is_boundary), text_offsets)

    def _encode_piece(self, piece: bytes) -> list[int]:
        return self._tokenizer.encode(piece.decode(), add_special_tokens=False).ids


def _guaranteed_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that the byte-level pre-tokenizer is guaranteed to split.

    It always splits between an ASCII letter and a following ASCII non-letter, on both sides of a newline that
    precedes a visible ASCII character, and before a space or newline adjacent to a visible ASCII character.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = data - np.uint8(0x21) < 0x5E
    is_visible_in_same_text = np.append(is_visible, False)
    is_visible_in_same_text[text_offsets] = False
    is_separator = (data == 0x20) | (data == 0x0A)
    ends_word = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return (
        ends_word
        | is_separator[1:] & (is_visible[:-1] | is_visible_in_same_text[2:])
        | (data[:-1] == 0x0A) & is_visible[1:]
    )


def write_shard(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    folder: str,
    eos_id: int,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    """Write token IDs to a new shard file and yield each document's location.

    Input must be sorted by ``doc_id``. Rows are deduplicated on ``doc_id``, keeping the first.
    """
    slices = bounded_slices(batches, "text")
    if (batch := next(slices, None)) is None:
        return
    file_name = storage.unique_name(".ids")
    tokens_written = 0
    last_key = None
    with storage.create(f"{folder}/{file_name}") as file:
        while batch is not None:
            keys = batch["doc_id"].to_numpy()
            batch, last_key = (
                batch.filter(np.append(keys[0] != last_key, keys[1:] != keys[:-1])),
                keys[-1],
            )
            ids, offsets = encoder.encode(batch["text"])
            file.write(np.insert(ids.astype(id_type), offsets[1:], eos_id))
            offsets = tokens_written + offsets + np.arange(len(offsets))
            locations = {
                "file": pa.repeat(file_name, batch.num_rows),
                "offset": offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **locations})
            batch, tokens_written = next(slices, None), offsets[-1]


def write_index_part(entries: pa.Table, path: str) -> None:
    keys = entries["doc_id"].to_numpy()
    hash_fn = PerfectHash.build(keys)
    slots = hash_fn.slots(keys)
    table = np.zeros(len(keys), SLOT_DTYPE)
    table["fingerprint"][slots] = splitmix64(keys, 0)
    for field in SLOT_DTYPE.names[1:]:
        table[field][slots] = entries[field].to_numpy()
    sizes = np.array([len(hash_fn.level_words), len(hash_fn.words)], "<u8")
    with storage.create(path) as file:
        file.write(
            MAGIC
            + b"".join(
                part.tobytes()
                for part in (sizes, hash_fn.level_words, hash_fn.words, table)
            )
        )


def locate(keys: np.ndarray, path: str) -> pa.Table:
    """Return ``doc_id``, ``offset``, ``shard`` and ``n_tokens`` for keys whose fingerprint matches their index slot."""
    with storage.open_file(path) as file:
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{path} is not part of a token index")
        sizes = np.frombuffer(file.read(16), "<u8").tolist()
        hash_fn = PerfectHash(
            *(np.frombuffer(file.read(8 * size), "<u8") for size in sizes)
        )
        table = np.frombuffer(file.read(), SLOT_DTYPE)
    entries = table[hash_fn.slots(keys)]
    is_match = entries["fingerprint"] == splitmix64(keys, 0)
    return pa.table(
        {
            "doc_id": keys[is_match],
            **{field: entries[field][is_match] for field in SLOT_DTYPE.names[1:]},
        }
    )


def read_payloads(
    batches: Iterable[pa.RecordBatch], folder: str, id_type: str
) -> Iterator[pa.RecordBatch]:
    """Read each row's token IDs from its shard into ``packed_ids``.

    Expects rows sorted by ``file`` and ``offset``. Contiguous ranges are coalesced into a single read.
    """
    width = np.dtype(id_type).itemsize
    for batch in batches:
        for file_name in batch["file"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["file"], file_name))
            offsets = rows["offset"].to_numpy()
            lengths = rows["n_tokens"].to_numpy()
            starts_new_run = (offsets[1:] != (offsets + lengths)[:-1]) | (
                np.diff(offsets // SLICE_BYTES) != 0
            )
            with storage.open_file(f"{folder}/{file_name}") as file:
                for run in np.split(
                    np.arange(rows.num_rows), np.flatnonzero(starts_new_run) + 1
                ):
                    bounds = lengths_to_offsets(lengths[run])
                    ids = np.frombuffer(
                        file.read_at(width * bounds[-1], width * offsets[run[0]]),
                        id_type,
                        bounds[-1],
                    )
                    packed = to_binary_array(
                        ids.astype("<u4").view(np.uint8), 4 * bounds
                    )
                    yield rows.take(run).drop_columns(["file", "offset"]).append_column(
                        "packed_ids", packed
                    )
