"""Byte pair encoding (BPE) and decoding for batches of texts."""

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from flatmarket.llm.kernels.batches import (
    to_bytes_and_offsets,
    to_binary_array,
    lengths_to_offsets,
)
from flatmarket.llm.kernels.piece_cache import PieceCache
from flatmarket.llm.kernels.pretokenize import Pretokenizer


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply all BPE merges, lowest rank first and leftmost on ties. Uses a heap to handle long pieces efficiently."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    end_by_start = dict(enumerate(range(1, size + 1)))
    start_by_end = list(range(-1, size))
    merge_heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int, middle: int, end: int) -> None:
        if (rank := ranks.get(piece[start:end])) is not None:
            heapq.heappush(merge_heap, (rank, start, middle, end))

    for start in range(size - 1):
        push_candidate(start, start + 1, start + 2)
    while merge_heap:
        _, start, middle, end = heapq.heappop(merge_heap)
        if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
            end_by_start[start], start_by_end[end] = end_by_start.pop(middle), start
            if start > 0:
                push_candidate(start_by_end[start], start, end)
            if end < size:
                push_candidate(start, end, end_by_start[end])
    return [ranks[piece[start:end]] for start, end in end_by_start.items()]


class Codec:
    """BPE encoder and decoder for a fixed vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int], char_classes: np.ndarray):
        self._pretokenizer = Pretokenizer(char_classes)
        self._cache = PieceCache(lambda piece: merge_pairs(piece, ranks))
        token_by_rank = {rank: token for token, rank in ranks.items()}
        token_bytes = pa.array(
            [token_by_rank.get(rank, b"") for rank in range(max(token_by_rank) + 1)]
        )
        self._spellings, self._spelling_offsets = to_bytes_and_offsets(token_bytes)
        self._lengths = np.diff(self._spelling_offsets)

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids and the starting byte offset of each token within that text."""
        data, text_offsets = to_bytes_and_offsets(texts)
        ids, id_offsets = self._cache.encode(
            data, self._pretokenizer.cuts(data, text_offsets), text_offsets
        )
        offsets = lengths_to_offsets(self._lengths[ids])[:-1] - np.repeat(
            text_offsets[:-1], np.diff(id_offsets)
        )
        row_splits = pa.array(id_offsets, pa.int32())
        return pa.ListArray.from_arrays(row_splits, ids), pa.ListArray.from_arrays(
            row_splits, offsets.astype(np.int32)
        )

    def decode(self, id_lists: pa.Array, offset_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, checking that the offsets match the token lengths."""
        ids, id_offsets = flatten(id_lists)
        if len(ids) and not (0 <= ids.min() and ids.max() < len(self._lengths)):
            raise ValueError("A token id is outside the vocabulary")
        lengths = self._lengths[ids]
        expected_offsets = lengths_to_offsets(lengths)
        text_offsets = expected_offsets[id_offsets]
        token_offsets = flatten(offset_lists)[0] + np.repeat(
            text_offsets[:-1], np.diff(id_offsets)
        )
        if not np.array_equal(token_offsets, expected_offsets[:-1]):
            raise ValueError(
                "The offsets do not fit the tokens; they were encoded with another vocabulary"
            )
        gather_idx = np.repeat(
            self._spelling_offsets[ids] - token_offsets, lengths
        ) + np.arange(expected_offsets[-1])
        return to_binary_array(self._spellings[gather_idx], text_offsets)


def flatten(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the offsets that delimit each list."""
    return list_array.flatten().to_numpy(), lengths_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )


def encode_rows(codec: Codec, rows: pa.RecordBatch) -> pa.RecordBatch:
    ids, offsets = codec.encode(rows["text"])
    return pa.record_batch(
        {"doc_id": rows["doc_id"], "token_ids": ids, "token_offsets": offsets}
    )


def decode_rows(codec: Codec, rows: pa.RecordBatch) -> pa.RecordBatch:
    ids, id_offsets = flatten(rows["token_ids"])
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "token_ids": rows["token_ids"],
            "packed_ids": to_binary_array(
                ids.astype("<u4").view(np.uint8), 4 * id_offsets
            ),
            "decoded": codec.decode(rows["token_ids"], rows["token_offsets"]),
        }
    )
