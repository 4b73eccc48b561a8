"""Encode pre-tokenized text, caching token IDs to avoid re-encoding frequent pieces."""

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from flatmarket.llm.kernels.batches import (
    to_bytes_and_offsets,
    to_binary_array,
    lengths_to_offsets,
)

_SLOT_BITS = 20
_KEY_BYTES = 16
_MAX_IDS = 8
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class PieceCache:
    """Direct-mapped 50 MB cache of token IDs for short pieces. Keys contain the full piece, so hits are exact."""

    def __init__(self, encode_piece: Callable[[bytes], Sequence[int]]):
        self._encode_piece = encode_piece
        self._keys = np.zeros((1 << _SLOT_BITS, 2), np.uint64)
        self._ids = np.zeros((1 << _SLOT_BITS, _MAX_IDS), np.int32)
        self._counts = np.zeros(1 << _SLOT_BITS, np.uint8)

    def encode(
        self, data: np.ndarray, boundaries: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of the pieces delimited by ``boundaries`` and the token offset of each text.

        Every text must start on a piece boundary.
        """
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        keys, fits_key = _build_cache_keys(pieces.dictionary)
        slots = ((keys ^ keys >> 29) @ _MULTIPLIERS >> 64 - _SLOT_BITS).astype(int)
        is_hit = fits_key & (self._keys[slots] == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        encoded = list(
            map(
                self._encode_piece,
                pieces.dictionary.take(misses).to_numpy(zero_copy_only=False),
            )
        )
        hit_counts = self._counts[slots[hits]]
        miss_counts = np.fromiter(map(len, encoded), int)
        hit_ids = self._ids[slots[hits]][np.arange(_MAX_IDS) < hit_counts[:, None]]
        miss_ids = np.fromiter(chain.from_iterable(encoded), np.int32)

        cacheable = np.flatnonzero(fits_key[misses] & (miss_counts <= _MAX_IDS))
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        to_cache = cacheable[first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[misses[to_cache]],
            miss_counts[to_cache],
        )
        self._ids[target_slots] = _gather_windows(
            miss_ids, lengths_to_offsets(miss_counts)[to_cache], _MAX_IDS
        )

        id_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.concatenate((hit_counts, miss_counts))),
            np.concatenate((hit_ids, miss_ids)),
        )
        ordered_ids = id_lists.take(
            np.argsort(np.concatenate((hits, misses)), kind="stable")[
                pieces.indices.to_numpy()
            ]
        )
        return (
            ordered_ids.values.to_numpy(),
            ordered_ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )


def _build_cache_keys(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded keys with a trailing length byte, and a mask of the pieces that fit without truncation."""
    data, offsets = to_bytes_and_offsets(pieces)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES).astype(np.uint8)
    keys = _gather_windows(data, offsets[:-1], _KEY_BYTES) * (
        np.arange(_KEY_BYTES, dtype=np.uint8) < lengths[:, None]
    )
    keys[:, -1] = lengths
    return keys.view(np.uint64), lengths < _KEY_BYTES


def _gather_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return sliding_window_view(np.pad(values, (0, width)), width)[starts]
