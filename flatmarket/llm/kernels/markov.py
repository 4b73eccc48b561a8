"""Byte-level variable-order Markov models for short strings, with exact counts.

A *window* is a symbol followed by the ``order`` preceding symbols, most recent first. An *n-gram* is a window with
the positions beyond a given order masked; masking the symbol too leaves just the context. Both are stored verbatim
as fixed-width keys, so counts never collide.
"""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa

from flatmarket.llm.kernels.batches import to_bytes_and_offsets, to_binary_array

# Used both as left padding and as the end-of-string marker.
_BOUNDARY_SYMBOL = 256
_BLANK_SYMBOL = 257


class SymbolBatch:
    """The concatenated bytes of a batch of strings, each terminated by an end symbol, and their distinct ``windows``."""

    def __init__(self, strings: pa.Array, order: int):
        data, offsets = to_bytes_and_offsets(strings)
        symbols = np.insert(data.astype(np.uint16), offsets[1:], _BOUNDARY_SYMBOL)
        self._lengths = np.diff(offsets) + 1
        self.string_nos = np.repeat(np.arange(len(strings)), self._lengths)
        positions = np.arange(len(symbols)) - offsets[self.string_nos] - self.string_nos
        lagged = [
            np.where(positions >= lag, np.roll(symbols, lag), _BOUNDARY_SYMBOL)
            for lag in range(order + 1)
        ]
        encoded = _keys(np.column_stack(lagged)).dictionary_encode()
        self.windows = encoded.dictionary
        self.window_nos = encoded.indices.to_numpy()

    def count(self, is_allowed: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Count the occurrences of each ``gram`` in the ``blocked`` and ``allowed`` strings."""
        bin_idx = 2 * self.window_nos + is_allowed[self.string_nos]
        counts_by_label = (
            np.bincount(bin_idx, minlength=2 * len(self.windows)).reshape(-1, 2).T
        )
        for ngrams in iter_ngrams(self.windows):
            encoded = ngrams.dictionary_encode()
            counts = [
                np.bincount(encoded.indices.to_numpy(), weights).astype(np.int64)
                for weights in counts_by_label
            ]
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["gram", "blocked", "allowed"]
            )

    def means(self, window_values: np.ndarray) -> np.ndarray:
        """Average ``window_values`` (one per entry in ``windows``) over the symbols of each string."""
        return (
            np.bincount(
                self.string_nos, window_values[self.window_nos], len(self._lengths)
            )
            / self._lengths
        )


class NgramCounts:
    """In-memory counts for both models, built from a non-empty table of ``gram``, ``blocked`` and ``allowed``."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("gram")
        self._grams = _to_fixed_width_keys(table["gram"].combine_chunks())
        self._counts = np.column_stack((table["blocked"], table["allowed"]))

    def of(self, ngrams: pa.Array) -> np.ndarray:
        lookup_keys = _to_fixed_width_keys(ngrams)
        indices = np.minimum(
            self._grams.searchsorted(lookup_keys), len(self._grams) - 1
        )
        return self._counts[indices] * (self._grams[indices] == lookup_keys)[:, None]


def iter_ngrams(windows: pa.Array) -> Iterator[pa.Array]:
    """For each order starting at 0, yield the windows' context keys, then their context-plus-symbol keys."""
    symbols = to_bytes_and_offsets(windows)[0].view(np.uint16).reshape(len(windows), -1)
    lags = np.arange(symbols.shape[1])
    for order in lags:
        for min_lag in (1, 0):
            yield _keys(
                np.where((min_lag <= lags) & (lags <= order), symbols, _BLANK_SYMBOL)
            )


def log_likelihoods(
    counts: Iterable[np.ndarray], smoothing: float, min_context_count: int
) -> np.ndarray:
    """Compute the log-likelihood per window and model from n-gram counts in ``iter_ngrams`` order.

    The context is extended while its count is at least ``min_context_count``. Each order is smoothed by the one below.
    """
    probs = 1 / (_BOUNDARY_SYMBOL + 1)
    can_extend = True
    for context_counts, ngram_counts in batched(counts, 2):
        can_extend &= context_counts >= min_context_count
        probs = np.where(
            can_extend,
            (ngram_counts + smoothing * probs) / (context_counts + smoothing),
            probs,
        )
    return np.log(probs)


def _keys(symbols: np.ndarray) -> pa.Array:
    return to_binary_array(
        symbols.ravel().view(np.uint8),
        np.arange(len(symbols) + 1) * symbols.shape[1] * symbols.itemsize,
    )


def _to_fixed_width_keys(keys: pa.Array) -> np.ndarray:
    data, offsets = to_bytes_and_offsets(keys)
    return data.view(f"S{offsets[1]}")
