"""Content-defined anchors for sliding windows of text (winnowing: Schleimer et al., 2003).

A window's anchor is the minimum hash of its word n-grams. Identical windows have the same anchor regardless of
position, and adjacent windows usually share one. A *stretch* is the span of consecutive windows with the same anchor.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

from flatmarket.llm.kernels.batches import bounded_slices, lengths_to_offsets

MARK_SCHEMA = "doc_id long, start int, stop int, anchor long, digest long"

_HASH_BASE = 0x9E3779B97F4A7C13
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


class HashedWords:
    """Polynomial rolling hash over the concatenated words of a batch of texts, for hashing any word range."""

    def __init__(self, texts: pa.Array):
        words = [text.split() for text in texts.to_pylist()]
        self.text_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64
        )
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._unshift = np.cumprod(np.full(len(hashes), _HASH_BASE_INVERSE, np.uint64))

    def hash(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return ((self._sums[stops] - self._sums[starts]) * self._unshift[starts]).view(
            np.int64
        )


def mark_stretches(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per stretch of each text, with its word range, anchor and a digest of all its words."""
    ngram_size = max(1, window // 5)
    for batch in bounded_slices(batches, "text"):
        words = HashedWords(batch["text"])
        ngram_starts = np.arange(max(0, words.text_offsets[-1] - ngram_size + 1))
        min_hashes = _sliding_minimum(
            words.hash(ngram_starts, ngram_starts + ngram_size), window - ngram_size + 1
        )

        row_idx, starts = _expand_counts(
            np.maximum(np.diff(words.text_offsets) - window + 1, 0)
        )
        anchors = min_hashes[words.text_offsets[row_idx] + starts]
        boundaries = np.flatnonzero((starts == 0) | (anchors != np.roll(anchors, 1)))
        stops = (
            starts[boundaries] + np.diff(boundaries, append=len(starts)) + window - 1
        )
        yield _build_mark_batch(
            batch,
            words,
            row_idx[boundaries],
            starts[boundaries],
            stops,
            anchors[boundaries],
        )


def mark_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per window within each text's ``stretches``."""
    for batch in bounded_slices(batches, "text"):
        words = HashedWords(batch["text"])
        row_idx = np.repeat(
            np.arange(batch.num_rows), batch["stretches"].value_lengths().to_numpy()
        )
        starts, stops, anchors = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        stops = np.minimum(stops, np.diff(words.text_offsets)[row_idx])
        stretch_idx, window_offsets = _expand_counts(
            np.maximum(stops - starts - window + 1, 0)
        )
        starts = starts[stretch_idx] + window_offsets
        yield _build_mark_batch(
            batch,
            words,
            row_idx[stretch_idx],
            starts,
            starts + window,
            anchors[stretch_idx],
        )


def _build_mark_batch(
    batch: pa.RecordBatch,
    words: HashedWords,
    row_idx: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    anchors: np.ndarray,
) -> pa.RecordBatch:
    offsets = words.text_offsets[row_idx]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_idx),
            "start": starts.astype(np.int32),
            "stop": stops.astype(np.int32),
            "anchor": anchors,
            "digest": words.hash(offsets + starts, offsets + stops),
        }
    )


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and each repeat's zero-based position in its group."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - lengths_to_offsets(counts)[indices]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
