"""SimHash fingerprinting and near-duplicate linking within buckets."""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash

from flatmarket.llm.kernels.graphs import union_components

SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the 64-bit SimHash of a text's word shingles. Lowercasing and whitespace splitting are ASCII-only."""
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for chunk in batched(map(b" ".join, shingles), 50_000):
        digests = np.frombuffer(
            b"".join([xxhash.xxh64_digest(shingle, SEED) for shingle in chunk]),
            np.uint8,
        )
        bit_counts += (
            np.unpackbits(digests).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def link_buckets(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges that connect each bucket's fingerprints within Hamming distance ``radius``.

    The input must be sorted by ``bucket``. The output has fewer edges than the input has rows.
    """
    pending_rows = None
    for batch in batches:
        rows = (
            batch if pending_rows is None else pa.concat_batches([pending_rows, batch])
        )
        buckets = rows["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        pending_rows = rows.slice(last_bucket_start)
        yield _spanning_edges(rows.slice(0, last_bucket_start), radius)
    if pending_rows is not None:
        yield _spanning_edges(pending_rows, radius)


def _spanning_edges(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    buckets = batch["bucket"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    nodes, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    active_idx, offset = np.arange(len(buckets)), 1
    while len(active_idx := active_idx[active_idx + offset < bucket_ends[active_idx]]):
        match_idx = active_idx[
            np.bitwise_count(
                fingerprints[active_idx] ^ fingerprints[active_idx + offset]
            )
            <= radius
        ]
        union_components(roots, node_idx[match_idx], node_idx[match_idx + offset])
        offset += 1
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"child": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )
