"""Deterministic sampling for random forests. Each draw hashes the seed and a key, so any task can reproduce it."""

import math
from itertools import accumulate

import numpy as np

# Poisson(1) CDF: the probability of sampling a row at most 0, 1, 2, ... times.
_POISSON_CDF = np.array(
    list(accumulate(math.exp(-1) / math.factorial(k) for k in range(16)))
)


def bootstrap_counts(
    row_hashes: np.ndarray, seed: int, tree_id: int, attempt: int
) -> np.ndarray:
    """Return how many times each row appears in a tree's bootstrap sample. Rows are sampled independently."""
    uniform_samples = (
        _hashes(row_hashes, 1, [seed, tree_id, attempt])[:, 0] >> 11
    ) / 2**53
    return np.searchsorted(_POISSON_CDF, uniform_samples, side="right")


def sample_candidate_inputs(
    node_ids: np.ndarray, n_features: int, max_features: int | None, seed: int
) -> np.ndarray:
    """Sample candidate feature indices for each node, sorted ascending so that ties go to the lowest index."""
    if not max_features:
        return np.tile(np.arange(n_features), (len(node_ids), 1))
    return np.sort(
        _hashes(node_ids, n_features, seed).argsort(axis=1)[:, :max_features], axis=1
    )


def _hashes(keys: np.ndarray, n_hashes: int, seed: int | list[int]) -> np.ndarray:
    """Hash each key with ``n_hashes`` hash functions built from random odd multipliers."""
    hashes = keys.astype(np.uint64)[:, None]
    for multipliers in np.random.default_rng(seed).integers(
        2**64, size=(3, n_hashes), dtype=np.uint64
    ):
        hashes = (hashes ^ hashes >> 32) * (multipliers | 1)
    return hashes
