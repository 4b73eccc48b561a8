"""Tests for the single-task split search, without Spark."""

import tracemalloc
from unittest import mock

import numpy as np
import pytest

from flatmarket.ml.kernels import subtrees
from flatmarket.ml.kernels.subtrees import ForestSettings, grow
from tests.test_forest import FEATURE_NAMES, compute_valid_split_losses, sample


def test_gain_bounds_prune_most_candidates_and_keep_best_split():
    x, y = sample(5000)
    settings = ForestSettings(max_depth=1)
    values = np.column_stack([x, y])[np.argsort(y)]
    evaluation_counts = []
    original_gains = subtrees._Level._absolute_gains

    def gains_spy(*args):
        gains = original_gains(*args)
        evaluation_counts.append(gains.size)
        return gains

    with mock.patch.object(subtrees._Level, "_absolute_gains", gains_spy):
        root = grow(
            np.ones(len(y), int), values, np.ones(len(y), int), settings
        ).to_pylist()[0]
    losses = compute_valid_split_losses(x, y, settings)
    assert (FEATURE_NAMES[root["input_no"]], pytest.approx(root["threshold"])) == min(
        losses, key=losses.get
    )
    assert sum(evaluation_counts) < len(losses) / 4


@pytest.mark.parametrize("inputs_per_node", [None, 3])
def test_weighted_rows_are_not_replicated_in_memory(inputs_per_node):
    x, y = sample(3000)
    values = np.column_stack([x, y])[np.argsort(y)]
    settings = ForestSettings(max_depth=1, inputs_per_node=inputs_per_node)
    node_ids = np.ones(len(y), int)
    weights = np.full(len(y), 400)
    grow(node_ids, values, weights, settings)

    tracemalloc.start()
    try:
        root = grow(node_ids, values, weights, settings).to_pylist()[0]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert root["n_samples"] == weights.sum() and root["gain"] > 0
    assert peak_bytes < 4 * weights.sum()


def test_dense_ranks_distinguish_adjacent_floats():
    near_one = 1 + np.finfo(float).eps * np.arange(5)
    values = np.concatenate(
        [
            near_one,
            -near_one,
            [0.0, -0.0, 5e-324, -5e-324, np.inf, -np.inf, np.nan, -np.nan],
        ]
    )
    column = np.random.default_rng(0).choice(values, 300)
    assert (
        subtrees._dense_ranks(column).tolist()
        == np.unique(column, return_inverse=True)[1].tolist()
    )


def test_finds_best_weighted_split_despite_target_outlier():
    x, y = sample(2000)
    y[100] = 1e7
    order = np.argsort(y)
    settings = ForestSettings(max_depth=1)
    weights = np.random.default_rng(1).integers(1, 5, len(y))
    root = grow(
        np.ones(len(y), int), np.column_stack([x, y])[order], weights[order], settings
    ).to_pylist()[0]
    losses = compute_valid_split_losses(
        x.repeat(weights, axis=0), y.repeat(weights), settings
    )
    assert (FEATURE_NAMES[root["input_no"]], pytest.approx(root["threshold"])) == min(
        losses, key=losses.get
    )
