"""Compare the aggregation-based split search with the single-task search, without Spark, on multi-step inputs."""

from functools import reduce

import numpy as np
import pytest

from flatmarket.ml.kernels.node_search import DONE, NodeRows, Search, add_tallies
from flatmarket.ml.kernels.subtrees import ForestSettings, grow


def generate_random_rows(rng: np.random.Generator, n: int) -> np.ndarray:
    x = [
        rng.normal(size=n),
        rng.integers(0, 20, n),
        rng.integers(0, 21, n),
        rng.random(n) * (rng.random(n) < 0.1),
    ]
    x += [np.ones(n), np.round(rng.exponential(size=n), 1)]
    y = (
        9000
        + 300 * rng.standard_t(2, n)
        + 40 * rng.choice([0, 1, 20]) * np.sin(3 * x[rng.integers(len(x))])
    )
    values = np.column_stack([*x, np.round(y, rng.choice([-2, 6]))])
    return values[np.argsort(values[:, -1])]


@pytest.mark.parametrize("loss", ["absolute", "squared"])
@pytest.mark.parametrize(
    "n_rows, n_tables", [(3, 20), (40, 60), (900, 40), (30_000, 4)]
)
def test_distributed_split_search_matches_single_task_search(loss, n_rows, n_tables):
    rng = np.random.default_rng(n_rows)
    for seed in range(n_tables):
        settings = ForestSettings(
            1, 1, 2, rng.integers(1, 4), loss, rng.choice([None, 2]), seed=seed
        )
        values, weights = generate_random_rows(rng, n_rows), rng.poisson(1, n_rows) + (
            np.arange(n_rows) == 0
        )
        ranks = np.column_stack(
            [np.unique(column, return_inverse=True)[1] for column in values.T]
        )
        bounds = np.append(0, np.cumsum(ranks.max(axis=0) + 1))
        in_bag = np.flatnonzero(weights)
        blocks = [
            NodeRows(values[idx], ranks[idx] + bounds[:-1], weights[idx])
            for idx in (in_bag[::2], in_bag[1::2])
        ]

        search = Search.begin(1, bounds, values[0, -1], settings)
        n_steps = 0
        while search.step != DONE:
            search = search.advance(
                reduce(add_tallies, map(search.tally, blocks)), settings
            )
            n_steps = n_steps + 1

        root = grow(
            np.ones(len(in_bag), int), values[in_bag], weights[in_bag], settings
        ).to_pylist()[0]
        assert n_steps <= 8 and (search.size, search.value) == pytest.approx(
            (root["n_samples"], root["leaf_value"])
        )
        assert ([*search.tests["input_no"], None][0], search.threshold) == (
            root["input_no"],
            root["threshold"],
        )


@pytest.mark.parametrize("loss", ["absolute", "squared"])
def test_split_search_handles_empty_first_block(loss):
    settings = ForestSettings(1, 1, 2, 1, loss)
    ranks = np.array([[0, 2], [1, 3]])
    rows = NodeRows(np.array([[1.0, 10.5], [2.0, 20.25]]), ranks, np.ones(2, int))
    blocks = [NodeRows(*(array[:0] for array in rows)), rows]
    search = Search.begin(1, np.array([0, 2, 4]), 0.0, settings)
    while search.step != DONE:
        search = search.advance(
            reduce(add_tallies, map(search.tally, blocks)), settings
        )
    assert (search.size, search.value, search.threshold) == (2, 15.375, 1.0)
