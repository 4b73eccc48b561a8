"""Test random forests against a recursive reference implementation, under low and high size limits."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from flatmarket import limits
from flatmarket.ml.forest import ForestSettings, fit_forest
from flatmarket.ml.model import Feature, TrainingColumns
from flatmarket.ml.scoring import predict_leaves, predict
from flatmarket.operators.reshape import create_small_df
from tests.support import assert_same_rows, settings

FEATURE_NAMES = ["smooth", "steps", "twin_of_steps", "mostly_zero", "constant", "noise"]
PROBLEM = TrainingColumns(FEATURE_NAMES, "target", ["id"])
FEATURES = [Feature(name) for name in FEATURE_NAMES]
ONE_TREE = ForestSettings(n_trees=1, bootstrap=False)


def sample(n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(4)
    continuous = rng.normal(size=n_rows)
    discrete = rng.integers(0, 6, n_rows)
    sparse = rng.random(n_rows) * (rng.random(n_rows) < 0.2)
    x = np.column_stack(
        [
            continuous,
            discrete,
            4 * discrete,
            sparse,
            np.ones(n_rows),
            rng.random(n_rows),
        ]
    )
    y = (
        9000
        + 900 * np.sin(2 * continuous)
        + 300 * discrete
        + 2000 * sparse
        + 200 * rng.standard_t(2, n_rows)
    )
    x[:25], y[:20] = x[0], y[0]
    return x, np.where(continuous > 1.2, 7000.0, y)


def table(spark, x: np.ndarray, y: np.ndarray):
    rows = [
        (row_id, *values, target)
        for row_id, (values, target) in enumerate(zip(x.tolist(), y.tolist()))
    ]
    return create_small_df(
        spark,
        rows,
        {"id": "bigint", **dict.fromkeys([*FEATURE_NAMES, "target"], "double")},
    )


def compute_loss(y: np.ndarray, loss: str) -> float:
    return np.abs(y - np.median(y)).sum() if loss == "absolute" else y.var() * len(y)


def compute_valid_split_losses(
    x: np.ndarray, y: np.ndarray, params: ForestSettings
) -> dict[tuple[str, float], float]:
    return {
        (name, threshold): compute_loss(y[values <= threshold], params.loss)
        + compute_loss(y[values > threshold], params.loss)
        for name, values in zip(FEATURE_NAMES, x.T)
        for threshold in (
            set(values)
            if len(set(values)) <= 20
            else np.quantile(values, np.linspace(5, 95, 20) / 100)
        )
        if params.min_leaf <= (values <= threshold).sum() <= len(y) - params.min_leaf
    }


def assert_valid_tree(
    nodes: dict, node_id: int, x: np.ndarray, y: np.ndarray, params: ForestSettings
) -> None:
    node = nodes[node_id]
    assert node.n_samples == len(y)
    assert node.leaf_value == pytest.approx(
        np.median(y) if params.loss == "absolute" else y.mean()
    )
    can_split = (
        len(y) >= params.min_split
        and node.node_depth < params.max_depth
        and y.min() < y.max()
    )
    split_losses = compute_valid_split_losses(x, y, params) if can_split else {}
    assert node.node_type == ("node" if split_losses else "leaf")
    if split_losses:
        left_mask = x[:, FEATURE_NAMES.index(node.feature_name)] <= node.threshold
        assert (node.feature_name, pytest.approx(node.threshold)) in list(split_losses)
        assert compute_loss(y[left_mask], params.loss) + compute_loss(
            y[~left_mask], params.loss
        ) == pytest.approx(min(split_losses.values()), abs=1e-6)
        assert node.gain == pytest.approx(
            compute_loss(y, params.loss) - min(split_losses.values()),
            abs=1e-6 * compute_loss(y, params.loss),
        )
        assert_valid_tree(nodes, node.left_id, x[left_mask], y[left_mask], params)
        assert_valid_tree(nodes, node.right_id, x[~left_mask], y[~left_mask], params)


@pytest.mark.parametrize("task_rows", [10**6, 150], ids=["in tasks", "in stages"])
@pytest.mark.parametrize(
    "rules",
    [ONE_TREE, replace(ONE_TREE, loss="squared", min_leaf=3, max_depth=6)],
    ids=lambda params: params.loss,
)
def test_every_node_uses_best_valid_split(spark, rules, task_rows):
    x, y = sample(400)
    with settings(spark, {limits.TASK_ROWS.key: task_rows}):
        tree = fit_forest(table(spark, x, y), PROBLEM, FEATURES, rules)
    assert_valid_tree(
        {node.node_id: node for node in tree.nodes.collect()}, 1, x, y, rules
    )


def test_large_unsplittable_node_becomes_leaf(spark):
    df = table(spark, np.ones((60, len(FEATURE_NAMES))), np.arange(60.0))
    with settings(spark, {limits.TASK_ROWS.key: 20}):
        (leaf,) = fit_forest(df, PROBLEM, FEATURES, ONE_TREE).nodes.collect()
    assert (leaf.node_type, leaf.leaf_value, leaf.n_samples) == ("leaf", 29.5, 60)


@pytest.mark.parametrize("inputs_per_node", [None, 3])
def test_size_limits_do_not_affect_nodes_or_predictions(spark, inputs_per_node):
    df = table(spark, *sample(300))
    params = ForestSettings(n_trees=4, inputs_per_node=inputs_per_node)
    with settings(spark, {limits.TASK_ROWS.key: 150, limits.BLOCK_ROWS.key: 50}):
        staged_forest = fit_forest(df, PROBLEM, FEATURES, params)
    default_forest = fit_forest(df, PROBLEM, FEATURES, params)
    assert_same_rows(
        staged_forest.nodes.drop("gain"), default_forest.nodes.drop("gain")
    )
    assert_same_rows(
        predict(df, staged_forest, "p"), predict(df, default_forest, "p"), tolerance=0
    )


@pytest.mark.parametrize("task_rows", [10**6, 200], ids=["in tasks", "in stages"])
def test_bootstrap_and_feature_sampling_are_random_and_independent_of_partitioning(
    spark, task_rows
):
    df = table(spark, *sample(300))
    params = ForestSettings(n_trees=30, inputs_per_node=1, max_depth=1)
    with settings(spark, {limits.TASK_ROWS.key: task_rows}):
        forest = fit_forest(df, PROBLEM, FEATURES, params)
        assert_same_rows(
            fit_forest(df.repartition(5), PROBLEM, FEATURES, params).nodes,
            forest.nodes,
            tolerance=0,
        )
    roots = forest.nodes.filter("node_depth = 0").collect()
    sample_sizes = [root.n_samples for root in roots]
    assert (
        len(roots) == 30
        and 285 < np.mean(sample_sizes) < 315
        and 8 < np.std(sample_sizes) < 30
    )
    assert len({root.feature_name for root in roots}) >= 5


def test_handles_single_row_and_empty_input(spark):
    x, y = sample(30)
    df = table(spark, x[:1], y[:1])
    forest = fit_forest(df, PROBLEM, FEATURES, ForestSettings(n_trees=200))
    assert forest.n_nodes == 200 and predict(df, forest, "p").first().p == y[0]
    assert (
        predict(df, fit_forest(df.limit(0), PROBLEM, FEATURES, ForestSettings()), "p")
        .first()
        .p
        is None
    )


@pytest.mark.parametrize("max_nodes", [70, 0], ids=["whole subtrees", "level by level"])
def test_non_broadcast_scoring_matches_broadcast_scoring(spark, max_nodes):
    df = table(spark, *sample(200))
    forest = fit_forest(df, PROBLEM, FEATURES, ForestSettings(n_trees=5, max_depth=4))
    assert forest.n_nodes > 70
    df = df.withColumn("smooth", when(col("id") % 9 > 0, col("smooth")))
    with settings(
        spark,
        {
            limits.BROADCAST_ROWS.key: 70,
            limits.TASK_NODES.key: max_nodes,
            limits.TASK_ROWS.key: 2,
        },
    ):
        predictions_df = predict(df, forest, "p")
        leaves_df = predict_leaves(df, forest, ["id"])
    assert_same_rows(predictions_df, predict(df, forest, "p"))
    assert_same_rows(leaves_df, predict_leaves(df, forest, ["id"]))


def test_constant_target_is_predicted_exactly_by_every_scoring_strategy(spark):
    price = 10674.821253753064
    df = table(spark, sample(30)[0], np.full(30, price))
    forest = fit_forest(df, PROBLEM, FEATURES, ForestSettings(n_trees=200))
    for zeroed_limits in (
        [],
        [limits.BROADCAST_ROWS],
        [limits.BROADCAST_ROWS, limits.TASK_NODES],
    ):
        with settings(spark, {limit.key: 0 for limit in zeroed_limits}):
            assert {row.p for row in predict(df, forest, "p").collect()} == {price}


@pytest.mark.parametrize(
    "wrong", [{"loss": "huber"}, {"max_depth": 99}, {"n_trees": 0}, {"min_leaf": 0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        ForestSettings(**wrong)
