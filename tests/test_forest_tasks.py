"""Test how forest training is distributed across Spark tasks."""

from collections import Counter
from unittest import mock

import numpy as np

from flatmarket import limits
from flatmarket.ml import forest
from flatmarket.ml.forest import QUICK_NODE_ROWS, ForestSettings, RankedRows
from tests.support import assert_same_rows, settings
from tests.test_forest import FEATURES, PROBLEM, sample, table


def test_skewed_nodes_are_balanced_across_tasks():
    left_sizes = np.random.default_rng(0).integers(20_000, 140_000, 35)
    node_sizes = dict(enumerate([*left_sizes, *(280_000 - left_sizes)]))
    rows_per_task = Counter()
    for node_id, task_id in forest._assign_nodes_to_tasks(node_sizes, 24).items():
        rows_per_task[task_id] += node_sizes[node_id]
    assert (
        rows_per_task.total() == sum(node_sizes.values())
        and max(rows_per_task.values()) < 1.1 * rows_per_task.total() / 24
    )


def test_large_table_is_split_into_one_block_per_core(spark):
    df = table(spark, *sample(6 * QUICK_NODE_ROWS))
    with mock.patch.object(type(spark.sparkContext), "defaultParallelism", 6):
        assert RankedRows(df, PROBLEM, FEATURES)._blocks.count() == 6


def test_tree_groups_share_data_passes_and_finish_sequentially(spark):
    ranked_rows = RankedRows(table(spark, *sample(400)), PROBLEM, FEATURES)
    params = ForestSettings(n_trees=6, max_depth=4)
    single_group_forest = ranked_rows.fit(params)
    with (
        settings(spark, {limits.TASK_ROWS.key: 400}),
        mock.patch.object(type(spark.sparkContext), "defaultParallelism", 1),
        mock.patch.object(forest, "QUICK_NODE_ROWS", 400),
        mock.patch.object(ranked_rows, "_step", wraps=ranked_rows._step) as step_spy,
        mock.patch.object(
            ranked_rows, "_finish", wraps=ranked_rows._finish
        ) as finish_spy,
    ):
        three_group_forest = ranked_rows.fit(params)
    assert len(step_spy.call_args_list[0].args[1]) == 6 and step_spy.call_count <= 6
    assert [len(call.args[1]) for call in finish_spy.call_args_list] == [4, 4, 4]
    assert_same_rows(three_group_forest.nodes, single_group_forest.nodes, tolerance=0)
