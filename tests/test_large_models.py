"""Test scoring with models that are too large to broadcast."""

from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql import GroupedData
from pyspark.sql.functions import col, when

from flatmarket import limits
from flatmarket.ml import scoring
from flatmarket.ml.forest import ForestSettings, fit_forest
from flatmarket.ml.kernels import tree_files
from flatmarket.scratch import frees_scratch
from tests.support import assert_same_rows, settings
from tests.test_forest import FEATURES, PROBLEM, sample, table


@pytest.mark.parametrize("combine_rule", ["mean", "sum"])
def test_tasks_read_trees_without_broadcast_or_cogroup(spark, combine_rule):
    df = table(spark, *sample(200))
    forest = fit_forest(df, PROBLEM, FEATURES, ForestSettings(n_trees=12, max_depth=4))
    # Deliberately drop nodes so that some tree traversals end without a leaf value.
    model = replace(
        forest,
        nodes=forest.nodes.filter("node_id % 7 > 0"),
        combine_rule=combine_rule,
        base_value=3.0,
    )
    df = df.union(df).withColumn("smooth", when(col("id") % 9 > 0, col("smooth")))
    low_limits_conf = {
        limits.BROADCAST_ROWS.key: 0,
        limits.TASK_ROWS.key: 20,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        "spark.sql.files.maxRecordsPerFile": 25,
    }
    with (
        settings(spark, low_limits_conf),
        mock.patch.object(GroupedData, "cogroup", side_effect=AssertionError),
        mock.patch.object(scoring, "_broadcast", side_effect=AssertionError),
    ):
        predictions_df = frees_scratch(scoring.predict)(df, model, "p")
        assert scoring.predict(df.limit(0), model, "p").isEmpty()
    assert_same_rows(predictions_df, scoring.predict(df, model, "p"))


def test_spark_only_file_system_is_reported_unreadable():
    assert not tree_files.can_read("viewfs://store/shared/part-00000.parquet")
