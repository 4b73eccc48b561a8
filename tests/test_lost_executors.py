"""Test that query results are unchanged when all shuffle output is repeatedly lost."""

import pytest

from flatmarket import limits
from flatmarket.queries import QUERIES, sql
from tests.support import assert_same_rows, losing_executors, run_sql, settings


@pytest.mark.parametrize("name", ["model_cells", "expanding_folds"])
def test_results_are_unchanged_after_executor_loss(spark, odd_dir, name):
    shuffle_heavy_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        limits.GROUP_ROWS.key: 200,
    }
    with settings(spark, shuffle_heavy_conf), losing_executors(spark, name):
        result = QUERIES[name](spark, odd_dir).toArrow()
    assert_same_rows(result, run_sql(odd_dir, sql.build_statement(name)))
