"""Test that iterative, passage-routing and file-writing operators return the same rows after losing shuffle output."""

import pytest

from flatmarket.llm import queries
from tests.support import assert_same_rows, data_dir, losing_executors, settings


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_groups",
        "repeated_passages",
        "warc_round_trip",
        "token_store_round_trip",
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, name):
    query = queries.QUERIES[name]
    folder = data_dir("sf0.001")
    baseline = query(spark, folder).toArrow()
    # Use more tasks than cores so that some tasks start only after an executor is lost.
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 32,
    }
    with settings(spark, shuffle_conf), losing_executors(spark, name):
        result = query(spark, folder).toArrow()
    assert_same_rows(result, baseline)
