import re

import pytest

from flatmarket.llm import queries, sql
from tests.llm.support import run_sql
from tests.support import assert_same_rows, data_dir


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
        (queries.warc_round_trip, sql.ARCHIVED_PAGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, query, statement):
    folder = data_dir("sf0.01")
    assert_same_rows(query(spark, folder), run_sql(folder, statement))


@pytest.mark.parametrize(
    "query", [queries.formatted_chats, queries.benchmark_overlap, queries.rule_verdicts]
)
def test_native_operator_plans_have_no_python_udfs_or_cross_joins(spark, query, capsys):
    query(spark, data_dir("sf0.001")).explain()
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
