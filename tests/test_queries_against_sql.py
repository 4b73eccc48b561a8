"""Check that every query expressible in SQL returns the same rows as its brute-force reference SQL."""

import pytest

from flatmarket import schemas
from flatmarket.queries import QUERIES, sql
from tests import odd_tables
from tests.support import assert_same_rows, data_dir, run_sql, settings

QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]


def assert_query_matches_sql(spark, folder: str, name: str) -> None:
    assert_same_rows(
        QUERIES[name](spark, folder), run_sql(folder, sql.build_statement(name))
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, shared_first_steps, name):
    assert_query_matches_sql(spark, data_dir("sf0.001"), name)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, shared_first_steps, odd_dir, name):
    assert_query_matches_sql(spark, odd_dir, name)


@pytest.mark.parametrize(
    "name", ["standardize_cells", "one_hot_categories", "error_histogram"]
)
def test_matches_sql_with_single_sale_and_empty_train_split(
    spark, shared_first_steps, one_sale_dir, name
):
    assert_query_matches_sql(spark, one_sale_dir, name)


@pytest.mark.parametrize(
    "name", ["model_cells", "k_nearest_stations", "stream_station_features"]
)
def test_matches_sql_without_stations_or_centers(spark, tmp_path, name):
    assert_query_matches_sql(
        spark, odd_tables.write(tmp_path, metro_stations=[], saved_centers=[]), name
    )


def test_declared_schemas_match_sample_data(spark):
    for name in schemas.TABLES.keys() - {"saved_categories"}:
        assert spark.read.parquet(
            f"{data_dir('sf0.001')}/{name}.parquet"
        ).dtypes == list(schemas.TABLES[name].items())
