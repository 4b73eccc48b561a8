import random

import pytest

from flatmarket import schemas
from flatmarket.plans.corrections import RegisterTable
from flatmarket.queries import loading, sql
from flatmarket.sources.tables import read_table
from tests import odd_tables
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    make_df,
    make_feed_record,
    run_sql,
    make_sale,
    stop_before_marking,
)

MERGE_CORRECTIONS_SQL = sql.build_statement("merge_feed_corrections")


def test_merge_is_order_independent_atomic_and_idempotent(spark, odd_dir, tmp_path):
    records = run_sql(odd_dir, "FROM mutation_feed").to_pylist()
    random.Random(1).shuffle(records)
    batches = [make_df(spark, records[i::3], schemas.FEED) for i in range(3)]
    register = RegisterTable(spark, str(tmp_path))
    register.initialize(read_table(spark, odd_dir, "mutations"))
    initial_snapshot = register.read().toArrow()

    with stop_before_marking("0001"), pytest.raises(SimulatedJobFailure):
        register.merge(batches[0])
    assert_same_rows(register.read(), initial_snapshot)

    for batch_df in [*batches, batches[0]]:
        register.merge(batch_df)
    assert_same_rows(register.read(), run_sql(odd_dir, MERGE_CORRECTIONS_SQL))


def test_refreshed_means_match_full_recompute(spark, odd_dir):
    changes_df = loading.refresh_monthly_means(spark, odd_dir)
    means_sql = sql.build_statement("monthly_means")
    after_df = changes_df.filter("status != 'deleted'").drop(
        "status", "n_before", "price_before"
    )
    assert_same_rows(
        after_df, run_sql(odd_dir, means_sql, mutations=MERGE_CORRECTIONS_SQL)
    )

    before_df = changes_df.filter("status != 'inserted'").selectExpr(
        "code_postal",
        "year_month",
        "n_before AS n_sales",
        "price_before AS price_per_sqrtm",
    )
    assert_same_rows(before_df, run_sql(odd_dir, means_sql).select(before_df.columns))


def test_refresh_upserts_and_deletes_and_rerun_writes_no_data(spark, tmp_path):
    register = [
        make_sale(id_mutation="stays"),
        make_sale(id_mutation="moves", code_postal=75002),
    ]
    feed = [
        make_feed_record(1, "moves", 1, code_postal=75003),
        make_feed_record(2, "new", 1),
    ]
    input_dir = odd_tables.write(
        tmp_path / "in", mutations=register, mutation_feed=feed
    )
    output_dir = tmp_path / "out"

    def run_refresh() -> list[tuple]:
        changes_df = loading.refresh_monthly_means(spark, input_dir, str(output_dir))
        return sorted(
            tuple(row)
            for row in changes_df.select(
                "code_postal", "status", "n_before", "n_sales"
            ).collect()
        )

    assert run_refresh() == [
        (75001, "kept", 1, 2),
        (75002, "deleted", 1, 0),
        (75003, "inserted", 0, 1),
    ]
    assert run_refresh() == [(75001, "kept", 2, 2), (75003, "kept", 1, 1)]
    assert not list(max(output_dir.glob("monthly_means/*")).rglob("*.parquet"))
