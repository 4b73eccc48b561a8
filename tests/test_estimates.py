"""Test that approximate quantiles stay within their stated rank error bounds."""

import math

import numpy as np
import pytest

from flatmarket.queries import estimates, sql
from tests import odd_tables
from tests.support import data_dir, run_sql

pytestmark = pytest.mark.usefixtures("shared_first_steps")


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else data_dir("sf0.01")


def run_exact_query(folder: str, query_name: str):
    return run_sql(folder, sql.build_statement(query_name)).to_pandas()


def assert_near_rank(
    estimate: float | None, values, quantile: float, relative_error: float
) -> None:
    sorted_values = np.sort(values.dropna())
    if len(sorted_values) == 0:
        assert estimate is None
        return
    rank = quantile * len(sorted_values)
    rank_tolerance = relative_error * len(sorted_values) + 1
    min_rank, max_rank = np.clip(
        [math.floor(rank - rank_tolerance), math.ceil(rank + rank_tolerance)],
        1,
        len(sorted_values),
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_price_outlier_bounds(spark, folder):
    prices = run_exact_query(folder, "complete_sales").price_per_sqrtm
    (bounds,) = estimates.approx_price_fence(spark, folder).collect()
    assert_near_rank(bounds.q1, prices, 0.25, 0.001)
    assert_near_rank(bounds.q3, prices, 0.75, 0.001)
    lower = bounds.q1 - 1.5 * (bounds.q3 - bounds.q1)
    upper = bounds.q3 + (bounds.q3 - bounds.q1)
    assert (bounds.lower_bound, bounds.upper_bound) == (lower, upper)
    assert (bounds.n_below, bounds.n_above) == (
        (prices < lower).sum(),
        (prices > upper).sum(),
    )
    assert (bounds.n_kept, bounds.n_rows) == (
        prices.between(lower, upper).sum(),
        len(prices),
    )


def test_approx_postal_medians(spark, folder):
    sales = run_exact_query(folder, "fill_postal_median")
    prices_by_postal_code = sales.valeur_fonciere.mask(sales.was_filled).groupby(
        sales.code_postal
    )
    actual = estimates.approx_postal_medians(spark, folder).collect()
    assert len(actual) == prices_by_postal_code.ngroups
    for row in actual:
        prices = prices_by_postal_code.get_group(row.code_postal)
        assert (row.n_priced, row.n_missing) == (prices.count(), prices.isna().sum())
        assert_near_rank(row.median_value, prices, 0.5, 0.001)


def test_approx_cell_medians(spark, folder):
    sales_by_cell = run_exact_query(folder, "dated_sales").groupby(
        ["code_postal", "year", "month"]
    )
    actual = estimates.approx_cell_medians(spark, folder).collect()
    assert len(actual) == sales_by_cell.ngroups
    for row in actual:
        sales = sales_by_cell.get_group(row[:3])
        assert row.n_sales == len(sales)
        for name in row.__fields__[4:]:
            assert_near_rank(row[name], sales[name], 0.5, 0.01)


def test_approx_profile(spark, folder):
    register = run_sql(folder, "FROM mutations").to_pandas()
    actual = estimates.approx_profile(spark, folder).collect()
    assert [row.column_name for row in actual] == list(register)
    for row in actual:
        values = register[row.column_name].dropna()
        assert row.n_filled == len(values)
        if values.dtype == object:
            assert (
                row.n_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
                and row.q1 is None
            )
            continue
        assert row.n_distinct is None
        assert (row.min_value, row.max_value) == (
            min(values, default=None),
            max(values, default=None),
        )
        for name, quantile in (("q1", 0.25), ("median_value", 0.5), ("q3", 0.75)):
            assert_near_rank(row[name], values, quantile, 0.01)


def test_estimates_handle_empty_input(spark, tmp_path):
    folder = odd_tables.write(tmp_path, mutations=[])
    assert estimates.approx_price_fence(spark, folder).collect() == [
        (0, None, None, None, None, 0, 0, 0)
    ]
    assert {row[1:4] for row in estimates.approx_profile(spark, folder).collect()} == {
        (0, 0, None),
        (0, None, None),
    }
