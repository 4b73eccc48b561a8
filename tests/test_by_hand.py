"""Test report tables on small synthetic inputs against hand-computed values."""

import pytest

from flatmarket import schemas
from flatmarket.functions.errors import ACTUAL, PREDICTED, error_columns
from flatmarket.operators.reshape import create_small_df
from flatmarket.plans import error_tables
from flatmarket.plans.cleaning import CleaningPipeline
from flatmarket.plans.station_context import ROOMS, STATION, SURFACE, StationContext
from tests.support import make_df, make_sale


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    return sorted(tuple(row) for row in df.select(*columns).collect())


@pytest.fixture(scope="module")
def scored(spark):
    """Return scored cells with errors of -100, 0, 50, 300 and null."""
    cells = [
        ("m", 75001, "2025-01", 1000.0, 900.0),
        ("m", 75001, "2025-02", 2000.0, 2000.0),
        ("m", 75002, "2025-01", 5000.0, 5050.0),
        ("m", 75003, "2025-01", 1200.0, 1500.0),
        ("m", 75004, "2025-01", 9000.0, None),
    ]
    key_schema = {
        "model_key": "string",
        "code_postal": "bigint",
        "year_month": "string",
    }
    return create_small_df(
        spark, cells, {**key_schema, ACTUAL: "double", PREDICTED: "double"}
    ).withColumns(error_columns(False))


def test_error_histogram(scored):
    bins = collect_sorted_rows(
        error_tables.compute_error_histogram(scored, 4),
        "bin_no",
        "bin_start",
        "bin_end",
        "n_cells",
    )
    assert bins == [(1, -100, 0, 1), (2, 0, 100, 2), (3, 100, 200, 0), (4, 200, 300, 1)]


def test_best_and_worst_predictions(scored):
    assert collect_sorted_rows(
        error_tables.get_best_and_worst_predictions(scored, 2),
        "side",
        "error_rank",
        "code_postal",
        "abs_pct_error",
    ) == [
        ("best", 1, 75001, 0),
        ("best", 2, 75002, 1),
        ("worst", 1, 75003, 25),
        ("worst", 2, 75001, 10),
    ]


def test_top_postal_codes(scored):
    ranked_df = error_tables.rank_postal_codes(
        error_tables.aggregate_errors_by_postal_code(scored)
    )
    postal_codes = [
        code
        for *_, code in collect_sorted_rows(
            ranked_df, "ranking", "postal_rank", "code_postal"
        )
    ]
    by_count = [75001, 75003, 75002]
    by_error = [75003, 75001, 75002]
    by_price = [75002, 75001, 75003]
    assert postal_codes == by_count + by_error + by_price


def test_cleaning_funnel(spark):
    # One row fails each rule. The null price is imputed with the median, and the 100x price is an IQR outlier.
    row_overrides = [{}] * 4 + [
        {"type_local": "Maison"},
        {"nature_mutation": "Echange"},
        {"surface_reelle_bati": 9.0},
    ]
    row_overrides += [
        {"valeur_fonciere": None},
        {"latitude": None},
        {"valeur_fonciere": 5e7},
    ]
    funnel_df = CleaningPipeline(
        make_df(
            spark, [make_sale(**overrides) for overrides in row_overrides], schemas.SALE
        )
    ).funnel()
    assert funnel_df.collect() == [(75001, 10, 9, 8, 7, 1, 6, 5)]


def test_station_imputation_audit(spark):
    # In the training split, A's surfaces have mean 30 and stddev 10, B has one sale (null stddev), and C has no sales.
    sales = [
        ("train", "A", 20.0),
        ("train", "A", 30.0),
        ("train", "A", 40.0),
        ("train", "B", 70.0),
    ]
    sales += [("test", "A", 99.0), ("test", "B", 99.0), ("test", "C", 99.0)]
    schema = {"split": "string", STATION: "string", SURFACE: "double", ROOMS: "double"}
    sales_df = create_small_df(spark, [(*sale, 2.0) for sale in sales], schema)
    audit = {
        row.column_name: row[1:]
        for row in StationContext.learn(sales_df).audit(sales_df).collect()
    }
    assert audit["station_avg_surface"] == (0, 1, (3 * 30 + 70) / 4)
    assert audit["station_surface_std"] == (1, 2, 10)
    assert audit["station_tx_count"] == (0, 1, (3 * 3 + 1) / 4)
