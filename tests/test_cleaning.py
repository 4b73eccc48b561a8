import pytest

from flatmarket import schemas
from flatmarket.plans.cleaning import CleaningPipeline
from flatmarket.queries import cleaning, inspection, loading, sql
from flatmarket.sources.tables import read_table
from tests.support import (
    NAN,
    assert_same_rows,
    data_dir,
    make_df,
    get_latest_version_path,
    run_sql,
    make_sale,
)

PARSED_FILE_VIEWS = {
    "mutations": sql.build_statement("ingest_yearly_files"),
    "metro_stations": sql.build_statement("ingest_station_files"),
}


def test_missing_column_raises_error(spark, tmp_path):
    make_df(spark, [make_sale()], schemas.SALE).drop("latitude").write.parquet(
        f"{tmp_path}/mutations.parquet"
    )
    with pytest.raises(ValueError, match="Missing columns: latitude"):
        cleaning.clean_transactions(spark, str(tmp_path))


def test_outlier_bounds_are_asymmetric_and_inclusive(spark):
    prices = [69, 70, 100, 100, 100, 110, 120, 120, 120, 140, 141]
    pipeline = CleaningPipeline(
        make_df(
            spark,
            [make_sale(valeur_fonciere=50.0 * price) for price in prices],
            schemas.SALE,
        )
    )
    assert (
        sorted(row.price_per_sqrtm for row in pipeline.sales.collect()) == prices[1:-1]
    )
    outliers = sorted(
        (row.price_per_sqrtm, row.side, row.bound)
        for row in pipeline.outliers().collect()
    )
    assert outliers == [(69, "low", 70), (141, "high", 140)]


def test_incomplete_candidates_still_count_towards_the_median(spark):
    rows = [
        make_sale(valeur_fonciere=100.0, latitude=None),
        make_sale(valeur_fonciere=300.0, date_mutation="2023-02-30"),
        make_sale(valeur_fonciere=9000.0, type_local="Maison"),
        make_sale(valeur_fonciere=NAN, nombre_pieces_principales=0.0),
        make_sale(valeur_fonciere=None, code_postal=75002),
    ]
    (clean_sale,) = CleaningPipeline(make_df(spark, rows, schemas.SALE)).sales.collect()
    assert (clean_sale.valeur_fonciere, clean_sale.nombre_pieces_principales) == (
        200,
        1,
    )


def test_load_job_writes_clean_tables_and_overwrites_on_rerun(spark, odd_dir, tmp_path):
    input_dir = data_dir("sf0.001")
    loading.load_and_clean_files(spark, odd_dir, str(tmp_path))
    summary_df = loading.load_and_clean_files(spark, input_dir, str(tmp_path))

    assert_same_rows(
        summary_df,
        run_sql(input_dir, sql.build_statement("postal_overview"), **PARSED_FILE_VIEWS),
    )
    for table_name, query_name in (
        ("clean_sales", "clean_transactions"),
        ("clean_stations", "clean_stations"),
    ):
        stored_df = read_table(spark, str(tmp_path), table_name)
        assert_same_rows(
            stored_df,
            run_sql(input_dir, sql.build_statement(query_name), **PARSED_FILE_VIEWS),
        )
    row_counts = {
        path.name: spark.read.csv(
            str(get_latest_version_path(path)), header=True
        ).count()
        for path in tmp_path.glob("reports/*")
    }
    assert row_counts == {
        "raw_sales_profile": 11,
        "raw_sales_missing": 12,
        "clean_sales_profile": 10,
        "raw_stations_profile": 7,
        "raw_stations_missing": 8,
    }


@pytest.mark.parametrize(
    "sample, whole",
    [
        (inspection.sample_transactions, cleaning.clean_transactions),
        (inspection.sample_stations, cleaning.clean_stations),
    ],
)
def test_samples_are_subsets_of_clean_tables(spark, odd_dir, sample, whole):
    sample_df = sample(spark, odd_dir)
    assert sorted(row.sample_no for row in sample_df.collect()) == list(range(1, 11))
    assert sample_df.drop("sample_no").exceptAll(whole(spark, odd_dir)).isEmpty()
