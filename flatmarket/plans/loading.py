"""Loading job that builds the clean sales and stations tables from raw CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from flatmarket.operators.profiling import count_missing_values, profile
from flatmarket.plans.cleaning import PRICE_M2, CleaningPipeline, select_city_stations
from flatmarket.plans.ingestion import (
    parse_sale_lines,
    parse_station_lines,
    write_parsed_tables,
)
from flatmarket.session import run_concurrently
from flatmarket.sources.csv_lines import LINE_KEY
from flatmarket.sources.exports import write_reports
from flatmarket.sources.tables import write_table_version

CLEAN_SALES = "clean_sales"
CLEAN_STATIONS = "clean_stations"


def load_and_clean(
    sale_lines: DataFrame, station_lines: DataFrame, folder: str
) -> list[DataFrame]:
    """Write the raw, quarantine and clean tables and the profiling reports. Return the clean sales and stations."""

    def load_sales() -> DataFrame:
        raw_df = write_parsed_tables(
            parse_sale_lines(sale_lines), folder, "raw_sales"
        ).drop(*LINE_KEY)
        clean_df = write_table_version(
            CleaningPipeline(raw_df, read_once=True).sales, folder, CLEAN_SALES
        )
        write_reports(
            folder,
            {
                "raw_sales_profile": profile(raw_df),
                "raw_sales_missing": count_missing_values(raw_df),
                "clean_sales_profile": profile(clean_df),
            },
        )
        return clean_df

    def load_stations() -> DataFrame:
        raw_df = write_parsed_tables(
            parse_station_lines(station_lines), folder, "raw_stations"
        ).drop(*LINE_KEY)
        write_reports(
            folder,
            {
                "raw_stations_profile": profile(raw_df),
                "raw_stations_missing": count_missing_values(raw_df),
            },
        )
        return write_table_version(select_city_stations(raw_df), folder, CLEAN_STATIONS)

    return run_concurrently(sale_lines.sparkSession, load_sales, load_stations)


def postal_overview(sales: DataFrame, stations: DataFrame) -> DataFrame:
    """Summarize the clean sales and stations for each postal code present in either table."""
    sale_stats = sales.groupBy("code_postal").agg(
        count("*").alias("n_sales"),
        avg(PRICE_M2).alias("mean_price_m2"),
        F.min("date_mutation").alias("first_date"),
        F.max("date_mutation").alias("last_date"),
    )
    station_counts = (
        stations.dropna(subset="code_postal")
        .groupBy("code_postal")
        .agg(count("*").alias("n_station_rows"))
    )
    return (
        sale_stats.join(station_counts, "code_postal", "full")
        .fillna(0, ["n_sales", "n_station_rows"])
        .select(
            "code_postal",
            "n_sales",
            "n_station_rows",
            "mean_price_m2",
            "first_date",
            "last_date",
        )
    )
