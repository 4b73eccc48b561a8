"""Queries that build the clean tables and audit the cleaning steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from flatmarket.operators.quantiles import compute_column_quantiles
from flatmarket.plans.cleaning import PRICE, PRICE_M2, Fence, impute_prices
from flatmarket.plans.loading import CLEAN_SALES, CLEAN_STATIONS
from flatmarket.queries.inputs import Inputs
from flatmarket.queries.registry import query
from flatmarket.scratch import resolve_output_folder
from flatmarket.sources.tables import write_table_version


@query
def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean apartment sales, with prices imputed, price per square metre added and outliers removed."""
    return write_table_version(
        Inputs(spark, data_dir).cleaning.sales,
        resolve_output_folder(spark, output_dir),
        CLEAN_SALES,
    )


@query
def clean_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the city's metro stations with their postal codes."""
    return write_table_version(
        Inputs(spark, data_dir).stations(),
        resolve_output_folder(spark, output_dir),
        CLEAN_STATIONS,
    )


@query
def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning rule, by postal code."""
    return Inputs(spark, data_dir).cleaning.funnel()


@query
def fill_postal_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each apartment sale with its postal code's median price, which is used to impute missing prices."""
    pipeline = Inputs(spark, data_dir).cleaning
    imputed_df = impute_prices(pipeline.candidates, pipeline.medians)
    return imputed_df.select(
        "id_mutation", "code_postal", PRICE, "postal_median", "was_filled"
    )


@query
def price_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quantiles of the price per square metre, the outlier bounds and sale counts on either side."""
    prices = Inputs(spark, data_dir).cleaning.prices
    q1, median, q3, p90 = compute_column_quantiles(
        prices, [PRICE_M2], [0.25, 0.5, 0.75, 0.9]
    )[PRICE_M2]
    quantiles = {"q1": q1, "median_value": median, "q3": q3, "p90": p90}
    fence = Fence(q1, q3)
    return prices.agg(
        count("*").alias("n_rows"),
        *[lit(value).cast("double").alias(name) for name, value in quantiles.items()],
        *fence.bounds,
        *fence.tally(),
    )


@query
def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales dropped solely as price outliers, for review."""
    return Inputs(spark, data_dir).cleaning.outliers()
