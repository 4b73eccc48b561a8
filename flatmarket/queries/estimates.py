"""Fast approximate queries using fixed-size sketches. Counts and means in these results are still exact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    isnotnull,
    isnull,
    percentile_approx,
    year,
)

from flatmarket.functions.dates import month_parts
from flatmarket.functions.errors import PREDICTED
from flatmarket.operators.profiling import compute_approximate_profile
from flatmarket.plans.cleaning import PRICE, PRICE_M2, Fence
from flatmarket.queries.inputs import Inputs
from flatmarket.queries.registry import query

# An approximate quantile has a rank error of at most n / accuracy: 0.05% of rows for fine, 0.5% for coarse.
FINE_ACCURACY = 2000
COARSE_ACCURACY = 200


@query
def approx_price_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier bounds from approximate quartiles, with sale counts on either side."""
    prices = Inputs(spark, data_dir).cleaning.prices
    quartiles = prices.agg(
        percentile_approx(PRICE_M2, [0.25, 0.75], FINE_ACCURACY)
    ).first()[0]
    fence = Fence(*quartiles or (None, None))
    return prices.agg(
        count("*").alias("n_rows"), *fence.quartiles, *fence.bounds, *fence.tally()
    )


@query
def approx_postal_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each postal code's approximate median price and the number of sales that need imputation."""
    candidates = Inputs(spark, data_dir).cleaning.candidates.dropna(
        subset="code_postal"
    )
    return candidates.groupBy("code_postal").agg(
        count(PRICE).alias("n_priced"),
        count_if(isnull(PRICE)).alias("n_missing"),
        percentile_approx(PRICE, 0.5, FINE_ACCURACY).alias("median_value"),
    )


@query
def approx_cell_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median price, value, surface and room count of clean sales by postal code and month."""
    measure_columns = (
        PRICE_M2,
        PRICE,
        "surface_reelle_bati",
        "nombre_pieces_principales",
    )
    by_cell = (
        Inputs(spark, data_dir)
        .cleaning.sales.withColumns(month_parts())
        .groupBy("code_postal", "year", "month")
    )
    median_exprs = [
        percentile_approx(name, 0.5, COARSE_ACCURACY).alias(name)
        for name in measure_columns
    ]
    return by_cell.agg(count("*").alias("n_sales"), *median_exprs)


@query
def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the sales register in a single pass."""
    return compute_approximate_profile(Inputs(spark, data_dir).register())


@query
def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and the approximate median and 90th percentile of per-sale absolute errors, by year."""
    scored_df = Inputs(spark, data_dir).scored_sales().filter(isnotnull(PREDICTED))
    abs_error_quantiles = percentile_approx("abs_error", [0.5, 0.9], FINE_ACCURACY)
    return scored_df.groupBy(year("date_mutation").alias("year")).agg(
        count("*").alias("n_sales"),
        avg("abs_error").alias("mae"),
        abs_error_quantiles[0].alias("median_abs_error"),
        abs_error_quantiles[1].alias("p90_abs_error"),
        percentile_approx("abs_pct_error", 0.5, FINE_ACCURACY).alias(
            "median_abs_pct_error"
        ),
    )
