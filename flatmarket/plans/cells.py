"""Sales aggregated by postal code and month. Each group, or *cell*, is one observation for training and prediction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    mode,
    zeroifnull,
)

from flatmarket.functions.dates import month_label, month_parts
from flatmarket.functions.numeric import deterministic_mean
from flatmarket.operators.quantiles import compute_exact_quantiles, build_median_specs
from flatmarket.operators.ranking import with_row_number
from flatmarket.operators.reshape import create_small_df, stack
from flatmarket.operators.splits import (
    TEST,
    TRAIN,
    assign_expanding_window_fold,
    is_train_split,
    stratified_split,
)
from flatmarket.plans.station_context import RELATIVE_FEATURES, STATION_STAT_COLUMNS

TARGET = "price_per_sqrtm"
MONTH_KEY = ["code_postal", "year_month"]
CELL_KEY = ["split", "code_postal", "year", "month"]

MONTHLY_MEASURES = [
    TARGET,
    "nombre_pieces_principales",
    "surface_reelle_bati",
    "valeur_fonciere",
    "longitude",
    "latitude",
]
MONTHLY_SCHEMA = {
    "code_postal": "bigint",
    "year_month": "string",
    "n_sales": "bigint",
    **dict.fromkeys(MONTHLY_MEASURES, "double"),
}
ACTIVITY_COLUMNS = [
    "transaction_count",
    "historical_tx_count",
    "total_transactions_train",
    "market_activity_ratio",
]

# Apartment and location features aggregated per cell.
DESCRIPTORS = [
    "nombre_pieces_principales",
    "surface_reelle_bati",
    "surface_per_piece",
    "longitude",
    "latitude",
    "days_since_start",
    "geo_cluster",
    "dist_center",
    "nearest_metro_dist_km",
    *STATION_STAT_COLUMNS,
    *RELATIVE_FEATURES,
    "metro_count_300m",
    "metro_count_500m",
    "very_close_to_metro",
    "is_studio",
    "is_large",
]
CELL_COLUMNS = [
    *CELL_KEY,
    TARGET,
    "valeur_fonciere",
    *DESCRIPTORS,
    "date_mutation",
    *ACTIVITY_COLUMNS,
]

FOLD_ORDERS = {
    "time": ["year", "month", "code_postal"],
    "postal": ["code_postal", "year", "month"],
}


def with_month_label(sales: DataFrame) -> DataFrame:
    return sales.withColumns(month_parts()).withColumn("year_month", month_label())


def monthly_means(sales: DataFrame) -> DataFrame:
    """Compute ``n_sales`` and the unweighted means of ``MONTHLY_MEASURES`` by postal code and month."""
    return (
        sales.withColumns(month_parts())
        .groupBy("code_postal", "year", "month")
        .agg(
            count("*").alias("n_sales"),
            *[deterministic_mean(name).alias(name) for name in MONTHLY_MEASURES]
        )
        .select(
            "code_postal",
            month_label().alias("year_month"),
            "n_sales",
            *MONTHLY_MEASURES
        )
    )


def hold_out_months(monthly_cells: DataFrame) -> DataFrame:
    """Assign a random 25% of each postal code's months to test. ``n_code_cells`` is the postal code's month count."""
    return stratified_split(
        monthly_cells, "code_postal", ["year_month"]
    ).withColumnRenamed("stratum_size", "n_code_cells")


def count_sales_per_cell(split_sales: DataFrame) -> DataFrame:
    """Compute each cell's ``transaction_count`` and its first and last sale dates."""
    return (
        split_sales.withColumns(month_parts())
        .groupBy(*CELL_KEY)
        .agg(
            count("*").alias("transaction_count"),
            F.min("date_mutation").alias("first_date"),
            F.max("date_mutation").alias("last_date"),
        )
    )


def postal_history(cell_counts: DataFrame) -> DataFrame:
    """Sum the training sales from ``count_sales_per_cell`` by postal code, as ``historical_tx_count``."""
    return (
        cell_counts.filter(is_train_split())
        .groupBy("code_postal")
        .agg(F.sum("transaction_count").alias("historical_tx_count"))
    )


def compute_postal_activity(cell_counts: DataFrame, history: DataFrame) -> DataFrame:
    """Compute ``ACTIVITY_COLUMNS``, comparing each cell's sale count with the ``postal_history`` of its postal code.

    A postal code with no training sales gets a historical count of 0, and its ratio uses the mean count
    across postal codes instead.
    """
    mean_tx_count = lit(history.agg(avg("historical_tx_count")).first()[0]).cast(
        "double"
    )
    return (
        cell_counts.join(history, "code_postal", "left")
        .withColumn(
            "total_transactions_train", coalesce("historical_tx_count", mean_tx_count)
        )
        .withColumn(
            "market_activity_ratio",
            col("transaction_count") / col("total_transactions_train"),
        )
        .fillna(0, "historical_tx_count")
        .select(*CELL_KEY, *ACTIVITY_COLUMNS)
    )


def model_cells(enriched_sales: DataFrame, activity: DataFrame) -> DataFrame:
    """Aggregate sales into cells and join the output of ``compute_postal_activity``.

    ``enriched_sales`` must include the split, all features and the station context. Coordinates use the mean,
    the cluster the mode and the date the minimum. All other columns use the exact median, which is robust to outliers.
    """
    non_median_aggs = {
        "longitude": deterministic_mean("longitude"),
        "latitude": deterministic_mean("latitude"),
        # The built-in mode keeps one counter per cluster, so its memory use is independent of cell size.
        "geo_cluster": mode("geo_cluster", deterministic=True),
        "date_mutation": F.min("date_mutation"),
    }
    median_cols = [
        name
        for name in (TARGET, "valeur_fonciere", *DESCRIPTORS)
        if name not in non_median_aggs
    ]
    cells = compute_exact_quantiles(
        enriched_sales.select(*CELL_KEY, *median_cols, *non_median_aggs),
        CELL_KEY,
        build_median_specs(median_cols),
        [expr.alias(name) for name, expr in non_median_aggs.items()],
        sizes=activity.withColumnRenamed("transaction_count", "count"),
    )
    return cells.join(activity, CELL_KEY).select(*CELL_COLUMNS)


def with_folds(
    train_cells: DataFrame, fold_counts: dict[str, int], ordering: str = "time"
) -> DataFrame:
    """Number the cells by ``FOLD_ORDERS[ordering]`` and add a fold column for each name and count in ``fold_counts``."""
    numbered_cells = with_row_number(train_cells, FOLD_ORDERS[ordering], "cell_no")
    n_cells = numbered_cells.count()
    return numbered_cells.withColumns(
        {
            name: assign_expanding_window_fold("cell_no", n_cells, n_folds)
            for name, n_folds in fold_counts.items()
        }
    )


def summarize_splits(split_sales: DataFrame) -> DataFrame:
    """Return the sale count, cell count and date range for the train split, the test split and ``all``."""
    cells = count_sales_per_cell(split_sales).withColumn(
        "split", explode(array("split", lit("all")))
    )
    placeholder_rows = create_small_df(
        split_sales.sparkSession, [(TRAIN,), (TEST,), ("all",)], {"split": "string"}
    )
    return (
        stack([cells, placeholder_rows])
        .groupBy("split")
        .agg(
            zeroifnull(F.sum("transaction_count")).alias("n_sales"),
            count("transaction_count").alias("n_cells"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
