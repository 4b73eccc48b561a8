"""Queries for sale and cell features, train/test splits and validation folds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flatmarket.operators.reshape import stack
from flatmarket.operators.splits import is_train_split
from flatmarket.plans import cells
from flatmarket.plans.features import Origin, with_all_features, with_calendar_and_size
from flatmarket.plans.price_models import BOOSTING_FOLDS, FOREST_FOLDS
from flatmarket.plans.station_context import (
    RELATIVE_FEATURES,
    ROOMS,
    STATION,
    STATION_STAT_COLUMNS,
    SURFACE,
    StationContext,
)
from flatmarket.queries.inputs import Inputs
from flatmarket.queries.registry import query
from flatmarket.scratch import materialize
from flatmarket.session import map_concurrently, run_concurrently


@query
def calendar_and_size_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar features, distance to the city centre and size features for each clean sale."""
    sales = Inputs(spark, data_dir).sales()
    enriched = with_calendar_and_size(sales, Origin.of(sales))
    return enriched.select(
        "id_mutation",
        "date_mutation",
        SURFACE,
        ROOMS,
        *enriched.columns[len(sales.columns) :],
    )


@query
def transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean sales with calendar, size, metro and cluster features."""
    inputs = Inputs(spark, data_dir)
    return with_all_features(
        *run_concurrently(spark, inputs.sales, inputs.network, inputs.saved_centers)
    )


@query
def chrono_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the clean sales chronologically into train (earliest 80 percent) and test sets."""
    return Inputs(spark, data_dir).split_sales()


@query
def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count, cell count and date range for each split and for the full dataset."""
    return cells.summarize_splits(Inputs(spark, data_dir).split_sales())


def _materialize_sales_by_station(inputs: Inputs) -> DataFrame:
    return materialize(
        inputs.split_sales_by_station().select(
            "id_mutation", "split", SURFACE, ROOMS, STATION
        )
    )


@query
def station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute surface area and room count statistics per station from the training sales."""
    return StationContext.learn(
        _materialize_sales_by_station(Inputs(spark, data_dir))
    ).statistics


@query
def station_relative_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its nearest station's statistics and its deviation from them."""
    sales = _materialize_sales_by_station(Inputs(spark, data_dir))
    return (
        StationContext.learn(sales)
        .attach(sales)
        .select(*sales.columns, *STATION_STAT_COLUMNS, *RELATIVE_FEATURES)
    )


@query
def station_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of sales missing each station statistic and the value imputed for them."""
    sales = _materialize_sales_by_station(Inputs(spark, data_dir))
    return StationContext.learn(sales).audit(sales)


@query
def postal_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's sale count as a share of all training sales in the same postal code."""
    counts = materialize(
        cells.count_sales_per_cell(Inputs(spark, data_dir).split_sales())
    )
    return cells.compute_postal_activity(counts, cells.postal_history(counts))


@query
def model_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test cells (aggregates by postal code and month) with all model features."""
    return Inputs(spark, data_dir).market().cells


@query
def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price, size and coordinates of the clean sales by postal code and month."""
    return cells.monthly_means(Inputs(spark, data_dir).cleaning.sales)


@query
def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the monthly means, holding out a random 25 percent of each postal code's months."""
    return cells.hold_out_months(
        materialize(
            monthly_means(spark, data_dir).select(*cells.MONTH_KEY, cells.TARGET)
        )
    )


@query
def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training cells to validation folds under two orderings: by time and by postal code."""
    counts = cells.count_sales_per_cell(
        Inputs(spark, data_dir).split_sales().filter(is_train_split())
    )
    train_cells = materialize(counts.select("code_postal", "year", "month"))
    fold_counts = {f"fold_of_{n}": n for n in (FOREST_FOLDS, BOOSTING_FOLDS)}

    def assign_folds(ordering: str) -> DataFrame:
        return cells.with_folds(train_cells, fold_counts, ordering).select(
            lit(ordering).alias("ordering"), "*"
        )

    return stack(map_concurrently(spark, assign_folds, cells.FOLD_ORDERS))
