"""Queries for the monthly and model comparison error reports and their individual tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flatmarket.operators.splits import is_test_split
from flatmarket.plans import error_tables, reports, selection
from flatmarket.plans.predictions import MONTHLY_MODEL_KEY, score_cells
from flatmarket.plans.selection import (
    DEFAULT_EXPORT_COLUMNS,
    EXPORT_COLUMNS,
    ExportLayout,
    ResultFilter,
)
from flatmarket.queries.inputs import Inputs
from flatmarket.queries.registry import query
from flatmarket.scratch import materialize, resolve_output_folder
from flatmarket.sources.exports import read_csv_in_order


@query
def monthly_comparison_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    postal_codes: Sequence[int] | None = None,
    years: Sequence[int] | None = None,
    max_pct_error: float | None = None,
    bundles: Sequence[str] = (),
) -> DataFrame:
    """Write the monthly model report. Filters apply to the written tables, not to the returned rows."""
    inputs = Inputs(spark, data_dir, bundles)
    filters = ResultFilter(postal_codes, years, max_pct_error)
    return reports.monthly_report(
        inputs.cleaning.sales,
        inputs.store,
        resolve_output_folder(spark, output_dir),
        filters,
    )


@query
def model_comparison_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundles: Sequence[str] = (),
) -> DataFrame:
    """Write a report comparing all saved full-cell models on the train and test splits."""
    inputs = Inputs(spark, data_dir, bundles)
    return reports.comparison_report(
        inputs.market(), inputs.store, resolve_output_folder(spark, output_dir)
    )


@query
def filter_options(
    spark: SparkSession, data_dir: str, bundles: Sequence[str] = ()
) -> DataFrame:
    """Return the postal codes and years available as filters for the monthly report."""
    scored = Inputs(spark, data_dir, bundles).scored_months()
    return selection.get_filter_options(
        materialize(scored.select("code_postal", "year"))
    )


@query
def filter_results(
    spark: SparkSession,
    data_dir: str,
    postal_codes: Sequence[int] | None = None,
    years: Sequence[int] | None = None,
    max_pct_error: float | None = None,
    bundles: Sequence[str] = (),
) -> DataFrame:
    """Filter the monthly predictions. If no filter is given, apply all three with their default values."""
    scored = Inputs(spark, data_dir, bundles).scored_months()
    filters = ResultFilter(postal_codes, years, max_pct_error)
    if filters == ResultFilter():
        scored = materialize(scored)
        filters = ResultFilter.defaults_for(scored)
    return filters.apply(scored)


@query
def error_by_period(
    spark: SparkSession, data_dir: str, bundles: Sequence[str] = ()
) -> DataFrame:
    """Compute the monthly model's mean prices and errors by month."""
    scored = (
        Inputs(spark, data_dir, bundles)
        .scored_months()
        .withColumn("model_key", lit(MONTHLY_MODEL_KEY))
    )
    return error_tables.aggregate_errors_by_month(scored).drop("model_key")


def _score_test_cells(
    spark: SparkSession, data_dir: str, bundles: Sequence[str], only: str | None = None
) -> DataFrame:
    cells, models = Inputs(spark, data_dir, bundles).cells_and_models()
    selected_models = {
        key: model for key, model in models.items() if only in (None, key)
    }
    return materialize(
        score_cells(cells.filter(is_test_split()), selected_models).select(
            "model_key", *EXPORT_COLUMNS
        )
    )


@query
def error_kpis(
    spark: SparkSession, data_dir: str, bundles: Sequence[str] = ()
) -> DataFrame:
    """Compute summary error metrics on the test set for each saved model."""
    return error_tables.summarize_errors(_score_test_cells(spark, data_dir, bundles))


@query
def error_by_postal(
    spark: SparkSession, data_dir: str, bundles: Sequence[str] = ()
) -> DataFrame:
    """Compute each saved model's mean test prices and errors by postal code."""
    return error_tables.aggregate_errors_by_postal_code(
        _score_test_cells(spark, data_dir, bundles)
    )


@query
def error_histogram(
    spark: SparkSession, data_dir: str, n_bins: int = 50, bundles: Sequence[str] = ()
) -> DataFrame:
    """Compute a histogram of each saved model's signed test errors."""
    return error_tables.compute_error_histogram(
        _score_test_cells(spark, data_dir, bundles), n_bins
    )


@query
def best_worst_predictions(
    spark: SparkSession, data_dir: str, k: int = 10, bundles: Sequence[str] = ()
) -> DataFrame:
    """Return the ``k`` best and ``k`` worst test predictions for each saved model."""
    return error_tables.get_best_and_worst_predictions(
        _score_test_cells(spark, data_dir, bundles), k, reports.CELL_SIZE_COLUMNS
    )


@query
def top_postal_codes(
    spark: SparkSession, data_dir: str, bundles: Sequence[str] = ()
) -> DataFrame:
    """Return the top postal codes by price, prediction error and data coverage for each saved model."""
    return error_tables.rank_postal_codes(error_by_postal(spark, data_dir, bundles))


@query
def chart_samples(
    spark: SparkSession, data_dir: str, bundles: Sequence[str] = ()
) -> DataFrame:
    """Sample points for each saved model's scatter and residual plots."""
    return error_tables.sample_chart_points(_score_test_cells(spark, data_dir, bundles))


@query
def export_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_key: str = "boosted",
    columns: Sequence[str] = DEFAULT_EXPORT_COLUMNS,
    sort_by: str = "abs_error",
    descending: bool = True,
    bundles: Sequence[str] = (),
) -> DataFrame:
    """Write a saved model's test predictions as a sorted CSV, and return the rows as read back from it."""
    layout = ExportLayout(columns, sort_by, descending)
    scored = _score_test_cells(spark, data_dir, bundles, only=model_key)
    path = selection.export_predictions(
        scored, model_key, resolve_output_folder(spark, output_dir), layout
    )
    return read_csv_in_order(spark, path, scored.select(*columns).schema)
