"""Tables and chart data for the prediction error reports.

Each function takes scored rows with ``model_key``, ``code_postal``, ``year_month`` and the score columns.
Rows with a null prediction are excluded, and all rows are weighted equally regardless of their sale count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    row_number,
    when,
)

from flatmarket.functions.errors import ACTUAL, PREDICTED, regression_metrics
from flatmarket.functions.numeric import deterministic_mean, round_half_even
from flatmarket.operators.joins import Lookup
from flatmarket.operators.quantiles import Quantile, compute_exact_quantiles
from flatmarket.operators.ranking import get_top_k_per_group
from flatmarket.operators.reshape import stack
from flatmarket.operators.sampling import SEED, sample_per_group
from flatmarket.operators.splits import TEST, TRAIN, is_test_split
from flatmarket.plans.cells import MONTH_KEY
from flatmarket.scratch import materialize

MODEL_KEY_COLUMNS = ["model_key"]
CHART_SAMPLE_SIZES = {"scatter": 5000, "residual": 3000}


def round_double_columns(df: DataFrame, decimals: int = 2) -> DataFrame:
    """Round all double columns for display."""
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns(
        {name: round_half_even(col(name), decimals) for name in double_cols}
    )


def _drop_null_predictions(scored: DataFrame) -> DataFrame:
    return scored.filter(isnotnull(PREDICTED))


def compute_metrics_by_split(scored: DataFrame) -> DataFrame:
    """Compute ``n_cells``, ``r2``, ``mae`` and ``rmse`` per model and split."""
    return scored.groupBy(*MODEL_KEY_COLUMNS, "split").agg(
        count("*").alias("n_cells"), *regression_metrics()
    )


def summarize_errors(scored: DataFrame) -> DataFrame:
    """Compute each model's bias, its mean, median and tail errors, and the price range for its chart axes."""
    quantiles = {
        "median_abs_error": Quantile("abs_error", 0.5),
        "p90_abs_error": Quantile("abs_error", 0.9),
        "median_abs_pct_error": Quantile("abs_pct_error", 0.5),
    }
    agg_exprs = (
        "count(*) AS n_cells",
        "avg(error) AS mean_error",
        "avg(error * error) AS mse",
        "sqrt(avg(error * error)) AS rmse",
        "avg(abs_error) AS mae",
        "min(abs_error) AS min_abs_error",
        "max(abs_error) AS max_abs_error",
        "avg(abs_pct_error) AS mape",
        f"min(least({ACTUAL}, {PREDICTED})) AS axis_min",
        f"max(greatest({ACTUAL}, {PREDICTED})) AS axis_max",
    )
    return compute_exact_quantiles(
        _drop_null_predictions(scored),
        MODEL_KEY_COLUMNS,
        quantiles,
        [F.expr(expr) for expr in agg_exprs],
    ).select(
        *MODEL_KEY_COLUMNS,
        *("n_cells", "mean_error", "mse", "rmse", "mae"),
        *("min_abs_error", "median_abs_error", "p90_abs_error", "max_abs_error"),
        *("mape", "median_abs_pct_error", "axis_min", "axis_max"),
    )


def build_model_comparison(scored: DataFrame) -> DataFrame:
    """Return one row per model with train and test cell counts and metrics, plus test MAPE and median absolute error."""
    alias_templates = {
        "n_cells": "n_{}",
        "r2": "{}_r2",
        "mae": "{}_mae",
        "rmse": "{}_rmse",
    }
    pivot_exprs = [
        F.max(when(col("split") == split, col(metric))).alias(template.format(split))
        for split in (TRAIN, TEST)
        for metric, template in alias_templates.items()
    ]
    test_errors = summarize_errors(scored.filter(is_test_split())).selectExpr(
        *MODEL_KEY_COLUMNS, "mape AS test_mape", "median_abs_error AS test_median_error"
    )
    metrics = (
        compute_metrics_by_split(scored)
        .groupBy(*MODEL_KEY_COLUMNS)
        .agg(*pivot_exprs)
        .fillna(0, ["n_train", "n_test"])
    )
    return metrics.join(test_errors, MODEL_KEY_COLUMNS, "left")


def _aggregate_mean_errors(scored: DataFrame, group_col: str) -> DataFrame:
    mean_cols = {
        "mean_actual": ACTUAL,
        "mean_predicted": PREDICTED,
        "mean_error": "error",
        "mean_abs_error": "abs_error",
        "mean_abs_pct_error": "abs_pct_error",
    }
    return (
        _drop_null_predictions(scored)
        .groupBy(*MODEL_KEY_COLUMNS, group_col)
        .agg(
            count("*").alias("n_cells"),
            *[
                deterministic_mean(column).alias(name)
                for name, column in mean_cols.items()
            ],
        )
    )


def aggregate_errors_by_postal_code(scored: DataFrame) -> DataFrame:
    return _aggregate_mean_errors(scored, "code_postal")


def aggregate_errors_by_month(scored: DataFrame) -> DataFrame:
    """Compute mean prices and errors per model and month, numbering the months chronologically in ``period_no``."""
    monthly_errors = _aggregate_mean_errors(scored, "year_month")
    period_no = row_number().over(
        Window.partitionBy(*MODEL_KEY_COLUMNS).orderBy("year_month")
    )
    return monthly_errors.select(
        *monthly_errors.columns[:2],
        period_no.alias("period_no"),
        *monthly_errors.columns[2:],
    )


def rank_postal_codes(postal_errors: DataFrame) -> DataFrame:
    """Return each model's top postal codes by mean price, mean absolute error and cell count.

    ``postal_errors`` is the output of ``aggregate_errors_by_postal_code``.
    """
    rankings = {
        "price": (20, [desc("mean_actual")]),
        "error": (20, [desc("mean_abs_error")]),
        "count": (15, [desc("n_cells"), desc("mean_abs_error")]),
    }
    ranked_dfs = []
    for name, (k, order_by) in rankings.items():
        top_k = get_top_k_per_group(
            postal_errors,
            MODEL_KEY_COLUMNS,
            [*order_by, "code_postal"],
            k,
            "postal_rank",
        )
        ranked_dfs.append(top_k.withColumn("ranking", lit(name)))
    return stack(ranked_dfs).selectExpr(
        *MODEL_KEY_COLUMNS,
        *(
            "ranking",
            "postal_rank",
            "code_postal",
            "string(code_postal) AS postal_label",
        ),
        *("n_cells", "mean_actual", "mean_predicted", "mean_abs_error"),
    )


def compute_error_histogram(scored: DataFrame, n_bins: int = 50) -> DataFrame:
    """Count each model's signed errors in equal-width bins, including empty bins. Use one bin if all errors are equal."""
    errors = _drop_null_predictions(scored).select(*MODEL_KEY_COLUMNS, "error")
    bin_specs = materialize(
        errors.groupBy(*MODEL_KEY_COLUMNS).agg(
            F.expr("min(error) AS lowest"),
            F.expr(f"(max(error) - min(error)) / {n_bins} AS width"),
            F.expr(f"IF(min(error) = max(error), 1, {n_bins}) AS n_bins"),
        )
    )
    # Floating-point division can put a value in an adjacent bin, so correct the estimate against the reported bin edges.
    bin_no_sql = "guess + 1 - int(error < lowest + guess * width) + int(error >= lowest + (guess + 1) * width)"
    bin_counts = (
        Lookup(bin_specs, MODEL_KEY_COLUMNS)
        .join(errors)
        .withColumn(
            "guess", F.expr("coalesce(int(try_divide(error - lowest, width)), 0)")
        )
        .groupBy(*MODEL_KEY_COLUMNS, F.expr(f"least({bin_no_sql}, n_bins) AS bin_no"))
        .agg(count("*").alias("n_cells"))
    )
    return (
        bin_specs.withColumn("bin_no", F.expr("explode(sequence(1, n_bins))"))
        .join(bin_counts, [*MODEL_KEY_COLUMNS, "bin_no"], "left")
        .selectExpr(
            *MODEL_KEY_COLUMNS,
            "bin_no",
            "lowest + (bin_no - 1) * width AS bin_start",
            "lowest + bin_no * width AS bin_end",
            "coalesce(n_cells, 0) AS n_cells",
        )
    )


def get_best_and_worst_predictions(
    scored: DataFrame, k: int, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each model's ``k`` best and worst predictions by absolute error, with ``extra_cols``, rounded for display."""
    output_cols = [
        *MONTH_KEY,
        *extra_cols,
        ACTUAL,
        PREDICTED,
        "abs_error",
        "abs_pct_error",
    ]
    predictions = _drop_null_predictions(scored).select(
        *MODEL_KEY_COLUMNS, *output_cols
    )
    ranked_dfs = [
        get_top_k_per_group(
            predictions, MODEL_KEY_COLUMNS, [order_by, *MONTH_KEY], k, "error_rank"
        ).withColumn("side", lit(side))
        for side, order_by in (("best", asc("abs_error")), ("worst", desc("abs_error")))
    ]
    return round_double_columns(
        stack(ranked_dfs).select(*MODEL_KEY_COLUMNS, "side", "error_rank", *output_cols)
    )


def sample_chart_points(
    scored: DataFrame,
    sample_sizes: Mapping[str, int] = CHART_SAMPLE_SIZES,
    seed: int = SEED,
) -> DataFrame:
    """Sample points per model and chart, adding the endpoints of the identity line (predicted = actual).

    All charts share one sample, since a prefix of a random sample is also a random sample.
    """
    output_cols = [*MONTH_KEY, ACTUAL, PREDICTED, "error", "abs_pct_error"]
    sampled = sample_per_group(
        _drop_null_predictions(scored).select(*MODEL_KEY_COLUMNS, *output_cols),
        MODEL_KEY_COLUMNS,
        MONTH_KEY,
        max(sample_sizes.values()),
        seed,
    )
    size_by_chart = map_from_arrays(
        lit(list(sample_sizes)), lit(list(sample_sizes.values()))
    )
    chart_window = Window.partitionBy(*MODEL_KEY_COLUMNS, "chart")
    return (
        sampled.select("*", explode(size_by_chart).alias("chart", "size"))
        .filter("sample_no <= size")
        .select(
            *MODEL_KEY_COLUMNS,
            "chart",
            "sample_no",
            *output_cols,
            F.min(least(ACTUAL, PREDICTED)).over(chart_window).alias("axis_min"),
            F.max(greatest(ACTUAL, PREDICTED)).over(chart_window).alias("axis_max"),
        )
    )
