"""Row-level and aggregate error metrics for price predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide, var_pop, when

from flatmarket.functions.numeric import round_half_even

ACTUAL = "actual_price_m2"
PREDICTED = "predicted_price_m2"
ERROR_COLUMNS = ("error", "abs_error", "pct_error", "abs_pct_error")
SCORE_COLUMNS = (ACTUAL, PREDICTED, *ERROR_COLUMNS)


def error_columns(round_percent: bool = False) -> dict[str, Column]:
    """Return signed and absolute errors, in euros and as a percentage of the actual price (null if it is 0)."""
    error = col(PREDICTED) - col(ACTUAL)
    pct_error = try_divide(error * 100, col(ACTUAL))
    if round_percent:
        pct_error = round_half_even(pct_error)
    return dict(zip(ERROR_COLUMNS, (error, F.abs(error), pct_error, F.abs(pct_error))))


def regression_metrics() -> list[Column]:
    """Return ``r2``, ``mae`` and ``rmse`` aggregates over the rows that have a prediction.

    ``r2`` is null when all actual prices are equal, because there is no variance to explain.
    """
    error = col(PREDICTED) - col(ACTUAL)
    actual = when(error.isNotNull(), col(ACTUAL))
    mse = avg(error * error)
    return [
        when(F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual))).alias(
            "r2"
        ),
        avg(F.abs(error)).alias("mae"),
        sqrt(mse).alias("rmse"),
    ]
