"""Imputation, standardization and one-hot encoding. Parameters are fitted on one DataFrame and applied to others."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    min_by,
    posexplode,
    struct,
)

from flatmarket.functions.numeric import double_sql, nan_to_null, deterministic_mean
from flatmarket.ml.model import Feature, input_array
from flatmarket.operators.joins import Lookup
from flatmarket.operators.quantiles import compute_column_quantiles
from flatmarket.operators.ranking import compute_mode_per_group, with_row_number
from flatmarket.operators.reshape import melt

IMPUTATION_STRATEGIES = ("mean", "median", "most_frequent")


def fit_fill_values(
    rows: DataFrame, columns: Sequence[str], strategy: str
) -> dict[str, float | None]:
    """Compute each column's imputation value. A column with no values gets None, or 0 for ``most_frequent``."""
    if strategy not in IMPUTATION_STRATEGIES:
        raise ValueError(
            f"Unknown strategy {strategy!r}; choose from {', '.join(IMPUTATION_STRATEGIES)}"
        )
    if strategy == "median":
        return {
            name: median
            for name, (median,) in compute_column_quantiles(
                rows, columns, [0.5]
            ).items()
        }

    values_df = melt(rows, columns).filter("value IS NOT NULL AND NOT isnan(value)")
    if strategy == "mean":
        return dict.fromkeys(columns) | dict(
            values_df.groupBy("column_name").agg(deterministic_mean("value")).collect()
        )
    modes_df = compute_mode_per_group(values_df, ["column_name"], "value").select(
        "column_name", "top_value"
    )
    return dict.fromkeys(columns, 0.0) | dict(modes_df.collect())


def fill_missing(rows: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Impute null and NaN values, and add ``n_missing`` with the number of values that were missing in each row."""
    missing_flags = [nan_to_null(name).isNull().cast("int") for name in fill_values]
    imputed_columns = {
        name: coalesce(nan_to_null(name), lit(value))
        for name, value in fill_values.items()
    }
    return rows.withColumns({**imputed_columns, "n_missing": sum(missing_flags)})


def fit_standardization(train: DataFrame, columns: Sequence[str]) -> list[Feature]:
    """Fit median imputation for each column, then standardization by its mean and population standard deviation."""
    stats = compute_column_quantiles(train, columns, [0.0, 0.5, 1.0])
    # Center on the median and scale by the range so that values are small enough to be summed exactly.
    prescaled = [
        Feature(name, median, median, high - low)
        for name, (low, median, high) in stats.items()
        if low != high
    ]
    features = {
        name: Feature(name, median, median or 0.0)
        for name, (_, median, _) in stats.items()
    }
    if prescaled:
        values_df = train.select(posexplode(input_array(train, prescaled)))
        grouped = values_df.selectExpr("*", "col * col AS square").groupBy("pos")
        for pos, mean, mean_square in grouped.agg(
            deterministic_mean("col"), deterministic_mean("square")
        ).collect():
            name = prescaled[pos].name
            median = prescaled[pos].fill
            scale = prescaled[pos].scale
            features[name] = Feature(
                name,
                median,
                median + mean * scale,
                math.sqrt(mean_square - mean * mean) * scale,
            )
    return list(features.values())


def with_indicators(
    rows: DataFrame, train: DataFrame, column: str, name: str
) -> DataFrame:
    """One-hot encode ``column`` as the array column ``name``, using the sorted training categories except the first.

    Nulls are imputed with the training mode. The first category and unseen categories are encoded as all zeros.
    """
    counts_df = train.filter(isnotnull(column)).groupBy(column).count()
    categories = Lookup.of(with_row_number(counts_df, [column], "_place"), [column])
    n_categories, mode_index = categories.table.agg(
        count("*"), min_by("_place", struct(-col("count"), "_place"))
    ).first()

    index_sql = f"IF(`{column}` IS NULL, {double_sql(mode_index)}, _place)"
    one_hot_sql = f"transform(array_repeat(0, {n_categories - 1}), (zero, no) -> IF(no + 2 = {index_sql}, 1, zero))"
    return categories.join(rows, "left").select(
        *rows.columns, expr(one_hot_sql).alias(name)
    )
