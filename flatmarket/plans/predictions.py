"""Predict prices per square metre and compute errors for cells, monthly means and individual sales."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, count, expr, inline, lit

from flatmarket.functions.dates import parse_month_label, month_label, month_parts
from flatmarket.functions.errors import ACTUAL, PREDICTED, SCORE_COLUMNS, error_columns
from flatmarket.ml.model import Feature, Model, input_array
from flatmarket.ml.scoring import predict_leaves, predict
from flatmarket.operators.joins import Lookup
from flatmarket.operators.quantiles import Quantile, compute_exact_quantiles
from flatmarket.operators.reshape import stack
from flatmarket.operators.splits import is_train_split
from flatmarket.plans.cells import CELL_KEY, MONTH_KEY, TARGET
from flatmarket.scratch import materialize

# The two cell types a saved model can score, and the model key for the monthly type.
FULL_CELL_KIND = "median"
MONTHLY_CELL_KIND = "mean"
MONTHLY_MODEL_KEY = "monthly_forest"
# The only features available to the monthly model. Price columns are excluded.
MONTHLY_FEATURES = [
    "code_postal",
    "year",
    "month",
    "nombre_pieces_principales",
    "surface_reelle_bati",
    "longitude",
    "latitude",
]
SALE_SCORE_COLUMNS = ["id_mutation", "date_mutation", "code_postal", *SCORE_COLUMNS]


def with_scores(
    df: DataFrame,
    model: Model | None,
    allowed_features: Sequence[str] | None = None,
    round_percent: bool = False,
) -> DataFrame:
    """Add the ``SCORE_COLUMNS``. Return an empty DataFrame if ``model`` is None."""
    if model is None:
        predictions = df.limit(0).withColumn(PREDICTED, lit(None).cast("double"))
    else:
        predictions = predict(df, model, PREDICTED, allowed_features)
    return predictions.withColumn(ACTUAL, col(TARGET)).withColumns(
        error_columns(round_percent)
    )


def score_cells(cells: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return one row per cell and model, with ``model_key``, ``year_month`` and the ``SCORE_COLUMNS``."""
    scored_dfs = [
        with_scores(cells, model).withColumn("model_key", lit(key))
        for key, model in models.items()
    ]
    if not scored_dfs:
        scored_dfs = [with_scores(cells, None).withColumn("model_key", lit(""))]
    return stack(scored_dfs).withColumn("year_month", month_label())


def score_months(monthly_means: DataFrame, model: Model | None) -> DataFrame:
    """Score a table of monthly means. Percentages are rounded to two decimals to match the report."""
    scored_df = with_scores(
        monthly_means.withColumns(parse_month_label()),
        model,
        MONTHLY_FEATURES,
        round_percent=True,
    )
    return scored_df.select(*MONTH_KEY, "year", "month", *SCORE_COLUMNS)


def score_sales(
    sales: DataFrame, model: Model | None, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Score each clean sale with the monthly model, treating it as a single-sale monthly aggregate."""
    return with_scores(
        sales.withColumns(month_parts()), model, MONTHLY_FEATURES
    ).select(*extra_columns, *SALE_SCORE_COLUMNS)


def prepare_model_inputs(cells: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Return the imputed ``filled_value`` and scaled ``input_value`` for each cell and ``feature_name``."""
    unscaled_features = [
        replace(feature, center=0.0, scale=1.0) for feature in features
    ]
    array_columns = {
        "feature_name": lit([feature.name for feature in features]).cast(
            "array<string>"
        ),
        "filled_value": input_array(cells, unscaled_features),
        "input_value": input_array(cells, features),
    }
    return cells.withColumns(array_columns).select(
        *CELL_KEY, inline(arrays_zip(*array_columns))
    )


def score_with_median_leaves(cells: DataFrame, model: Model | None) -> DataFrame:
    """Score cells after refitting each leaf to the median price of its training cells.

    Leaves with no training cells keep their value. ``n_refitted_trees`` counts each cell's refitted leaves.
    """
    if model is None:
        return with_scores(cells, None).select(
            *CELL_KEY, ACTUAL, PREDICTED, expr("0L AS n_refitted_trees")
        )
    leaf_assignments = materialize(predict_leaves(cells, model, [*CELL_KEY, TARGET]))
    medians = compute_exact_quantiles(
        leaf_assignments.filter(is_train_split()).select("node_id", TARGET),
        ["node_id"],
        {"median": Quantile(TARGET, 0.5)},
    )
    leaf_lookup = Lookup.of(
        model.nodes.select("node_id", "leaf_value").join(medians, "node_id", "left"),
        ["node_id"],
    )
    predictions = (
        leaf_lookup.join(leaf_assignments)
        .groupBy(*CELL_KEY)
        .agg(
            expr("avg(coalesce(median, nanvl(leaf_value, NULL)))").alias(PREDICTED),
            count("median").alias("n_refitted_trees"),
        )
    )
    actuals = cells.select(*CELL_KEY, col(TARGET).alias(ACTUAL))
    return actuals.join(predictions, CELL_KEY, "left").fillna(0, "n_refitted_trees")
