"""Feature preprocessing queries: imputation, scaling and encoding."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, col, inline, lit, when

from flatmarket.functions.numeric import deterministic_mean
from flatmarket.functions.size import surface_class
from flatmarket.ml.categories import CategoryEncoding
from flatmarket.ml.model import input_array
from flatmarket.ml.preparation import (
    IMPUTATION_STRATEGIES,
    fill_missing,
    fit_fill_values,
    fit_standardization,
    with_indicators,
)
from flatmarket.operators.joins import Lookup
from flatmarket.operators.reshape import stack
from flatmarket.operators.splits import is_train_split
from flatmarket.plans.cells import CELL_KEY, TARGET
from flatmarket.plans.cleaning import APARTMENT
from flatmarket.plans.predictions import prepare_model_inputs
from flatmarket.plans.price_models import BOOSTING_PROBLEM, FOREST_PROBLEM
from flatmarket.queries.inputs import Inputs
from flatmarket.queries.registry import query
from flatmarket.scratch import materialize
from flatmarket.session import map_concurrently

MEASUREMENT_COLUMNS = [
    "valeur_fonciere",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "longitude",
    "latitude",
]


@query
def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the feed's apartments with each strategy, using values fitted on the register."""
    inputs = Inputs(spark, data_dir)
    is_apartment = col("type_local") == APARTMENT
    register = inputs.register().filter(is_apartment)
    feed = (
        inputs.table("mutation_feed")
        .filter(is_apartment)
        .select("record_id", *MEASUREMENT_COLUMNS)
        .distinct()
    )

    def impute(strategy: str) -> DataFrame:
        imputed = fill_missing(
            feed, fit_fill_values(register, MEASUREMENT_COLUMNS, strategy)
        )
        return imputed.select(lit(strategy).alias("strategy"), "*")

    return stack(map_concurrently(spark, impute, IMPUTATION_STRATEGIES))


@query
def standardize_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-impute and standardize each cell's random forest features, using training set statistics."""
    cells = Inputs(spark, data_dir).market().cells
    features = fit_standardization(
        cells.filter(is_train_split()), FOREST_PROBLEM.inputs
    )
    is_fitted = col("feature_name").isin(
        [feature.name for feature in features if feature.fill is not None]
    )
    scaled_value = when(is_fitted, col("input_value")).alias("scaled_value")
    return prepare_model_inputs(cells, features).select(
        *CELL_KEY, "feature_name", "filled_value", scaled_value
    )


@query
def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each sale's surface class and nearest metro line, using categories from the training sales."""
    sales_with_station = Inputs(spark, data_dir).split_sales_by_station()
    size_class = surface_class(col("surface_reelle_bati")).alias("surface_category")
    sales = materialize(
        sales_with_station.select(
            "id_mutation", "split", size_class, "nearest_metro_line"
        )
    )
    train = sales.filter(is_train_split())
    return sales.transform(
        with_indicators, train, "surface_category", "surface_flags"
    ).transform(with_indicators, train, "nearest_metro_line", "line_flags")


@query
def boosted_category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each cell's cluster, year and month for the boosted trees.

    ``encoded_value`` is computed from all training cells and used for scoring. ``fitting_value`` is set only for
    training cells and is used to fit the trees. It excludes the cell's own price to avoid target leakage.
    """
    cells = Inputs(spark, data_dir).market().cells
    train = cells.filter(is_train_split())
    encoding = CategoryEncoding(
        train,
        BOOSTING_PROBLEM,
        prior=train.agg(deterministic_mean(TARGET)).first()[0] or 0.0,
    )
    names = BOOSTING_PROBLEM.categories
    arrays = {
        "feature_name": lit(names),
        "category": array(*names),
        "encoded_value": input_array(cells, list(encoding.features().values())),
        "fitting_value": array(
            *[
                when(is_train_split(), col(encoding.fitting_column(name)))
                for name in names
            ]
        ),
    }
    return (
        encoding.with_fitting_values(cells)
        .withColumns(arrays)
        .select(*CELL_KEY, inline(arrays_zip(*arrays)))
    )


@query
def saved_model_inputs(
    spark: SparkSession, data_dir: str, bundles: Sequence[str] = ()
) -> DataFrame:
    """Return the feature values per saved model and cell, after applying the model's stored preprocessing."""
    inputs = Inputs(spark, data_dir, bundles)
    cells, models = inputs.cells_and_models()
    input_dfs = [
        prepare_model_inputs(cells, models[key].features).withColumn(
            "model_key", lit(key)
        )
        for key in models
    ]
    if not input_dfs:
        input_dfs = [prepare_model_inputs(cells, []).withColumn("model_key", lit(""))]
    indexed_inputs = Lookup(inputs.store.features, ["model_key", "feature_name"]).join(
        stack(input_dfs)
    )
    return indexed_inputs.select(
        "model_key", *CELL_KEY, "feature_name", "feature_no", "input_value"
    )
