"""Features, hyperparameters, training and evaluation for the price models."""

from collections.abc import Mapping
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, row_number, var_pop

from flatmarket.functions.errors import ACTUAL, PREDICTED
from flatmarket.ml.boosting import BinnedRows, BoostedFit, BoostingSettings
from flatmarket.ml.forest import RankedRows
from flatmarket.ml.kernels.subtrees import ForestSettings
from flatmarket.ml.model import Feature, Model, TrainingColumns
from flatmarket.ml.preparation import fit_standardization
from flatmarket.ml.scoring import predict_leaves, predict
from flatmarket.ml.tuning import (
    BoostingChoices,
    ForestGrid,
    Search,
    search_boosting,
    search_forests,
)
from flatmarket.operators.reshape import melt
from flatmarket.operators.splits import is_test_split, is_train_split
from flatmarket.plans.cells import CELL_KEY, DESCRIPTORS, TARGET, with_folds
from flatmarket.plans.error_tables import compute_metrics_by_split
from flatmarket.plans.predictions import score_cells
from flatmarket.scratch import materialize
from flatmarket.session import map_concurrently

_SHARED_FEATURES = ["code_postal", "year", "month", *DESCRIPTORS]
FOREST_PROBLEM = TrainingColumns(
    [
        *_SHARED_FEATURES,
        "transaction_count",
        "total_transactions_train",
        "market_activity_ratio",
    ],
    TARGET,
    CELL_KEY,
)
BOOSTING_PROBLEM = TrainingColumns(
    [*_SHARED_FEATURES, "historical_tx_count"],
    TARGET,
    CELL_KEY,
    categories=["geo_cluster", "year", "month"],
)

BASELINE_FOREST = ForestSettings(
    n_trees=200, max_depth=30, min_split=15, min_leaf=1, loss="absolute"
)
SINGLE_TREE = replace(BASELINE_FOREST, n_trees=1, bootstrap=False)
# Sample floor(sqrt(31)) = 5 of the 31 features at each node.
BASELINE_MEDIAN_FOREST = replace(BASELINE_FOREST, inputs_per_node=5)
TUNED_MEDIAN_FOREST = replace(
    BASELINE_MEDIAN_FOREST, n_trees=250, max_depth=25, min_split=25
)
MONTHLY_FOREST = ForestSettings(
    n_trees=250, max_depth=25, min_split=25, min_leaf=1, loss="squared"
)
BASELINE_BOOSTING = BoostingSettings(
    n_rounds=1000, learning_rate=0.1, max_depth=6, l2_penalty=3.0, patience=50
)

FOREST_FOLDS = 5
BOOSTING_FOLDS = 3


class Trainer:
    """Fits models on the train split of materialized ``cells``, reusing preprocessing across fits.

    If the train split is empty, models have no trees and the result tables are empty.
    """

    def __init__(self, cells: DataFrame):
        self.train = cells.filter(is_train_split())
        self.can_train = not self.train.isEmpty()
        self.cells = cells if self.can_train else cells.limit(0)

    @cached_property
    def forest_features(self) -> list[Feature]:
        return fit_standardization(self.train, FOREST_PROBLEM.inputs)

    @cached_property
    def _ranked(self) -> RankedRows:
        return RankedRows(self.train, FOREST_PROBLEM, self.forest_features)

    @cached_property
    def _binned(self) -> BinnedRows:
        return BinnedRows(
            self.train, BOOSTING_PROBLEM, watch=self.cells.filter(is_test_split())
        )

    def forest(self, settings: ForestSettings = BASELINE_FOREST) -> Model:
        return self._ranked.fit(settings)

    def forests(self, *settings: ForestSettings) -> list[Model]:
        """Fit several forests concurrently to use cores that would otherwise be idle."""
        return map_concurrently(self.train.sparkSession, self._ranked.fit, settings)

    def boosted(self, settings: BoostingSettings = BASELINE_BOOSTING) -> BoostedFit:
        """Fit gradient-boosted trees. Test cells are used only for early stopping."""
        return self._binned.fit(settings)

    def baselines(self, *model_keys: str) -> dict[str, Model]:
        """Fit the requested baselines concurrently. Valid keys are ``forest``, ``boosted`` and ``median_forest``."""
        fit_fns = {
            "forest": self.forest,
            "boosted": lambda: self.boosted().model,
            "median_forest": lambda: self.forest(BASELINE_MEDIAN_FOREST),
        }
        return dict(
            zip(
                model_keys,
                map_concurrently(
                    self.train.sparkSession, lambda key: fit_fns[key](), model_keys
                ),
            )
        )

    def search_forests(self, grid: ForestGrid = ForestGrid()) -> Search[ForestSettings]:
        return search_forests(
            self._folded(FOREST_FOLDS),
            FOREST_PROBLEM,
            self.forest_features,
            grid.candidates(),
        )

    def search_boosting(
        self, search_space: BoostingChoices = BoostingChoices()
    ) -> Search[BoostingSettings]:
        return search_boosting(
            self._folded(BOOSTING_FOLDS), BOOSTING_PROBLEM, search_space.candidates()
        )

    def _folded(self, n_folds: int) -> DataFrame:
        return materialize(with_folds(self.train, {"fold": n_folds}))

    def predictions(self, models: Mapping[str, Model]) -> DataFrame:
        """Return each cell's key and actual price, with a prediction column named after each model."""
        df = self.cells
        for name, model in models.items():
            df = predict(df, model, name)
        return df.select(*CELL_KEY, col(TARGET).alias(ACTUAL), *models)

    def leaves(self, tree: Model) -> DataFrame:
        """Return each cell's key and actual price, with the value, ID and depth of its leaf."""
        return (
            predict_leaves(self.cells, tree, [*CELL_KEY, TARGET])
            .join(tree.nodes, "node_id")
            .selectExpr(
                *CELL_KEY,
                f"{TARGET} AS {ACTUAL}",
                f"leaf_value AS {PREDICTED}",
                "node_id AS leaf_id",
                "node_depth AS leaf_depth",
            )
        )

    def compare(self, models: Mapping[str, Model]) -> DataFrame:
        """Return metrics per model and split, ranked by MAE, with the MAE of a training-mean baseline."""
        train_mean = self.train.agg(avg(TARGET)).first()[0]
        split_stats = self.cells.groupBy("split").agg(
            var_pop(TARGET).alias("actual_variance"),
            avg(F.abs(col(TARGET) - lit(train_mean))).alias("mean_only_mae"),
        )
        rank = (
            row_number()
            .over(Window.partitionBy("split").orderBy("mae", "model_key"))
            .alias("mae_rank")
        )
        return (
            compute_metrics_by_split(score_cells(self.cells, models))
            .join(split_stats, "split")
            .select(
                "model_key",
                "split",
                "n_cells",
                "actual_variance",
                "mean_only_mae",
                "mae",
                "rmse",
                "r2",
                rank,
            )
        )

    def constant_inputs(self) -> DataFrame:
        """Flag each ``feature_name`` as constant if it has fewer than two distinct values in the train split."""
        feature_names = list(
            dict.fromkeys([*FOREST_PROBLEM.inputs, *BOOSTING_PROBLEM.inputs])
        )
        by_feature = melt(self.train, feature_names).groupBy(
            col("column_name").alias("feature_name")
        )
        return by_feature.agg(
            F.min("value").eqNullSafe(F.max("value")).alias("is_constant")
        )
