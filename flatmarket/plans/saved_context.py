"""Score newly published records using saved models and their training state, without reading the sales register."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flatmarket.functions.numeric import nan_to_null
from flatmarket.limits import collect_bounded
from flatmarket.ml.clusters import Centers
from flatmarket.ml.model import Model
from flatmarket.ml.store import MAX_PARAMETER_ROWS
from flatmarket.operators.joins import Lookup
from flatmarket.operators.reshape import stack
from flatmarket.plans.cleaning import (
    CLEAN_COLUMNS,
    PRICE_M2,
    complete_sales,
    select_candidates,
)
from flatmarket.plans.features import Origin
from flatmarket.plans.market import CellRecipe
from flatmarket.plans.metro import MetroNetwork
from flatmarket.plans.predictions import score_cells
from flatmarket.plans.station_context import (
    STATION,
    STATION_STAT_COLUMNS,
    StationContext,
)
from flatmarket.scratch import materialize
from flatmarket.session import map_concurrently


@dataclass(frozen=True)
class SavedContext:
    """Training state shared by saved models. ``settings`` holds each model's first sale date and price bounds."""

    centers: Centers
    station_statistics: DataFrame
    postal_history: DataFrame
    settings: DataFrame

    def score(
        self, records: DataFrame, network: MetroNetwork, models: Mapping[str, Model]
    ) -> DataFrame:
        """Clean records using each model's price bounds and score their cells. Skip models without settings."""
        medians = self.postal_history.select(
            "code_postal", nan_to_null("median_value").alias("postal_median")
        )
        valid_sales = complete_sales(
            select_candidates(records), Lookup(medians, ["code_postal"])
        ).select(*CLEAN_COLUMNS)
        sales_with_access = materialize(network.locate(materialize(valid_sales)))
        station_context = StationContext(
            self.station_statistics.select(STATION, *STATION_STAT_COLUMNS)
        )
        history = self.postal_history.select("code_postal", "historical_tx_count")

        models_by_settings = defaultdict(dict)
        for row in collect_bounded(self.settings, MAX_PARAMETER_ROWS, "model settings"):
            if row.model_key in models:
                models_by_settings[
                    row.first_sale_date, row.lower_bound, row.upper_bound
                ][row.model_key] = models[row.model_key]

        def score_model_group(settings_key: tuple) -> DataFrame:
            first_date, *bounds = settings_key
            recipe = CellRecipe(
                Origin(first_date), self.centers, station_context, history
            )
            return score_cells(
                recipe.cells_of_located(
                    sales_with_access.filter(col(PRICE_M2).between(*bounds))
                ),
                models_by_settings[settings_key],
            )

        return stack(
            map_concurrently(
                records.sparkSession,
                score_model_group,
                list(models_by_settings) or [(None, None, None)],
            )
        )
