"""Feature engineering job that aggregates clean sales and stations into model input cells."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flatmarket.ml.clusters import Centers, fit_centers, weighted_positions
from flatmarket.operators.reshape import create_small_df
from flatmarket.operators.splits import TEST, chronological_split
from flatmarket.plans.cells import (
    count_sales_per_cell,
    model_cells,
    compute_postal_activity,
    postal_history,
)
from flatmarket.plans.features import ORIGIN_SCHEMA, Origin, with_calendar_and_size
from flatmarket.plans.metro import MetroNetwork, join_metro_access
from flatmarket.plans.station_context import StationContext
from flatmarket.scratch import materialize
from flatmarket.session import run_concurrently
from flatmarket.sources.tables import read_table


def split_by_date(sales: DataFrame) -> DataFrame:
    """Assign the earliest 80 percent of clean sales to the train split, so models are tested on later data."""
    return chronological_split(sales, "date_mutation")


@dataclass(frozen=True)
class CellRecipe:
    """Fitted feature engineering state for building cells, saved with a model to score new sales."""

    origin: Origin
    centers: Centers
    station_context: StationContext
    postal_history: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CellRecipe":
        return cls(
            Origin(**read_table(spark, folder, "origin").first().asDict()),
            Centers.from_table(read_table(spark, folder, "saved_centers")),
            StationContext(read_table(spark, folder, "station_statistics")),
            read_table(spark, folder, "postal_history"),
        )

    def tables(self) -> dict[str, DataFrame]:
        spark = self.postal_history.sparkSession
        return {
            "origin": create_small_df(spark, [self.origin], ORIGIN_SCHEMA),
            "saved_centers": self.centers.to_table(spark),
            "station_statistics": self.station_context.statistics,
            "postal_history": self.postal_history,
        }

    def describe(self, sales_with_access: DataFrame) -> DataFrame:
        """Add the remaining features to sales that already have metro access columns."""
        return self.centers.assign(
            with_calendar_and_size(
                self.station_context.attach(sales_with_access), self.origin
            )
        )

    def cells_of(self, new_sales: DataFrame, network: MetroNetwork) -> DataFrame:
        """Build cells from new clean sales, treating them as test data so nothing is fitted on them."""
        return self.cells_of_located(materialize(network.locate(new_sales)))

    def cells_of_located(self, new_sales: DataFrame) -> DataFrame:
        """Build cells as in ``cells_of``, from materialized sales that already have metro access columns."""
        test_sales = new_sales.withColumn("split", lit(TEST))
        activity = materialize(
            compute_postal_activity(
                count_sales_per_cell(test_sales), self.postal_history
            )
        )
        return model_cells(self.describe(test_sales), activity)


@dataclass(frozen=True)
class Market:
    """Chronologically split clean sales, their cells and the ``CellRecipe`` used to build those cells."""

    split_sales: DataFrame
    recipe: CellRecipe
    cells: DataFrame

    @classmethod
    def build(
        cls,
        sales: DataFrame,
        network: MetroNetwork,
        saved_centers: Centers | None = None,
    ) -> "Market":
        """Split the sales and build their cells, fitting location clusters unless ``saved_centers`` is given."""
        spark = sales.sparkSession
        split_sales, access_lookup, centers, origin = run_concurrently(
            spark,
            lambda: split_by_date(sales),
            lambda: network.access(sales),
            lambda: saved_centers or fit_centers(weighted_positions(sales)),
            lambda: Origin.of(sales),
        )

        def fit_station_context() -> tuple[DataFrame, StationContext]:
            unused_columns = "id_mutation", "adresse_nom_voie", "nearest_metro_line"
            joined_df = materialize(
                join_metro_access(split_sales, access_lookup).drop(*unused_columns)
            )
            return joined_df, StationContext.learn(joined_df)

        def build_postal_activity() -> DataFrame:
            cell_counts = materialize(count_sales_per_cell(split_sales))
            return materialize(
                compute_postal_activity(cell_counts, postal_history(cell_counts))
            )

        (sales_with_access, station_context), activity = run_concurrently(
            spark, fit_station_context, build_postal_activity
        )
        recipe = CellRecipe(origin, centers, station_context, postal_history(activity))
        return cls(
            split_sales,
            recipe,
            materialize(model_cells(recipe.describe(sales_with_access), activity)),
        )
