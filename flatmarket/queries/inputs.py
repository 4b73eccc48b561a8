"""Access to the input tables in a data folder, and preprocessing steps shared across queries."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from flatmarket import files
from flatmarket.ml.clusters import Centers
from flatmarket.ml.model import Model
from flatmarket.ml.releases import load_model_store
from flatmarket.ml.store import ModelStore
from flatmarket.plans.cells import monthly_means
from flatmarket.plans.cleaning import CleaningPipeline, select_city_stations
from flatmarket.plans.market import Market, split_by_date
from flatmarket.plans.metro import MetroNetwork, join_metro_access
from flatmarket.plans.predictions import (
    FULL_CELL_KIND,
    MONTHLY_MODEL_KEY,
    score_months,
    score_sales,
)
from flatmarket.session import run_concurrently
from flatmarket.sources.csv_lines import load_lines
from flatmarket.sources.tables import read_with_declared_schema, read_table, table_path


class Inputs:
    """Loads a query's input tables on demand. Nothing is cached between queries.

    Models are loaded from the data folder's ``saved_`` tables unless ``bundles`` is given. Each bundle is a folder
    saved by a training job or a folder of published releases.
    """

    def __init__(self, spark: SparkSession, data_dir: str, bundles: Sequence[str] = ()):
        self._spark = spark
        self.data_dir = data_dir
        self.bundles = bundles

    def files_of(self, kind: str) -> str:
        """Return the path of the ``mutation`` or ``station`` CSV folder, falling back to the table of raw lines."""
        folder = f"{self.data_dir}/{kind}_files"
        return (
            folder
            if files.exists(self._spark, folder)
            else table_path(self.data_dir, f"{kind}_file_lines")
        )

    def sale_lines(self) -> DataFrame:
        return load_lines(self._spark, self.files_of("mutation"))

    def station_lines(self) -> DataFrame:
        return load_lines(self._spark, self.files_of("station"))

    def table(self, name: str) -> DataFrame:
        return read_with_declared_schema(self._spark, self.data_dir, name)

    def register(self) -> DataFrame:
        return read_table(self._spark, self.data_dir, "mutations")

    @cached_property
    def cleaning(self) -> CleaningPipeline:
        """The cleaning pipeline for queries that read its output only once."""
        return CleaningPipeline(self.register(), read_once=True)

    def sales(self) -> DataFrame:
        """Return the clean sales, materialized for reuse across multiple passes."""
        return CleaningPipeline(self.register()).sales

    def split_sales(self) -> DataFrame:
        return split_by_date(self.sales())

    def stations(self) -> DataFrame:
        return select_city_stations(self.table("metro_stations"))

    def network(self) -> MetroNetwork:
        return MetroNetwork(self.stations())

    def saved_centers(self) -> Centers:
        return Centers.from_table(self.table("saved_centers"))

    def split_sales_by_station(self) -> DataFrame:
        """Return the train and test sales joined to their nearest metro stop."""
        sales, network = run_concurrently(self._spark, self.sales, self.network)
        split_sales, metro_access = run_concurrently(
            self._spark,
            lambda: split_by_date(sales),
            lambda: network.access(sales, counts=False),
        )
        return join_metro_access(split_sales, metro_access)

    def market(self) -> Market:
        """Build the market cells using the saved location clusters."""
        return Market.build(
            *run_concurrently(self._spark, self.sales, self.network, self.saved_centers)
        )

    def market_with_fresh_clusters(self) -> Market:
        return Market.build(*run_concurrently(self._spark, self.sales, self.network))

    @cached_property
    def store(self) -> ModelStore:
        if self.bundles:
            return load_model_store(self._spark, self.bundles)
        return ModelStore.in_folders(self._spark, self.data_dir)

    def monthly_model(self) -> Model | None:
        return self.store.get(MONTHLY_MODEL_KEY)

    def cells_and_models(self) -> tuple[DataFrame, dict[str, Model]]:
        """Return the cells and the saved models that can score them."""
        market, models = run_concurrently(
            self._spark, self.market, lambda: self.store.available(FULL_CELL_KIND)
        )
        return market.cells, models

    def scored_months(self) -> DataFrame:
        sales, model = run_concurrently(
            self._spark, lambda: self.cleaning.sales, self.monthly_model
        )
        return score_months(monthly_means(sales), model)

    def scored_sales(self) -> DataFrame:
        return score_sales(
            *run_concurrently(
                self._spark, lambda: self.cleaning.sales, self.monthly_model
            )
        )
