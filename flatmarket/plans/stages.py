"""End-to-end pipeline from raw files to an error report, resumable after an interruption at any point."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from flatmarket import files
from flatmarket.functions.errors import ACTUAL, PREDICTED
from flatmarket.functions.numeric import deterministic_mean
from flatmarket.ml.store import ModelStore, require_bundle
from flatmarket.operators.splits import is_test_split
from flatmarket.plans.loading import CLEAN_SALES, CLEAN_STATIONS, load_and_clean
from flatmarket.plans.market import CellRecipe, Market
from flatmarket.plans.metro import MetroNetwork
from flatmarket.plans.predictions import FULL_CELL_KIND, score_cells
from flatmarket.plans.price_models import Trainer
from flatmarket.plans.selection import export_predictions
from flatmarket.plans.training import save_cell_model
from flatmarket.session import map_concurrently
from flatmarket.sources.csv_lines import load_lines
from flatmarket.sources.tables import read_table, write_table_version

log = logging.getLogger(__name__)

MODEL_KEY = "forest"
# Marker file holding a stage's input signature: the input files and the completion time of each upstream stage.
_SOURCE_MARKER = "_SOURCE"


class StagedPipeline:
    """Runs the cleaning, cell building, training and scoring stages, each in its own folder under ``output_dir``.

    ``sales_path`` and ``stations_path`` are folders of CSV files, or ``.parquet`` tables of their lines. Downstream
    stages read only persisted upstream output, and each stage writes a completion marker to its folder.
    """

    def __init__(
        self, spark: SparkSession, sales_path: str, stations_path: str, output_dir: str
    ):
        self._spark = spark
        self._sale_files = sales_path
        self._station_files = stations_path
        self._output = output_dir

    def run(self) -> DataFrame:
        """Run each stage that is incomplete or whose input has changed. Return the test errors by postal code."""
        spark = self._spark
        stages = {
            "clean": self._clean,
            "cells": self._build_cells,
            "model": self._train,
            "scores": self._score,
        }
        signature = " ".join(
            files.path_signature(spark, path)
            for path in (self._sale_files, self._station_files)
        )
        for name, run_stage in stages.items():
            folder = self._folder(name)
            marker_path = f"{folder}/{_SOURCE_MARKER}"
            is_current = (
                files.exists(spark, marker_path)
                and files.read_text(spark, marker_path) == signature
            )
            is_complete = is_current and files.is_done(spark, folder)
            log.info(
                "Stage %s: %s", name, "already finished" if is_complete else "running"
            )
            if not is_complete:
                files.write_text(spark, marker_path, "")
                run_stage(folder)
                files.mark_done(spark, folder)
                files.write_text(spark, marker_path, signature)
            signature = f"{signature} {files.done_timestamp(spark, folder)}"

        mean_columns = {
            "mean_actual": ACTUAL,
            "mean_predicted": PREDICTED,
            "mean_abs_error": "abs_error",
        }
        return (
            self._stored("scores", "test_predictions")
            .groupBy("code_postal")
            .agg(
                count("*").alias("n_cells"),
                F.sum("transaction_count").alias("n_sales"),
                *[
                    deterministic_mean(column).alias(name)
                    for name, column in mean_columns.items()
                ],
            )
        )

    def _folder(self, stage: str) -> str:
        return f"{self._output}/{stage}"

    def _stored(self, stage: str, table_name: str) -> DataFrame:
        return read_table(self._spark, self._folder(stage), table_name)

    def _clean(self, folder: str) -> None:
        load_and_clean(
            load_lines(self._spark, self._sale_files),
            load_lines(self._spark, self._station_files),
            folder,
        )

    def _build_cells(self, folder: str) -> None:
        market = Market.build(
            self._stored("clean", CLEAN_SALES),
            MetroNetwork(self._stored("clean", CLEAN_STATIONS)),
        )
        tables = {"cells": market.cells, **market.recipe.tables()}
        map_concurrently(
            self._spark,
            lambda name: write_table_version(tables[name], folder, name),
            tables,
        )

    def _train(self, folder: str) -> None:
        forest = Trainer(self._stored("cells", "cells")).forest()
        save_cell_model(
            forest,
            MODEL_KEY,
            folder,
            CellRecipe.load(self._spark, self._folder("cells")),
        )

    def _score(self, folder: str) -> None:
        bundle = require_bundle(self._spark, self._folder("model"))
        models = ModelStore.in_folders(self._spark, bundle).available(FULL_CELL_KIND)
        scored_df = score_cells(
            self._stored("cells", "cells").filter(is_test_split()), models
        )
        export_predictions(
            write_table_version(scored_df, folder, "test_predictions"),
            MODEL_KEY,
            folder,
        )
