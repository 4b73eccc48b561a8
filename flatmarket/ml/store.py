"""Model persistence using plain Parquet tables of models, features, category encodings and nodes.

A *bundle* is a folder containing these tables, any extra tables needed for scoring, and a manifest
of all their files. The manifest is written last, so a partially written bundle is treated as unavailable.
"""

import logging
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flatmarket import files, schemas
from flatmarket.functions.numeric import nan_to_null
from flatmarket.limits import collect_bounded
from flatmarket.ml.model import Feature, Model
from flatmarket.operators.reshape import create_empty_df, create_small_df, stack
from flatmarket.session import map_concurrently
from flatmarket.sources import versions
from flatmarket.sources.tables import (
    read_with_declared_schema,
    write_table_version,
    table_path,
)

log = logging.getLogger(__name__)

MODEL_TABLES = ("saved_models", "saved_features", "saved_categories", "saved_nodes")
MAX_PARAMETER_ROWS = 100_000

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = {"table_name": "string", "file_name": "string"}


class ModelStore:
    """A collection of saved models backed by the ``MODEL_TABLES``."""

    def __init__(
        self,
        models: DataFrame,
        features: DataFrame,
        categories: DataFrame,
        nodes: DataFrame,
    ):
        self.models = models
        self.features = features
        self.categories = categories
        self.nodes = nodes

    @classmethod
    def together(
        cls, spark: SparkSession, stores: Sequence["ModelStore"]
    ) -> "ModelStore":
        """Union several stores. Duplicate model keys are rejected because they would merge into a corrupt model."""
        if len(stores) <= 1:
            return (
                stores[0]
                if stores
                else cls(
                    *(
                        create_empty_df(spark, schemas.TABLES[name])
                        for name in MODEL_TABLES
                    )
                )
            )
        duplicate_keys = sorted(
            key
            for key, n in Counter(key for store in stores for key in store.keys).items()
            if n > 1
        )
        if duplicate_keys:
            raise ValueError(
                f"More than one bundle holds a model with the key {', '.join(map(repr, duplicate_keys))}"
            )
        store_tables = [
            store._where(col("model_key").isin(store.keys))._tables.values()
            for store in stores
        ]
        return cls(*map(stack, zip(*store_tables)))

    @classmethod
    def in_folders(cls, spark: SparkSession, *folders: str) -> "ModelStore":
        """Read and union the model tables in ``folders``. Missing tables are empty, so their models are unavailable."""

        def read_table_or_empty(folder: str, name: str) -> DataFrame:
            if versions.find_latest_version(spark, table_path(folder, name)):
                return read_with_declared_schema(spark, folder, name)
            return create_empty_df(spark, schemas.TABLES[name])

        return cls.together(
            spark,
            [
                cls(*(read_table_or_empty(folder, name) for name in MODEL_TABLES))
                for folder in folders
            ],
        )

    @classmethod
    def in_bundles(cls, spark: SparkSession, *folders: str) -> "ModelStore":
        """Read the models in ``folders``, skipping incomplete bundles."""
        return cls.in_folders(
            spark, *[folder for folder in folders if is_bundle_complete(spark, folder)]
        )

    @cached_property
    def keys(self) -> list[str]:
        return [
            row.model_key
            for row in collect_bounded(self.models, MAX_PARAMETER_ROWS, "models")
        ]

    def without(self, model_keys: Iterable[str]) -> "ModelStore":
        return self._where(~col("model_key").isin(list(model_keys)))

    def save(
        self, folder: str, extra_tables: Mapping[str, DataFrame] | None = None
    ) -> None:
        """Save the models as a bundle, replacing any existing one."""
        spark = self.models.sparkSession
        tables = {**self._tables, **(extra_tables or {})}
        map_concurrently(
            spark, lambda name: write_table_version(tables[name], folder, name), tables
        )
        manifest_rows = [
            (name, file_name)
            for name in tables
            for file_name in _file_names(spark, folder, name)
        ]
        write_table_version(
            create_small_df(spark, manifest_rows, _MANIFEST_SCHEMA).coalesce(1),
            folder,
            _MANIFEST,
        )

    def registry(self) -> DataFrame:
        """List models with their feature, tree and node counts. ``available`` requires both features and trees."""
        indicator_dfs = [
            self.features.selectExpr("model_key", "1 AS n_features"),
            self.nodes.selectExpr(
                "model_key", "int(node_depth = 0) AS n_trees", "1 AS n_nodes"
            ),
        ]
        count_columns = ["n_features", "n_trees", "n_nodes"]
        counts_df = (
            stack(indicator_dfs)
            .groupBy("model_key")
            .agg(*[F.sum(name).alias(name) for name in count_columns])
        )
        return (
            self.models.join(counts_df, "model_key", "left")
            .fillna(0, count_columns)
            .selectExpr("*", "n_features > 0 AND n_trees > 0 AS available")
        )

    def get(self, model_key: str) -> Model | None:
        """Return the model, or log a warning and return None if it is unknown or incomplete."""
        entry = self._entries.get(model_key)
        if entry is None or not entry.available:
            reason = (
                "is not saved"
                if entry is None
                else "has no trees" if entry.n_features else "has no feature list"
            )
            log.warning("Model %r is not available: it %s", model_key, reason)
            return None
        return self.load(model_key)

    def load(self, model_key: str) -> Model:
        """Load the model without checking that it is complete. Raise ``KeyError`` if the key is unknown."""
        entry = self._entries[model_key]
        nodes = self.nodes.filter(col("model_key") == model_key).drop("model_key")
        return Model(
            self._feature_lists[model_key],
            nodes,
            entry.n_nodes,
            entry.combine_rule,
            entry.base_value,
        )

    def available(self, cell_kind: str) -> dict[str, Model]:
        """Return the available models for ``cell_kind``, by model key."""
        models = {
            key: self.get(key)
            for key, entry in self._entries.items()
            if entry.cell_kind == cell_kind
        }
        if not any(models.values()):
            log.warning("No model for %r cells is available", cell_kind)
        return {key: model for key, model in models.items() if model}

    @property
    def _tables(self) -> dict[str, DataFrame]:
        return dict(
            zip(MODEL_TABLES, (self.models, self.features, self.categories, self.nodes))
        )

    def _where(self, condition: Column) -> "ModelStore":
        return ModelStore(*(table.filter(condition) for table in self._tables.values()))

    @cached_property
    def _entries(self) -> dict[str, Row]:
        return {
            row.model_key: row
            for row in sorted(
                collect_bounded(self.registry(), MAX_PARAMETER_ROWS, "models")
            )
        }

    @cached_property
    def _feature_lists(self) -> dict[str, list[Feature]]:
        encodings = defaultdict(dict)
        for row in collect_bounded(self.categories, MAX_PARAMETER_ROWS, "categories"):
            encodings[row.model_key, row.feature_name][row.category] = row.encoded_value

        features_by_model = defaultdict(list)
        features_df = self.features.withColumn("fill_value", nan_to_null("fill_value"))
        for row in sorted(
            collect_bounded(features_df, MAX_PARAMETER_ROWS, "features"),
            key=lambda row: row.feature_no,
        ):
            encoding = encodings[row.model_key, row.feature_name]
            feature = Feature(
                row.feature_name,
                row.fill_value,
                row.center_value,
                row.scale_value,
                encoding,
            )
            features_by_model[row.model_key].append(feature)
        return features_by_model


def save_bundle(
    model: Model,
    folder: str,
    model_key: str,
    model_name: str,
    cell_kind: str,
    extra_tables: Mapping[str, DataFrame] | None = None,
) -> None:
    """Save a model with its feature order and preprocessing parameters, replacing any existing bundle."""
    spark = model.nodes.sparkSession
    rows_by_table = {
        "saved_models": [
            (model_key, model_name, cell_kind, model.combine_rule, model.base_value)
        ],
        "saved_features": [
            (
                model_key,
                index,
                feature.name,
                feature.fill,
                feature.center,
                feature.scale,
            )
            for index, feature in enumerate(model.features)
        ],
        "saved_categories": [
            (model_key, feature.name, *pair)
            for feature in model.features
            for pair in feature.encoding.items()
        ],
    }
    tables = [
        create_small_df(spark, rows, schemas.TABLES[name]).coalesce(1)
        for name, rows in rows_by_table.items()
    ]
    ModelStore(*tables, model.nodes.withColumn("model_key", lit(model_key))).save(
        folder, extra_tables
    )


def is_bundle_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the bundle has a manifest and its table files match that manifest exactly."""
    expected_files = defaultdict(set)
    if _file_names(spark, folder, _MANIFEST):
        manifest_path = versions.current(spark, table_path(folder, _MANIFEST))
        for name, file_name in (
            spark.read.schema(schemas.to_ddl(_MANIFEST_SCHEMA))
            .parquet(manifest_path)
            .collect()
        ):
            expected_files[name].add(file_name)
    is_complete = bool(expected_files) and all(
        _file_names(spark, folder, name) == names
        for name, names in expected_files.items()
    )
    if not is_complete:
        log.warning("The bundle in %s is missing or incomplete", folder)
    return is_complete


def require_bundle(spark: SparkSession, folder: str) -> str:
    """Return ``folder``, or raise ``FileNotFoundError`` if it does not contain a complete bundle."""
    if not is_bundle_complete(spark, folder):
        raise FileNotFoundError(f"Missing input: a whole model bundle in {folder}")
    return folder


def _file_names(spark: SparkSession, folder: str, name: str) -> set[str]:
    version_path = versions.find_latest_version(spark, table_path(folder, name))
    return (
        {path.name for path in files.matching(spark, f"{version_path}/*.parquet")}
        if version_path
        else set()
    )
