"""A versioned model registry that allows models to be replaced during concurrent reads."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from flatmarket import files
from flatmarket.ml.store import ModelStore, is_bundle_complete


class ReleaseRegistry:
    """Versioned bundles under ``<folder>/releases``. A model key resolves to the latest complete bundle containing it.

    Bundles are immutable and only become visible once complete, so publishing is atomic: an interrupted publish leaves
    the previous model in place, a repeated publish supersedes the first, and readers never see a mix of versions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path = f"{folder}/releases"

    @property
    def exists(self) -> bool:
        return any(
            is_bundle_complete(self._spark, self._folder(version))
            for version in self._numbers()
        )

    def publish(self, models: ModelStore) -> None:
        """Publish models as a new release, fully replacing any existing models with the same keys."""
        models.save(self._folder(max(self._numbers(), default=0) + 1))

    def current(self) -> ModelStore:
        stores, seen_keys = [], set()
        for version in sorted(self._numbers(), reverse=True):
            release = ModelStore.in_bundles(self._spark, self._folder(version))
            if not seen_keys.issuperset(release.keys):
                stores.append(release.without(seen_keys))
                seen_keys.update(release.keys)
        return ModelStore.together(self._spark, stores)

    def _numbers(self) -> list[int]:
        return [
            int(path.name)
            for path in files.matching(self._spark, f"{self._path}/*")
            if path.name.isdigit()
        ]

    def _folder(self, version: int) -> str:
        return f"{self._path}/{version:06d}"


def load_model_store(spark: SparkSession, folders: Sequence[str]) -> ModelStore:
    """Load one model store from the given folders, each of which is a bundle or a ``ReleaseRegistry`` root."""

    def load_folder(folder: str) -> ModelStore:
        registry = ReleaseRegistry(spark, folder)
        return (
            registry.current()
            if registry.exists
            else ModelStore.in_bundles(spark, folder)
        )

    return ModelStore.together(spark, list(map(load_folder, folders)))
