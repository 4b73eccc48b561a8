"""Location clustering with k-means on longitude and latitude, in unprojected degrees."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, get, lit, struct

from flatmarket import schemas
from flatmarket.functions.geo import squared_degrees_to
from flatmarket.functions.numeric import is_finite
from flatmarket.limits import collect_bounded
from flatmarket.operators.reshape import create_small_df
from flatmarket.operators.sampling import SEED
from flatmarket.scratch import checkpoint, materialize
from flatmarket.session import map_concurrently

MAX_CENTERS = 1000
POSITIONS_PER_PARTITION = 200_000
# Convergence tolerance in degrees (about 50 meters): the maximum distance from a center to its sales' mean position.
TOLERANCE = 5e-4
# Round centers so they do not depend on the floating-point summation order across partitions.
CENTER_DECIMALS = 9

_POSITION_COLUMNS = ("longitude", "latitude")


class Center(NamedTuple):
    geo_cluster: int
    longitude: float
    latitude: float


@dataclass(frozen=True)
class Centers:
    """Cluster centers ordered by cluster id. ``n_rounds`` is the number of training iterations, if known."""

    centers: tuple[Center, ...]
    n_rounds: int | None = None

    @classmethod
    def from_table(cls, df: DataFrame) -> "Centers":
        rows = collect_bounded(
            df.select(*Center._fields), MAX_CENTERS, "cluster centres"
        )
        return cls(tuple(sorted(Center(*row) for row in rows)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_df(spark, self.centers, schemas.SAVED_CENTER)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the nearest ``geo_cluster`` and the ``sq_distance`` to its center. Ties go to the lowest cluster id."""
        distances = array(
            *[
                squared_degrees_to(center.longitude, center.latitude)
                for center in self.centers
            ]
        )
        cluster_ids = lit([center.geo_cluster for center in self.centers]).cast(
            "array<bigint>"
        )
        return (
            df.withColumn("_distances", distances.cast("array<double>"))
            .withColumn("sq_distance", expr("nanvl(array_min(_distances), NULL)"))
            .withColumn(
                "geo_cluster",
                get(
                    cluster_ids,
                    expr("int(array_position(_distances, sq_distance)) - 1"),
                ),
            )
            .select(*df.columns, "geo_cluster", "sq_distance")
        )


def weighted_positions(sales: DataFrame) -> DataFrame:
    """Return the distinct finite positions, each with its sales count as ``weight``."""
    geocoded_sales = sales.filter(is_finite("longitude") & is_finite("latitude"))
    return materialize(
        geocoded_sales.groupBy(*_POSITION_COLUMNS).agg(count("*").alias("weight"))
    )


def fit_centers(
    positions: DataFrame,
    k: int = 20,
    n_init: int = 10,
    max_iter: int = 300,
    seed: int = SEED,
) -> Centers:
    """Run k-means ``n_init`` times on the output of ``weighted_positions`` and keep the run with the lowest inertia.

    Cluster ids start at 0 and are ordered by longitude, then latitude.
    """
    n_positions = positions.count()
    if n_positions <= k:
        return _build_centers(
            positions.select(*_POSITION_COLUMNS).collect(), n_rounds=1
        )

    # Initial centers are sampled per partition, so partitioning and row order must depend only on the data.
    points = checkpoint(
        positions.repartition(
            math.ceil(n_positions / POSITIONS_PER_PARTITION), *_POSITION_COLUMNS
        )
        .sortWithinPartitions(*_POSITION_COLUMNS)
        .select(array_to_vector(array(*_POSITION_COLUMNS)).alias("features"), "weight")
    )
    kmeans = KMeans(k=k, maxIter=max_iter, tol=TOLERANCE / 2, weightCol="weight")
    estimators = [kmeans.copy({kmeans.seed: seed + i}) for i in range(n_init)]
    models = map_concurrently(
        positions.sparkSession,
        lambda estimator: estimator.fit(points),
        estimators,
        at_once=n_init,
    )
    # Compare costs in single precision so runs that found the same clusters tie and the first is selected.
    best_model = min(models, key=lambda model: np.float32(model.summary.trainingCost))
    return _settle(
        positions,
        _build_centers(best_model.clusterCenters(), best_model.summary.numIter),
        k,
        max_iter,
    )


def _settle(positions: DataFrame, model: Centers, k: int, max_iter: int) -> Centers:
    """Add centers until there are ``k``, then iterate until convergence or ``max_iter``. Usually nothing changes.

    Spark ML can initialize too few centers when there are extreme outliers, and it checks convergence using the
    previous center shift rather than the next one.
    """
    while True:
        clusters = (
            model.assign(positions)
            .groupBy("geo_cluster")
            .agg(
                array(
                    *[
                        expr(f"sum({axis} * weight) / sum(weight)")
                        for axis in _POSITION_COLUMNS
                    ]
                ).alias("mean"),
                F.max(struct("sq_distance", *_POSITION_COLUMNS)).alias("farthest"),
            )
            .collect()
        )
        center_shifts = [
            math.dist(cluster.mean, model.centers[cluster.geo_cluster][1:])
            for cluster in clusters
        ]
        if len(model.centers) < k:
            farthest_point = max(cluster.farthest for cluster in clusters)
            model = _build_centers(
                [center[1:] for center in (*model.centers, farthest_point)],
                model.n_rounds,
            )
        elif max(center_shifts) > TOLERANCE and model.n_rounds < max_iter:
            model = _build_centers(
                [cluster.mean for cluster in clusters], model.n_rounds + 1
            )
        else:
            return model


def _build_centers(positions: Iterable[Sequence[float]], n_rounds: int) -> Centers:
    rounded = sorted(
        [round(float(value), CENTER_DECIMALS) for value in position]
        for position in positions
    )
    return Centers(
        tuple(
            Center(cluster_id, *position) for cluster_id, position in enumerate(rounded)
        ),
        n_rounds,
    )
