"""Metro accessibility features for geographic positions.

A *stop* is a station row with coordinates, so an interchange has one stop per line. Many sales share a
building and many stops share a platform, so spatial searches run on deduplicated positions and the
results are joined back to the input rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, struct, when, zeroifnull

from flatmarket.functions.numeric import flag, is_finite
from flatmarket.operators.joins import Lookup
from flatmarket.operators.spatial import (
    POINT_COLUMNS,
    SITE_COLUMNS,
    SiteIndex,
    join_within_distance,
)
from flatmarket.scratch import materialize

# Walking distance thresholds, in kilometres.
VERY_CLOSE_KM = 0.1
COUNT_RADII_KM = {"metro_count_300m": 0.3, "metro_count_500m": 0.5}
# Nearly every address in a city has its nearest stops within this radius. It affects performance, not results.
SEARCH_RADIUS_KM = 1.0

NEAREST_SCHEMA = {
    "nearest_metro_dist_km": "double",
    "nearest_metro_station": "string",
    "nearest_metro_line": "string",
    "very_close_to_metro": "int",
}
ACCESS_SCHEMA = {**NEAREST_SCHEMA, **dict.fromkeys(COUNT_RADII_KM, "bigint")}

_LABEL_COLUMNS = ["libelle_station", "libelle_line"]


def has_position() -> Column:
    return is_finite("longitude") & is_finite("latitude")


def get_distinct_positions(df: DataFrame) -> DataFrame:
    return df.filter(has_position()).select(*POINT_COLUMNS).distinct()


def _stops(stations: DataFrame) -> DataFrame:
    return (
        stations.filter(has_position())
        .withColumnsRenamed(dict(zip(POINT_COLUMNS, SITE_COLUMNS)))
        .select(*SITE_COLUMNS, *_LABEL_COLUMNS)
    )


def find_stops_within(
    positions: DataFrame, stations: DataFrame, radius_km: float
) -> DataFrame:
    """Join each distinct position to every stop within ``radius_km`` (inclusive)."""
    return join_within_distance(positions, _stops(stations), radius_km).drop(
        *SITE_COLUMNS
    )


class MetroNetwork:
    """Spatial index of metro stops. Distance ties are broken by station label, then by line label."""

    def __init__(self, stations: DataFrame, reach_km: float = SEARCH_RADIUS_KM):
        self._stops = _stops(stations)
        sites = self._stops.groupBy(*SITE_COLUMNS).agg(
            count("*").alias("weight"),
            F.min(struct(*_LABEL_COLUMNS)).alias("first_stop"),
        )
        self._index = SiteIndex(sites, reach_km)

    def access(
        self, df: DataFrame, nearest: bool = True, counts: bool = True
    ) -> Lookup:
        """Build a lookup table for ``join_metro_access``, keyed by the distinct positions in ``df``.

        It contains the ``NEAREST_SCHEMA`` columns for the nearest stop at any distance, and the stop count
        within each radius in ``COUNT_RADII_KM``. Disable ``nearest`` or ``counts`` to skip that computation.
        """
        radii = COUNT_RADII_KM if counts else {}
        agg_exprs = [
            F.expr(f"sum(IF(dist_km <= {radius_km}D, counted, 0)) AS {name}")
            for name, radius_km in radii.items()
        ]
        if nearest:
            nearest_stop = F.expr(
                "min(struct(dist_km, first_stop.*)) FILTER (WHERE first_stop IS NOT NULL)"
            )
            nearest_exprs = *[
                nearest_stop[name] for name in ("dist_km", *_LABEL_COLUMNS)
            ], flag(nearest_stop["dist_km"] < VERY_CLOSE_KM)
            agg_exprs = [
                expr.alias(name) for name, expr in zip(NEAREST_SCHEMA, nearest_exprs)
            ] + agg_exprs
        pairs = self._index.neighbours(
            get_distinct_positions(df), int(nearest), list(radii.values())
        )
        return Lookup.of(pairs.groupBy(*POINT_COLUMNS).agg(*agg_exprs), POINT_COLUMNS)

    def locate(
        self, df: DataFrame, nearest: bool = True, counts: bool = True
    ) -> DataFrame:
        """Add metro access columns to ``df`` based on each row's position."""
        return join_metro_access(df, self.access(df, nearest, counts))

    def k_nearest(self, positions: DataFrame, k: int) -> DataFrame:
        """Return the ``k`` nearest stops for each distinct position, ranked by ``neighbor_rank``."""
        rank_within_site = row_number().over(
            Window.partitionBy(*SITE_COLUMNS).orderBy(*_LABEL_COLUMNS)
        )
        stops = materialize(
            self._stops.withColumn("place", rank_within_site).filter(f"place <= {k}")
        )
        rank = row_number().over(
            Window.partitionBy(*POINT_COLUMNS).orderBy("dist_km", *_LABEL_COLUMNS)
        )
        return (
            self._index.neighbours(positions, k)
            .join(stops, SITE_COLUMNS)
            .select(
                *POINT_COLUMNS, rank.alias("neighbor_rank"), *_LABEL_COLUMNS, "dist_km"
            )
            .filter(col("neighbor_rank") <= k)
        )


def join_metro_access(df: DataFrame, access_lookup: Lookup) -> DataFrame:
    """Left join a lookup from ``MetroNetwork.access``. The added columns are null for rows without a position."""
    access_columns = [
        name for name in access_lookup.table.columns if name not in POINT_COLUMNS
    ]
    has_coordinates = has_position()
    zero_fill_exprs = {
        name: when(has_coordinates, zeroifnull(name))
        for name in ("very_close_to_metro", *COUNT_RADII_KM)
        if name in access_columns
    }
    return (
        access_lookup.join(df, "left")
        .select(*df.columns, *access_columns)
        .withColumns(zero_fill_exprs)
    )
