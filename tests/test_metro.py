"""Test metro spatial searches against a brute-force reference, using edge-case layouts for a grid index."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from flatmarket import limits, schemas
from flatmarket.operators.reshape import create_small_df
from flatmarket.operators.spatial import SiteIndex
from flatmarket.plans.metro import MetroNetwork, find_stops_within
from tests.support import make_df, settings, make_station

POINT_SCHEMA = {"longitude": "double", "latitude": "double"}


def generate_random_points(
    n_points: int, longitude: float, latitude: float, spread: float, seed: int
) -> list[tuple[float, float]]:
    rng = random.Random(seed)
    return [
        (
            longitude + rng.uniform(-spread, spread),
            latitude + rng.uniform(-spread, spread) / 2,
        )
        for _ in range(n_points)
    ]


# Each layout is a pair of (station coordinates, query points).
LAYOUTS = {
    "city and far-off points": (
        generate_random_points(900, 2.35, 48.85, 0.3, 1),
        generate_random_points(150, 2.35, 48.85, 0.5, 2)
        + [(48.85, 2.35), (-177.65, -48.85), (0.0, 0.0), (2.35, 131.15)],
    ),
    "whole globe": (
        generate_random_points(300, 0, 0, 180, 3)
        + [
            (179.999, 0.0),
            (-179.998, 0.0),
            (10.0, 89.999),
            (-170.0, 89.998),
            (0.0, 0.0),
        ],
        generate_random_points(80, 0, 0, 180, 4)
        + [(180.0, 0.0), (-179.9995, 0.001), (77.0, 90.0), (0.0, 0.0)],
    ),
    "crowd of stations": (
        generate_random_points(2500, 2.35, 48.85, 0.003, 5)
        + generate_random_points(60, 2.35, 48.85, 0.1, 6),
        generate_random_points(40, 2.35, 48.85, 0.01, 7)
        + generate_random_points(30, 2.35, 48.85, 0.1, 8),
    ),
    "exact ties": (
        [(2.0 + offset, 48.0) for offset in (-0.25, 0.25, -(2**-8), 2**-8)],
        [(2.0, 48.0), (2.0, 40.0)],
    ),
    "fewer stops than wanted": ([(2.35, 48.85)], [(2.35, 48.85), (3.0, 49.0)]),
}


def reference_haversine_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    delta_lon = math.radians(b[0] - a[0])
    delta_lat = math.radians(b[1] - a[1])
    cos_lat_product = math.cos(math.radians(a[1])) * math.cos(math.radians(b[1]))
    haversine = (
        math.sin(delta_lat / 2) ** 2 + cos_lat_product * math.sin(delta_lon / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_spatial_searches_match_brute_force(spark, layout):
    station_coords, points = LAYOUTS[layout]
    stops = [
        (f"S{-i % 97}", line, coords)
        for i, coords in enumerate(station_coords)
        for line in ["2", "11", "11"][: (i + 1) % 3 + 1]
    ]
    stops_by_point = {
        point: sorted(
            (reference_haversine_km(point, coords), label, line)
            for label, line, coords in stops
        )
        for point in points
    }
    stations_df = make_df(
        spark,
        [make_station(label, line, *coords) for label, line, coords in stops],
        schemas.STATION,
    )
    network = MetroNetwork(stations_df)
    points_df = create_small_df(spark, points, POINT_SCHEMA)

    proximity_rows = network.locate(points_df).collect()
    assert len(proximity_rows) == len(points)
    for row in proximity_rows:
        sorted_stops = stops_by_point[row[:2]]
        counts = [
            sum(distance <= radius for distance, _, _ in sorted_stops)
            for radius in (0.3, 0.5)
        ]
        assert row[2:] == (
            pytest.approx(sorted_stops[0][0]),
            *sorted_stops[0][1:],
            int(sorted_stops[0][0] < 0.1),
            *counts,
        )

    nearest_stops = Counter(
        row[:5] for row in network.k_nearest(points_df, 3).collect()
    )
    assert nearest_stops == Counter(
        (*point, rank, *stop[1:])
        for point in points
        for rank, stop in enumerate(stops_by_point[point][:3], start=1)
    )

    stops_in_radius = Counter(
        row[:4] for row in find_stops_within(points_df, stations_df, 1.0).collect()
    )
    assert stops_in_radius == Counter(
        (*point, *stop[1:])
        for point in points
        for stop in stops_by_point[point]
        if stop[0] <= 1.0
    )


def test_dense_sites_do_not_cause_join_explosion(spark):
    sites = [
        (*coords, 1) for coords in generate_random_points(20_000, 2.35, 48.85, 0.001, 1)
    ]
    schema = {"site_longitude": "double", "site_latitude": "double", "weight": "bigint"}
    index = SiteIndex(create_small_df(spark, sites, schema), reach_km=1.0)
    points_df = create_small_df(
        spark, generate_random_points(200, 2.35, 48.85, 0.001, 2), POINT_SCHEMA
    )
    assert index.neighbours(points_df, 1, [0.3, 0.5]).count() < 200 * 20_000 / 50
    with pytest.raises(ValueError, match="reaches only"):
        index.neighbours(points_df, 1, [2.0])


def test_partition_size_stays_bounded_as_distant_points_increase(spark):
    sites_df = spark.range(2000).selectExpr(
        "2.3 + id % 50 / 500D AS site_longitude",
        "48.8 + id DIV 50 / 500D AS site_latitude",
        "1L AS weight",
    )
    index = SiteIndex(sites_df, reach_km=1.0)
    for n_points in (1000, 4000):
        points_df = spark.range(n_points).selectExpr(
            "48 + id / 4000D AS longitude", "2D AS latitude"
        )
        with settings(spark, {limits.TASK_ROWS.key: 12_800}):
            partition_counts_df = (
                index.neighbours(points_df, k=1)
                .groupBy(spark_partition_id())
                .agg(count_distinct("longitude"))
            )
            points_per_partition = [count for _, count in partition_counts_df.collect()]
        assert sum(points_per_partition) == n_points and max(points_per_partition) < 150
