import numpy as np
import pytest

from flatmarket.ml.clusters import Centers, fit_centers, weighted_positions
from flatmarket.operators.reshape import create_small_df
from flatmarket.queries import location, sql
from flatmarket.sources.tables import read_table
from tests.support import data_dir, run_sql


def make_weighted_positions(spark, points):
    return weighted_positions(
        create_small_df(spark, points, {"longitude": "double", "latitude": "double"})
    )


@pytest.mark.parametrize("source", ["sample", "odd"])
def test_centers_equal_mean_of_assigned_points(spark, odd_dir, tmp_path, source):
    input_dir = odd_dir if source == "odd" else data_dir("sf0.01")
    clusters = sorted(location.geo_clusters(spark, input_dir, str(tmp_path)).collect())
    points = (
        run_sql(input_dir, sql.build_statement("clean_transactions"))
        .to_pandas()[["longitude", "latitude"]]
        .to_numpy()
    )
    centers = [(row.longitude, row.latitude) for row in clusters]
    squared_distances = ((points[:, None] - centers) ** 2).sum(axis=2)

    assert [row.geo_cluster for row in clusters] == list(
        range(20)
    ) and centers == sorted(set(centers))
    for row in clusters:
        cluster_mask = squared_distances.argmin(axis=1) == row.geo_cluster
        assert (row.n_sales, row.inertia) == (
            cluster_mask.sum(),
            pytest.approx(squared_distances.min(axis=1)[cluster_mask].sum()),
        )
        assert (
            np.linalg.norm(points[cluster_mask].mean(axis=0) - centers[row.geo_cluster])
            < 1e-3
        )
        assert 1 <= row.n_rounds < 300
    saved_model = Centers.from_table(read_table(spark, str(tmp_path), "saved_centers"))
    assert list(saved_model.centers) == [row[:3] for row in clusters]


def test_finds_separated_clusters_regardless_of_row_order_and_partitioning(spark):
    rng = np.random.default_rng(0)
    points = [
        (x + rng.normal(0, 0.01), 48 + rng.normal(0, 0.01))
        for x in range(5)
        for _ in range(40)
    ]
    points += [(0.1, 48.0)] * 360
    model = fit_centers(make_weighted_positions(spark, points), k=5)
    assert [center.longitude for center in model.centers] == pytest.approx(
        [0.09, 1, 2, 3, 4], abs=0.01
    )
    assert (
        fit_centers(make_weighted_positions(spark, points[::-1]).repartition(3), k=5)
        == model
    )


@pytest.mark.parametrize("n_positions", [0, 3, 20, 21])
def test_cluster_count_is_min_of_k_and_distinct_positions(spark, n_positions):
    # The positions are spaced geometrically, an adversarial case for random center initialization.
    points = [(80 / 3**i, 0.0) for i in range(n_positions)] * 2
    assert len(fit_centers(make_weighted_positions(spark, points)).centers) == min(
        n_positions, 20
    )
