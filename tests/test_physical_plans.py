"""Tests for physical plan properties that only matter at scale."""

import contextlib
import io
from unittest import mock

import pytest
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from flatmarket import limits, scratch
from flatmarket.ml.forest import ForestSettings, RankedRows
from flatmarket.ml.kernels import tree_files
from flatmarket.ml.scoring import predict
from flatmarket.operators.joins import Lookup
from flatmarket.operators.spatial import SiteIndex
from flatmarket.queries import QUERIES
from flatmarket.queries.inputs import Inputs
from tests.support import assert_same_rows, counting_jobs, data_dir, settings
from tests.test_forest import FEATURES, PROBLEM, sample, table

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    limits.BROADCAST_ROWS.key: 0,
}


def plan_of(rows: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        rows.explain("formatted")
    return stdout.getvalue()


def test_cleaning_pushes_down_filters_and_prunes_columns(spark):
    plan = plan_of(
        Inputs(spark, data_dir("sf0.001")).cleaning.candidates.select("code_postal")
    )
    assert (
        "EqualTo(type_local,Appartement)" in plan
        and "GreaterThan(surface_reelle_bati,9.0)" in plan
    )
    assert "adresse_nom_voie" not in plan


@pytest.mark.parametrize(
    "name",
    ["model_cells", "k_nearest_stations", "expanding_folds", "ingest_yearly_files"],
)
def test_plans_avoid_cross_joins_python_udfs_and_single_partitions(spark, name):
    with mock.patch.object(
        scratch, "_write_and_read", wraps=scratch._write_and_read
    ) as write_spy:
        result_df = QUERIES[name](spark, data_dir("sf0.01"))
    plans = "".join(
        map(plan_of, [result_df, *[call.args[0] for call in write_spy.call_args_list]])
    )
    for operator in ("Cartesian", "NestedLoop", "Python", "SinglePartition"):
        assert operator not in plans


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_avoids_hot_key_skew_without_broadcast(spark, how):
    df = spark.range(0, 9000, numPartitions=8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        joined_df = Lookup.of(lookup_df, ["key"]).join(df, how)
        max_partition_size = (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    assert max_partition_size < 1000
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


def test_spatial_join_avoids_skew_for_distant_points_without_broadcast(spark):
    sites_df = spark.range(2000).selectExpr(
        "2.3 + id % 50 / 500D AS site_longitude",
        "48.8 + id DIV 50 / 500D AS site_latitude",
        "1L AS weight",
    )
    points_df = spark.range(4000).selectExpr(
        "48 + id / 4000D AS longitude", "2D AS latitude"
    )
    joined_dfs, original_join = [], Lookup.join

    def join_spy(lookup: Lookup, rows: DataFrame) -> DataFrame:
        joined_dfs.append(original_join(lookup, rows))
        return joined_dfs[-1]

    with settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        with mock.patch.object(Lookup, "join", join_spy):
            SiteIndex(sites_df, reach_km=1.0).neighbours(points_df, k=1)
        partition_sizes = [
            [row[1] for row in df.groupBy(spark_partition_id()).count().collect()]
            for df in joined_dfs
        ]
    assert len(partition_sizes) > 1 and all(
        max(sizes) < sum(sizes) / 4 for sizes in partition_sizes
    )


@pytest.mark.parametrize("n_trees", [1, 40])
def test_forest_level_bounds_job_count_and_group_size(spark, n_trees):
    ranked = RankedRows(table(spark, *sample(400)), PROBLEM, FEATURES)
    with mock.patch.object(
        ranked, "_finish", wraps=ranked._finish
    ) as finish_spy, counting_jobs(spark) as job_count:
        ranked.fit(ForestSettings(n_trees=n_trees, bootstrap=False))
    subtree_row_counts = finish_spy.call_args.args[1]
    assert (
        len(subtree_row_counts) == 2 * n_trees
        and max(subtree_row_counts.values()) < 400
    )
    assert job_count() <= 15


def test_large_model_scoring_shuffle_is_linear_in_traversals_and_nodes(spark):
    df = table(spark, *sample(600))
    forest = RankedRows(df, PROBLEM, FEATURES).fit(
        ForestSettings(n_trees=40, max_depth=5)
    )
    shuffle_row_counts = []
    original_cogroup = GroupedData.cogroup

    def cogroup_spy(traversals: GroupedData, nodes: GroupedData):
        shuffle_row_counts.append(
            [
                side.count().agg(F.sum("count")).first()[0]
                for side in (traversals, nodes)
            ]
        )
        return original_cogroup(traversals, nodes)

    small_task_conf = {
        **NO_BROADCAST,
        limits.BROADCAST_ROWS.key: 40 * 15,
        limits.TASK_ROWS.key: 200,
    }
    with settings(spark, small_task_conf), mock.patch.object(
        GroupedData, "cogroup", cogroup_spy
    ):
        predict(df, forest, "p")
        assert shuffle_row_counts == []
        with mock.patch.object(tree_files, "can_read", return_value=False):
            predict(df, forest, "p")
    ((n_traversals, n_nodes),) = shuffle_row_counts
    assert n_traversals == 600 * 40 and n_nodes < 1.2 * forest.n_nodes
