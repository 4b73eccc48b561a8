"""Geospatial queries: metro access and location clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from flatmarket.functions.numeric import deterministic_sum
from flatmarket.ml.clusters import fit_centers, weighted_positions
from flatmarket.plans.metro import get_distinct_positions, find_stops_within
from flatmarket.queries.inputs import Inputs
from flatmarket.queries.registry import query
from flatmarket.scratch import resolve_output_folder
from flatmarket.session import run_concurrently
from flatmarket.sources.tables import write_table_version

SALE_POSITION_COLUMNS = ["id_mutation", "longitude", "latitude"]


@query
def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest metro stop to each clean sale, with its line and distance."""
    inputs = Inputs(spark, data_dir)
    sales, network = run_concurrently(spark, inputs.sales, inputs.network)
    return network.locate(sales.select(*SALE_POSITION_COLUMNS), counts=False)


@query
def stations_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the metro stops within 300 and 500 metres of each clean sale."""
    inputs = Inputs(spark, data_dir)
    sales, network = run_concurrently(spark, inputs.sales, inputs.network)
    return network.locate(sales.select(*SALE_POSITION_COLUMNS), nearest=False)


@query
def k_nearest_stations(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find the ``k`` nearest metro stops to each distinct position in the register, ranked by distance."""
    inputs = Inputs(spark, data_dir)
    return inputs.network().k_nearest(get_distinct_positions(inputs.register()), k)


@query
def stations_in_radius(
    spark: SparkSession, data_dir: str, radius_km: float = 0.5
) -> DataFrame:
    """Join each distinct position in the register to every metro stop within ``radius_km``."""
    inputs = Inputs(spark, data_dir)
    return find_stops_within(
        get_distinct_positions(inputs.register()), inputs.stations(), radius_km
    )


@query
def assign_saved_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each register row to the nearest saved cluster centre."""
    inputs = Inputs(spark, data_dir)
    return inputs.saved_centers().assign(
        inputs.register().select(*SALE_POSITION_COLUMNS)
    )


@query
def geo_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 20
) -> DataFrame:
    """Cluster the clean sales by position, save the centres and return each cluster's size and inertia."""
    positions = weighted_positions(Inputs(spark, data_dir).cleaning.sales)
    centers = fit_centers(positions, k)
    by_cluster = (
        centers.assign(positions)
        .withColumn("inertia", expr("weight * sq_distance"))
        .groupBy("geo_cluster")
    )
    totals = by_cluster.agg(
        F.sum("weight").alias("n_sales"), deterministic_sum("inertia").alias("inertia")
    )
    return (
        write_table_version(
            centers.to_table(spark),
            resolve_output_folder(spark, output_dir),
            "saved_centers",
        )
        .join(totals, "geo_cluster", "left")
        .fillna(0, ["n_sales", "inertia"])
        .withColumn("n_rounds", lit(centers.n_rounds))
    )
