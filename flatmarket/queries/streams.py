"""Streaming jobs that process all available input and stop. Reuse ``output_dir`` to resume from the checkpoint."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flatmarket.queries.inputs import Inputs
from flatmarket.queries.registry import query
from flatmarket.scratch import resolve_output_folder
from flatmarket.streaming import activity, deeds, records
from flatmarket.streaming.runner import read_stream

FEED_TABLE = "mutation_feed"


@query
def stream_clean_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming sales using the medians and outlier bounds computed from the register."""
    feed = read_stream(spark, data_dir, FEED_TABLE)
    rules = Inputs(spark, data_dir).cleaning.rules()
    return records.clean_feed(
        feed, rules, resolve_output_folder(spark, output_dir)
    ).catch_up()


@query
def stream_station_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich incoming feed records with metro access features."""
    feed = read_stream(spark, data_dir, FEED_TABLE)
    network = Inputs(spark, data_dir).network()
    return records.add_metro_access(
        feed, network, resolve_output_folder(spark, output_dir)
    ).catch_up()


@query
def stream_score_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundles: Sequence[str] = (),
) -> DataFrame:
    """Clean incoming sales and score them with the monthly model."""
    feed = read_stream(spark, data_dir, FEED_TABLE)
    inputs = Inputs(spark, data_dir, bundles)
    job = records.score_feed(
        feed,
        inputs.cleaning.rules(),
        inputs.monthly_model(),
        resolve_output_folder(spark, output_dir),
    )
    return job.catch_up()


@query
def stream_latest_deeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a summary of each deed's latest published version."""
    return deeds.maintain_latest_deeds(
        read_stream(spark, data_dir, FEED_TABLE),
        resolve_output_folder(spark, output_dir),
    ).catch_up()


@query
def stream_monthly_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain monthly means of the feed's sales, retracting those superseded by a correction."""
    feed = read_stream(spark, data_dir, FEED_TABLE)
    rules = Inputs(spark, data_dir).cleaning.rules()
    return deeds.maintain_monthly_means(
        feed, rules, resolve_output_folder(spark, output_dir)
    ).catch_up()


@query
def stream_market_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain apartment sale counts by postal code and month as register rows arrive."""
    register = read_stream(spark, data_dir, "mutations")
    return activity.maintain_market_activity(
        register, resolve_output_folder(spark, output_dir)
    ).catch_up()
