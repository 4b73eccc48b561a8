"""Streaming jobs that process each published record independently and append the result."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from flatmarket.functions.errors import SCORE_COLUMNS
from flatmarket.ml.model import Model
from flatmarket.plans.cleaning import CleaningRules
from flatmarket.plans.metro import ACCESS_SCHEMA, MetroNetwork
from flatmarket.plans.predictions import score_sales
from flatmarket.scratch import materialize
from flatmarket.sources.incremental import AppendTable
from flatmarket.streaming.runner import StreamJob, deduplicate_feed

_RECORD_SCHEMA = {"record_id": "bigint", "id_mutation": "string"}
_SCORED_RECORD_SCHEMA = {
    **_RECORD_SCHEMA,
    "date_mutation": "date",
    "code_postal": "bigint",
    **dict.fromkeys(SCORE_COLUMNS, "double"),
}


def _clean_records(feed: DataFrame, rules: CleaningRules) -> DataFrame:
    """Clean the feed before deduplicating it, so only valid records enter the state store."""
    return deduplicate_feed(rules.apply(feed, keep=("record_id",)))


def clean_feed(feed: DataFrame, rules: CleaningRules, folder: str) -> StreamJob:
    """Append the feed's clean sales. Medians and the outlier threshold come from the register and are never refitted."""
    spark = feed.sparkSession
    path = f"{folder}/clean_sales"
    clean_df = _clean_records(feed, rules)
    writer = clean_df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark, writer, folder, lambda: spark.read.schema(clean_df.schema).parquet(path)
    )


def add_metro_access(feed: DataFrame, network: MetroNetwork, folder: str) -> StreamJob:
    """Append each record's nearest station and station counts."""
    records = deduplicate_feed(feed.select(*_RECORD_SCHEMA, "longitude", "latitude"))
    table = AppendTable(
        feed.sparkSession, f"{folder}/metro_access", {**_RECORD_SCHEMA, **ACCESS_SCHEMA}
    )
    return _build_append_job(records, network.locate, table, folder)


def score_feed(
    feed: DataFrame, rules: CleaningRules, model: Model | None, folder: str
) -> StreamJob:
    """Append each clean sale's actual price alongside the monthly model's prediction."""
    # Snapshot the tree nodes so that saving a new model does not affect a running stream.
    model = model and replace(model, nodes=materialize(model.nodes))
    table = AppendTable(
        feed.sparkSession, f"{folder}/scored_sales", _SCORED_RECORD_SCHEMA
    )
    return _build_append_job(
        _clean_records(feed, rules),
        lambda sales: score_sales(sales, model, ["record_id"]),
        table,
        folder,
    )


def _build_append_job(
    records: DataFrame,
    enrich: Callable[[DataFrame], DataFrame],
    table: AppendTable,
    folder: str,
) -> StreamJob:
    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(enrich(batch_df), batch_id)

    return StreamJob.per_batch(records, append_batch, folder, table.read)
