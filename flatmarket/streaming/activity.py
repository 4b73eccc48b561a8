"""Running counts of apartment sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from flatmarket.functions.dates import month_parts, parse_date
from flatmarket.plans.cleaning import select_candidates
from flatmarket.sources.incremental import KeyedTable
from flatmarket.streaming.runner import StreamJob

_MONTH_KEY = ["code_postal", "year", "month"]
_SCHEMA = {
    "code_postal": "bigint",
    "year": "int",
    "month": "int",
    "transaction_count": "bigint",
    "first_date": "date",
    "postal_total": "bigint",
    "market_activity_ratio": "double",
}


def maintain_market_activity(register: DataFrame, folder: str) -> StreamJob:
    """Maintain sale counts by postal code and month, with each month's share of the postal code's total.

    The state store holds one counter per postal code and month, with no eviction: a deed may be registered years late.
    A new sale changes the share of every month in its postal code, so the table is upserted by postal code.
    """
    table = KeyedTable(
        register.sparkSession, f"{folder}/market_activity", ["code_postal"], _SCHEMA
    )
    counts = (
        select_candidates(register)
        .select("code_postal", parse_date(col("date_mutation")).alias("date_mutation"))
        .dropna()
        .withColumns(month_parts())
        .groupBy(*_MONTH_KEY)
        .agg(
            count("*").alias("transaction_count"),
            F.min("date_mutation").alias("first_date"),
        )
    )

    def upsert_batch(updated_df: DataFrame, batch_id: int) -> None:
        unchanged_df = table.matching(updated_df).join(
            updated_df, _MONTH_KEY, "left_anti"
        )
        monthly_counts = updated_df.unionByName(
            unchanged_df.select(*updated_df.columns)
        )
        postal_total = F.sum("transaction_count").over(
            Window.partitionBy("code_postal")
        )
        activity_cols = {
            "postal_total": postal_total,
            "market_activity_ratio": col("transaction_count") / postal_total,
        }
        table.upsert(monthly_counts.withColumns(activity_cols), version=batch_id)

    return StreamJob.per_batch(counts, upsert_batch, folder, table.read)
