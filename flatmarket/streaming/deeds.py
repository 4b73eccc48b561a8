"""Streaming jobs in which a deed's latest version supersedes earlier ones, regardless of arrival order.

Each batch is pre-aggregated by deed version, reducing a deed of any size to a few rows. The tables are then
upserted for only the deeds and cells that the batch affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from flatmarket.functions.numeric import nan_to_null
from flatmarket.operators.reshape import stack
from flatmarket.plans.cells import (
    MONTH_KEY,
    MONTHLY_MEASURES,
    MONTHLY_SCHEMA,
    with_month_label,
)
from flatmarket.plans.cleaning import APARTMENT, CleaningRules
from flatmarket.plans.corrections import DEED_ID, VERSION_KEY, get_latest_versions
from flatmarket.scratch import materialize
from flatmarket.sources.incremental import KeyedTable
from flatmarket.streaming.runner import StreamJob, deduplicate_feed

_VERSION_SCHEMA = {DEED_ID: "string", "published_at": "timestamp_ntz"}
_DEED_TOTALS = {
    "n_records": "bigint",
    "n_apartments": "bigint",
    "apartment_surface": "double",
    "valeur_fonciere": "double",
}
_DEED_SCHEMA = {
    DEED_ID: "string",
    "n_versions": "bigint",
    "published_on": "date",
    **_DEED_TOTALS,
}


def maintain_latest_deeds(feed: DataFrame, folder: str) -> StreamJob:
    """Maintain one row per deed with its version count and the totals of its latest version."""
    spark = feed.sparkSession
    versions_table = KeyedTable(
        spark,
        f"{folder}/version_totals",
        [DEED_ID],
        {**_VERSION_SCHEMA, **_DEED_TOTALS},
    )
    deeds_table = KeyedTable(spark, f"{folder}/latest_deeds", [DEED_ID], _DEED_SCHEMA)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals = materialize(
            _merge_partial_totals(
                stack(
                    [
                        _aggregate_version_totals(batch_df),
                        versions_table.matching(batch_df, before=batch_id),
                    ]
                )
            )
        )
        versions_table.upsert(totals, version=batch_id)
        deeds_table.upsert(_get_latest_totals(totals), version=batch_id)

    records = feed.select(
        "record_id",
        *VERSION_KEY,
        "type_local",
        "surface_reelle_bati",
        "valeur_fonciere",
    )
    return StreamJob.per_batch(
        deduplicate_feed(records), upsert_batch, folder, deeds_table.read
    )


def _aggregate_version_totals(records: DataFrame) -> DataFrame:
    is_apartment = col("type_local") == APARTMENT
    return records.groupBy(*VERSION_KEY).agg(
        count("*").alias("n_records"),
        count_if(is_apartment).alias("n_apartments"),
        F.sum(when(is_apartment, nan_to_null("surface_reelle_bati"))).alias(
            "apartment_surface"
        ),
        F.max(nan_to_null("valeur_fonciere")).alias("valeur_fonciere"),
    )


def _merge_partial_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from different batches into one row per deed version."""
    return partial_totals.groupBy(*VERSION_KEY).agg(
        *[
            F.sum(name).alias(name)
            for name in ("n_records", "n_apartments", "apartment_surface")
        ],
        F.max("valeur_fonciere").alias("valeur_fonciere"),
    )


def _get_latest_totals(version_totals: DataFrame) -> DataFrame:
    return (
        version_totals.groupBy(DEED_ID)
        .agg(
            count("*").alias("n_versions"),
            F.max(struct("published_at", *_DEED_TOTALS)).alias("latest"),
        )
        .selectExpr(
            DEED_ID,
            "n_versions",
            "date(latest.published_at) AS published_on",
            "latest.*",
        )
    )


def maintain_monthly_means(
    feed: DataFrame, rules: CleaningRules, folder: str
) -> StreamJob:
    """Maintain monthly means of the clean sales in each deed's latest version.

    Two auxiliary tables store each deed's contribution to each cell, one bucketed by deed and one by cell. Affected
    cells are recomputed rather than adjusted by deltas, so retracting a sale leaves no floating-point drift.
    """
    spark = feed.sparkSession
    contribution_schema = {**_VERSION_SCHEMA, **MONTHLY_SCHEMA}
    by_deed = KeyedTable(spark, f"{folder}/deed_shares", [DEED_ID], contribution_schema)
    by_cell = KeyedTable(
        spark,
        f"{folder}/cell_shares",
        [*MONTH_KEY, DEED_ID],
        contribution_schema,
        bucket_by=MONTH_KEY,
    )
    means_table = KeyedTable(
        spark, f"{folder}/monthly_means", MONTH_KEY, MONTHLY_SCHEMA
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        contributions = materialize(
            stack(
                [
                    _compute_cell_contributions(batch_df, rules),
                    by_deed.matching(batch_df, before=batch_id),
                ]
            )
        )
        latest = get_latest_versions(contributions)
        affected_cells = contributions.dropna(subset=MONTH_KEY)
        by_deed.upsert(latest, version=batch_id)
        by_cell.upsert(
            latest.dropna(subset=MONTH_KEY), clear=affected_cells, version=batch_id
        )

        cell_groups = by_cell.matching(affected_cells).groupBy(*MONTH_KEY)
        mean_cols = [
            (F.sum(name) / F.sum("n_sales")).alias(name) for name in MONTHLY_MEASURES
        ]
        updated_means = cell_groups.agg(F.sum("n_sales").alias("n_sales"), *mean_cols)
        means_table.upsert(updated_means, clear=affected_cells, version=batch_id)

    return StreamJob.per_batch(
        deduplicate_feed(feed), upsert_batch, folder, means_table.read
    )


def _compute_cell_contributions(records: DataFrame, rules: CleaningRules) -> DataFrame:
    """Sum clean sales by deed version and cell, adding a marker row with a null cell key for each version.

    The marker row lets a version supersede an older one even if none of its own records pass cleaning.
    """
    sales = with_month_label(rules.apply(records, keep=("published_at",)))
    sums = sales.groupBy(*VERSION_KEY, *MONTH_KEY).agg(
        count("*").alias("n_sales"),
        *[F.sum(name).alias(name) for name in MONTHLY_MEASURES],
    )
    return stack([sums, records.select(*VERSION_KEY).distinct()])
