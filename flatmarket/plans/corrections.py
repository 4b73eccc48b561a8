"""Apply published corrections to the register and monthly means tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, when

from flatmarket import schemas
from flatmarket.operators.joins import Lookup
from flatmarket.operators.reshape import stack
from flatmarket.plans.cells import (
    MONTH_KEY,
    MONTHLY_MEASURES,
    MONTHLY_SCHEMA,
    TARGET,
    monthly_means,
)
from flatmarket.plans.cleaning import CleaningPipeline
from flatmarket.scratch import materialize
from flatmarket.sources.incremental import KeyedTable

DEED_ID = "id_mutation"
VERSION_KEY = [DEED_ID, "published_at"]


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return all rows of the latest published version of each deed. A version may have any number of rows."""
    latest_versions = records.groupBy(DEED_ID).agg(
        F.max("published_at").alias("published_at")
    )
    return Lookup.of(latest_versions, VERSION_KEY).join(records, "left_semi")


class RegisterTable:
    """Sale register table keyed by deed. An upsert replaces all rows of a deed."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, [DEED_ID], schemas.FEED)

    def initialize(self, register: DataFrame) -> None:
        """Load the yearly registers into the table, unless an earlier run has already done so."""
        null_feed_cols = {
            name: lit(None).cast(schemas.FEED[name])
            for name in ("record_id", "published_at")
        }
        self._table.upsert(register.withColumns(null_feed_cols), version=0)

    def merge(self, feed: DataFrame) -> None:
        """Upsert the latest version of each deed in ``feed``.

        The latest version is selected from both existing and incoming records. A late-arriving older version
        therefore has no effect, and a version split across batches is stored in full.
        """
        existing_records = self._table.matching(feed).filter("record_id IS NOT NULL")
        self._table.upsert(
            get_latest_versions(
                materialize(
                    stack([feed.select(*schemas.FEED), existing_records]).distinct()
                )
            )
        )

    def read(self) -> DataFrame:
        """Return the current rows, with ``source`` set to ``register`` or ``feed``."""
        return self._table.read().selectExpr(
            *schemas.SALE, "nvl2(published_at, 'feed', 'register') AS source"
        )


class MonthlyMeansTable:
    """Table of the monthly means of a register's clean sales."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, MONTH_KEY, MONTHLY_SCHEMA)

    def initialize(self, register: DataFrame) -> None:
        if self._table.latest_version is None:
            self._table.upsert(_compute_clean_monthly_means(register))

    def refresh(self, register: DataFrame) -> DataFrame:
        """Sync the table with the corrected ``register`` and return a before/after comparison of every cell.

        A correction shifts the postal medians and outlier bounds, which can affect cells with no corrected deed.
        All cells are therefore recomputed, but only the changes are written.
        """
        previous_means = self.read()
        new_means = materialize(_compute_clean_monthly_means(register))
        changed_means = new_means.join(
            previous_means, list(MONTHLY_SCHEMA), "left_anti"
        )
        self._table.upsert(
            changed_means, clear=previous_means.join(new_means, MONTH_KEY, "left_anti")
        )

        baseline = previous_means.selectExpr(
            *MONTH_KEY, "n_sales AS n_before", f"{TARGET} AS price_before"
        )
        status = (
            when(isnull("n_before"), "inserted")
            .when(isnull("n_sales"), "deleted")
            .otherwise("kept")
        )
        return (
            baseline.join(self.read(), MONTH_KEY, "full")
            .select(
                *MONTH_KEY,
                status.alias("status"),
                "n_before",
                "price_before",
                "n_sales",
                *MONTHLY_MEASURES,
            )
            .fillna(0, ["n_before", "n_sales"])
        )

    def read(self) -> DataFrame:
        return self._table.read()


def _compute_clean_monthly_means(register: DataFrame) -> DataFrame:
    return monthly_means(CleaningPipeline(register, read_once=True).sales)
