"""Per-station apartment statistics fitted on training sales, and features comparing each sale against them."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    stddev_samp,
    struct,
)

from flatmarket.functions.numeric import (
    flag,
    deterministic_mean,
    deterministic_sum,
    round_half_even,
    replace_zero_with_one,
)
from flatmarket.operators.joins import Lookup
from flatmarket.operators.quantiles import Quantile, compute_exact_quantiles
from flatmarket.operators.splits import is_test_split, is_train_split
from flatmarket.scratch import materialize

STATION = "nearest_metro_station"
SURFACE = "surface_reelle_bati"
ROOMS = "nombre_pieces_principales"

STATION_STAT_COLUMNS = [
    "station_avg_surface",
    "station_surface_std",
    "station_median_surface",
    "station_tx_count",
    "station_avg_rooms",
    "station_rooms_std",
    "station_median_rooms",
    "station_surface_range",
]
RELATIVE_FEATURES = [
    "surface_vs_station_avg",
    "rooms_vs_station_avg",
    "larger_than_station_median",
]


def station_statistics(train_sales: DataFrame) -> DataFrame:
    """Compute the ``STATION_STAT_COLUMNS`` for each station label, rounded to two decimals.

    The surface range spans two standard deviations on either side of the mean. After the range is computed,
    a standard deviation of 0 is replaced with 1 to avoid division by zero.
    """
    medians = {
        "station_median_surface": Quantile(SURFACE, 0.5),
        "station_median_rooms": Quantile(ROOMS, 0.5),
    }
    moments = {
        "station_avg_surface": deterministic_mean(SURFACE),
        "station_avg_rooms": deterministic_mean(ROOMS),
        "station_surface_std": stddev_samp(SURFACE),
        "station_rooms_std": stddev_samp(ROOMS),
    }
    stats_df = compute_exact_quantiles(
        train_sales.filter(isnotnull(STATION)).select(STATION, SURFACE, ROOMS),
        [STATION],
        medians,
        [
            count("*").alias("station_tx_count"),
            *[expr.alias(name) for name, expr in moments.items()],
        ],
    )
    return (
        stats_df.withColumns(
            {name: round_half_even(col(name)) for name in (*medians, *moments)}
        )
        .withColumn("station_surface_range", 4 * col("station_surface_std"))
        .withColumns(
            {
                name: replace_zero_with_one(col(name))
                for name in ("station_surface_std", "station_rooms_std")
            }
        )
        .select(STATION, *STATION_STAT_COLUMNS)
    )


class StationContext:
    """Wraps a ``station_statistics`` table for joining to sales on their nearest station."""

    def __init__(self, statistics: DataFrame):
        self.statistics = statistics

    @classmethod
    def learn(cls, split_sales: DataFrame) -> "StationContext":
        return cls(
            materialize(station_statistics(split_sales.filter(is_train_split())))
        )

    @cached_property
    def train_means(self) -> dict[str, Column]:
        """The mean of each statistic over the training sales, ignoring nulls, as a literal column.

        Weighting each station by ``station_tx_count`` avoids rescanning the sales.
        """
        weighted_df = self.statistics.selectExpr(
            "station_tx_count AS sales",
            *[
                f"double({name}) * station_tx_count AS {name}"
                for name in STATION_STAT_COLUMNS
            ],
        )
        means = weighted_df.agg(
            *[
                deterministic_sum(name)
                / F.expr(f"sum(sales) FILTER (WHERE {name} IS NOT NULL)")
                for name in STATION_STAT_COLUMNS
            ]
        ).first()
        return {
            name: lit(mean).cast("double")
            for name, mean in zip(STATION_STAT_COLUMNS, means)
        }

    def attach(self, sales: DataFrame) -> DataFrame:
        """Add the ``STATION_STAT_COLUMNS``, impute nulls with training means, and derive the ``RELATIVE_FEATURES``."""
        joined_df = Lookup(self.statistics, [STATION]).join(sales, "left")
        imputed_df = joined_df.withColumns(
            {name: coalesce(name, mean) for name, mean in self.train_means.items()}
        )
        relative_exprs = (
            (col(SURFACE) - col("station_avg_surface")) / col("station_surface_std"),
            (col(ROOMS) - col("station_avg_rooms")) / col("station_rooms_std"),
            flag(col(SURFACE) > col("station_median_surface")),
        )
        return imputed_df.withColumns(dict(zip(RELATIVE_FEATURES, relative_exprs)))

    def audit(self, split_sales: DataFrame) -> DataFrame:
        """Return each statistic's null counts in the train and test sales, and the mean used for imputation."""
        is_train = is_train_split()
        is_test = is_test_split()
        audit_structs = [
            struct(
                lit(name).alias("column_name"),
                count_if(is_train & isnull(name)).alias("train_missing"),
                count_if(is_test & isnull(name)).alias("test_missing"),
                mean.alias("train_mean"),
            )
            for name, mean in self.train_means.items()
        ]
        joined_df = Lookup(self.statistics, [STATION]).join(split_sales, "left")
        return joined_df.agg(array(*audit_structs).alias("entries")).select(
            inline("entries")
        )
