"""Ranking and running totals that avoid processing an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from flatmarket.scratch import materialize
from flatmarket.session import shuffle_partitions

Ordering = Sequence[Column | str]


def with_running_total(
    df: DataFrame, order_by: Ordering, amount: Column, output_column: str
) -> DataFrame:
    """Add the global cumulative sum of the integer column ``amount``, ordered by ``order_by``.

    The rows are range-partitioned. Each partition is summed independently and offset by the total of
    the preceding partitions. ``order_by`` should identify rows uniquely: aggregate duplicates first and
    pass their count as ``amount``.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    partition_totals = dict(
        partitioned_df.groupBy("_range").agg(F.sum(amount)).collect()
    )
    offsets = [0]
    for partition_id in range(max(partition_totals, default=0)):
        offsets.append(offsets[-1] + partition_totals.get(partition_id, 0))

    offset = expr(f"array({', '.join(f'{total}L' for total in offsets)})[_range]")
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.withColumn(
        output_column, offset + F.sum(amount).over(running_window)
    ).drop("_range")


def with_row_number(df: DataFrame, order_by: Ordering, output_column: str) -> DataFrame:
    """Add a global one-based row number, ordered by ``order_by``."""
    return with_running_total(df, order_by, lit(1), output_column)


def get_top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, k: int, rank_column: str
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a one-based rank in ``rank_column``.

    Spark limits each input partition to ``k`` rows per group before the shuffle, but only for small
    ``k``. For larger values, each group is salted and reduced to the top ``k`` per salt first.
    """

    def filter_top_k(candidates_df: DataFrame, partition_by: Ordering) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return candidates_df.withColumn(rank_column, rank).filter(col(rank_column) <= k)

    spark = df.sparkSession
    if not keys:
        df = df.orderBy(*order_by).limit(k)
    elif k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(xxhash64(*df.columns), lit(shuffle_partitions(spark)))
        df = filter_top_k(df, [*keys, salt])
    return filter_top_k(df, keys)


def compute_mode_per_group(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return each group's mode as ``top_value`` (smallest on ties), with ``top_count``, ``n_distinct`` and ``n_filled``.

    Unlike Spark's ``mode``, this distributes a group's distinct values across the cluster. Nulls are ignored.
    """
    counts_df = df.filter(col(column).isNotNull()).groupBy(*keys, column).count()
    return counts_df.groupBy(*keys).agg(
        F.min(struct(-col("count"), col(column).alias("value")))["value"].alias(
            "top_value"
        ),
        F.max("count").alias("top_count"),
        count("*").alias("n_distinct"),
        F.sum("count").alias("n_filled"),
    )
