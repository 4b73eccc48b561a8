"""Size limits for data held in memory by a single task or process.

Operators compare their input size with a limit and fall back to a fully distributed strategy when it is
exceeded. Limits only select the execution strategy; they never drop rows. Each is a Spark config setting.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession


@dataclass(frozen=True)
class Limit:
    """A size limit that can be overridden by setting ``key`` in the session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows per group to sort in memory when computing a quantile.
GROUP_ROWS = Limit("spark.flatmarket.maxGroupRows", 250_000)
# Maximum lookup table rows or model nodes to broadcast.
BROADCAST_ROWS = Limit("spark.flatmarket.maxBroadcastRows", 1_000_000)
# Maximum rows per task when building or traversing trees.
TASK_ROWS = Limit("spark.flatmarket.maxTaskRows", 400_000)
# Maximum training rows per block when building histograms.
BLOCK_ROWS = Limit("spark.flatmarket.maxBlockRows", 50_000)
# Total histogram bytes after which the driver stops collecting them, across all boosting fits on the same rows.
DRIVER_HISTOGRAM_BYTES = Limit("spark.flatmarket.maxDriverHistogramBytes", 32_000_000)
# Maximum average rows per bucket of an updatable table.
BUCKET_ROWS = Limit("spark.flatmarket.maxBucketRows", 250_000)
# Maximum tree nodes per task during scoring.
TASK_NODES = Limit("spark.flatmarket.maxTaskNodes", 4_000_000)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a feature list. Raise ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}")
    return rows
