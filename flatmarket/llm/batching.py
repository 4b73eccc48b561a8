"""Arrow batch size configuration for Python workers."""

from pyspark.sql import DataFrame

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size to 4 MB unless already configured, and return ``df`` unchanged.

    Spark's default is 64 MB, and the JVM and each worker hold several off-heap copies of a batch.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_KEY, None) is None:
        conf.set(_BATCH_BYTES_KEY, "4m")
    return df
