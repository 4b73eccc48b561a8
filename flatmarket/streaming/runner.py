"""Read tables as streams and run the jobs that consume them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flatmarket import schemas
from flatmarket.scratch import materialize, scratch_scope
from flatmarket.sources import versions
from flatmarket.sources.tables import table_path

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table from ``schemas.TABLES`` as a stream of its existing and newly arriving Parquet files."""
    parent, basename = versions.current(spark, table_path(folder, name)).rsplit("/", 1)
    reader = spark.readStream.schema(schemas.to_ddl(schemas.TABLES[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark skips files more than a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    # A literal path must be a folder, whereas a glob also matches a single-file table.
    return reader.parquet(f"{parent}/{{{basename}}}")


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``record_id``. Duplicates can arrive years late, so there is no watermark and state is unbounded."""
    return feed.dropDuplicates(["record_id"])


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains a table and resumes from its checkpoint under ``folder``."""

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]

    @classmethod
    def per_batch(
        cls,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        folder: str,
        read: Callable[[], DataFrame],
    ) -> "StreamJob":
        """Call ``process_batch(batch_df, batch_id)`` for each micro-batch. A restart may replay the last batch.

        Each batch is materialized and read in the caller's session. It can then be reused without recomputing the
        stateful operator, and with adaptive query execution, which Spark disables in stateful streams.
        """
        spark = stream.sparkSession

        def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(materialize(batch_df, reader=spark), batch_id)

        return cls(
            spark,
            stream.writeStream.outputMode("update").foreachBatch(
                materialize_and_process
            ),
            folder,
            read,
        )

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with the given trigger, for example ``processingTime="1 minute"``."""
        with _default_to_rocksdb_state_store(self.spark):
            return (
                self.writer.option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


@contextmanager
def _default_to_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is already configured. State grows with the feed, so keep it off-heap."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
