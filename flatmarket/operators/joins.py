"""Skew-aware joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from flatmarket import limits
from flatmarket.scratch import materialize, materialize_with_count
from flatmarket.session import shuffle_partitions

STREAM_SALTS = 16


class Lookup:
    """A materialized lookup table with one or a few rows per join key. Its row count is computed once."""

    def __init__(
        self, table: DataFrame, join_keys: Sequence[str], size: int | None = None
    ):
        self.table = table
        self._keys = list(join_keys)
        self.size = table.count() if size is None else size

    @classmethod
    def of(cls, df: DataFrame, join_keys: Sequence[str]) -> "Lookup":
        table, size = materialize_with_count(df)
        return cls(table, join_keys, size)

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= limits.BROADCAST_ROWS.of(self.table.sparkSession)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table with an inner, left, semi or anti join.

        Tables within ``limits.BROADCAST_ROWS`` are broadcast. Otherwise ``df`` is split by key frequency. A key is
        *hot* if it would fill over half an average shuffle partition, so there are fewer than two per partition.
        Hot keys use a broadcast join against their subset of the table, and only the remaining rows are shuffled.
        Streams cannot be counted in advance, so they are salted and the table is replicated ``STREAM_SALTS`` times.
        """
        if self.fits_broadcast:
            return df.join(broadcast(self.table), self._keys, how)
        if df.isStreaming:
            salted_df = df.withColumn(
                "_salt", pmod(xxhash64(*df.columns), lit(STREAM_SALTS))
            )
            replicated_df = self.table.withColumn(
                "_salt", explode(sequence(lit(0), lit(STREAM_SALTS - 1)))
            )
            return salted_df.join(replicated_df, [*self._keys, "_salt"], how).drop(
                "_salt"
            )

        # Struct comparison is null-safe, so skewed null keys also avoid the shuffle.
        join_key = struct(*self._keys)
        key_counts_df = materialize(df.groupBy(join_key.alias("_hot_key")).count())
        avg_partition_rows = (
            key_counts_df.agg(F.sum("count")).first()[0] or 0
        ) / shuffle_partitions(df.sparkSession)
        hot_keys_df = broadcast(
            key_counts_df.filter(col("count") > avg_partition_rows / 2).drop("count")
        )
        if hot_keys_df.isEmpty():
            return df.join(self.table, self._keys, how)

        is_hot = join_key == col("_hot_key")
        hot_lookup_df = broadcast(self.table.join(hot_keys_df, is_hot, "left_semi"))
        hot_joined_df = df.join(hot_keys_df, is_hot, "left_semi").join(
            hot_lookup_df, self._keys, how
        )
        return hot_joined_df.union(
            df.join(hot_keys_df, is_hot, "left_anti").join(self.table, self._keys, how)
        )
