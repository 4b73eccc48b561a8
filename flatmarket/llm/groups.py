"""Skew-aware joins of rows to group-level or document-level data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from flatmarket import limits
from flatmarket.operators.joins import Lookup
from flatmarket.scratch import materialize
from flatmarket.session import shuffle_partitions


def summarize(df: DataFrame, keys: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Return one row per group, with the given aggregates and the group's row count in ``group_rows``."""
    return df.groupBy(*keys).agg(count("*").alias("group_rows"), *agg_exprs)


def attach(df: DataFrame, summary_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join ``df`` to a materialized summary of its groups, handling skewed keys separately.

    A key is *hot* if it has more rows than the average shuffle partition, so there are fewer hot keys than partitions.
    Only hot-key summaries are broadcast, which avoids shuffling those keys' rows. All other rows are shuffled.
    """
    keys = list(keys)
    total_rows, max_group_rows = summary_df.agg(
        F.sum("group_rows"), F.max("group_rows")
    ).first()
    avg_partition_rows = (total_rows or 0) / shuffle_partitions(df.sparkSession)
    if (max_group_rows or 0) <= avg_partition_rows:
        return df.join(summary_df, keys)
    hot_summary_df = broadcast(
        summary_df.filter(col("group_rows") > avg_partition_rows)
    )
    return df.join(hot_summary_df, keys).union(
        df.join(hot_summary_df, keys, "left_anti").join(summary_df, keys)
    )


def key_columns() -> list[Column]:
    """Return the composite key of a (``doc_id``, ``text``) row, which works even for null or non-unique ids."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def document_key() -> Column:
    """Return ``key_columns`` as a single struct for null-safe comparison."""
    return struct(*key_columns()).alias("document")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti join ``docs_df`` against the ``document`` keys in ``excluded_df``, preserving all input columns."""
    join_key = unique_column_name(docs_df, "document")
    lookup = Lookup.of(excluded_df.select(col("document").alias(join_key)), [join_key])
    return selective_join(
        docs_df.withColumn(join_key, document_key()), lookup, join_key, "left_anti"
    ).drop(join_key)


def selective_join(
    df: DataFrame, lookup: Lookup, join_key: str, how: str = "inner"
) -> DataFrame:
    """Perform ``lookup.join(df, how)``, optimized for wide rows (such as texts) with a low match rate.

    If the lookup table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and rows rejected
    by the filter skip the shuffle. ``join_key`` must have the same type on both sides.
    """
    if lookup.fits_broadcast:
        return lookup.join(df, how)
    candidates_df, unmatched_df = split_by_bloom_filter(df, lookup.table, join_key)
    joined_df = lookup.join(candidates_df, how)
    return (
        joined_df
        if how in ("inner", "left_semi")
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``join_key`` may be in ``lookup_df`` and rows whose key is definitely absent.

    The Bloom filter has at most ``limits.BROADCAST_ROWS`` 64-bit blocks, and each key sets three bits in one block.
    At ten keys per block, the false positive rate is about 6 percent. A higher load increases that rate but never
    causes false negatives.
    """
    block_col = unique_column_name(df, "block")
    bits_col = unique_column_name(df, "bits")
    n_blocks = max(limits.BROADCAST_ROWS.of(df.sparkSession), 1)
    block_id = pmod(xxhash64(join_key), lit(n_blocks))
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(pmod(xxhash64(`{join_key}`, {salt}), 64)))"
            for salt in range(3)
        )
    )
    bloom_df = broadcast(
        materialize(
            lookup_df.groupBy(block_id.alias(block_col)).agg(
                bit_or(mask).alias(bits_col)
            )
        )
    )
    might_contain = (block_id == col(block_col)) & (
        mask.bitwiseAND(col(bits_col)) == mask
    )
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )
