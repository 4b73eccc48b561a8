"""Deterministic random sampling based on the seed and row content, independent of file layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from flatmarket.operators.joins import Lookup
from flatmarket.operators.ranking import get_top_k_per_group

SEED = 42


def seeded_hash(seed: int, *id_columns: Column | str) -> Column:
    """Return a deterministic 64-bit hash of ``seed`` and ``id_columns``."""
    return xxhash64(lit(seed), *id_columns)


def uniform(seed: int, *id_columns: Column | str) -> Column:
    """Return a deterministic, uniformly distributed value in the open interval (0, 1)."""
    return (shiftrightunsigned(seeded_hash(seed, *id_columns), 12) + 0.5) / float(2**52)


def sample_rows(df: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """Sample ``n`` rows without replacement, numbered in ``sample_no``. Duplicates count as separate candidates.

    Each row gets an exponentially distributed sort key, and the ``n`` smallest are selected. Duplicates are
    indistinguishable, so they are counted and only their first ``n`` order statistics are generated: with m
    duplicates remaining, the gap to the next key is an exponential variate divided by m. Only hashes are
    shuffled; the selected rows are joined back afterwards.
    """
    columns = df.columns
    n_copies = col("_copies")
    # xxhash64 skips nulls, so include null indicators to distinguish rows with nulls in different columns.
    hashed_df = df.withColumn(
        "_identity", xxhash64(*columns, *[isnull(name) for name in columns])
    )
    hash_counts_df = hashed_df.groupBy("_identity").agg(count("*").alias("_copies"))
    candidates_df = hash_counts_df.withColumn(
        "_place", explode(sequence(lit(1), least(n_copies, lit(n))))
    )
    sort_key = aggregate(
        sequence(lit(1), "_place"),
        lit(0.0),
        lambda acc, rank: acc
        - log(uniform(seed, "_identity", rank)) / (n_copies - rank + 1),
    )
    selected_df = get_top_k_per_group(
        candidates_df.withColumn("_finish", sort_key),
        [],
        ["_finish", "_identity"],
        n,
        "sample_no",
    )
    sampled_df = Lookup.of(
        selected_df.select("_identity", "sample_no"), ["_identity"]
    ).join(hashed_df)
    return (
        sampled_df.groupBy("sample_no")
        .agg(F.min(struct(*columns)).alias("_row"))
        .select("sample_no", "_row.*")
    )


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    n: int,
    seed: int = SEED,
) -> DataFrame:
    """Sample ``n`` rows from each group. ``id_columns`` must uniquely identify rows within a group."""
    return get_top_k_per_group(
        df, keys, [seeded_hash(seed, *id_columns), *id_columns], n, "sample_no"
    )
