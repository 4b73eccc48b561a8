"""Train/test splits and cross-validation folds."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from flatmarket.operators.ranking import with_running_total
from flatmarket.operators.sampling import SEED, seeded_hash

TRAIN = "train"
TEST = "test"


def is_train_split() -> Column:
    return col("split") == TRAIN


def is_test_split() -> Column:
    return col("split") == TEST


def _split_label(is_train: Column) -> Column:
    return when(is_train, TRAIN).otherwise(TEST).alias("split")


def chronological_split(
    df: DataFrame, date_col: str, train_fraction: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Add ``split``, assigning exactly the earliest ``train_fraction`` of the rows (rounded down) to train.

    Ties on date are broken by the remaining columns, left to right. Only the rows on the cutoff date are
    sorted, to find the first test row. All other rows are compared with it without a shuffle.
    ``df`` is scanned several times.
    """
    # Safe to collect: there is only one row per calendar day.
    daily_counts = sorted(df.groupBy(unix_date(date_col)).count().collect())
    if not daily_counts:
        return df.select("*", _split_label(lit(False)))
    n_train_remaining = math.floor(
        sum(count for _, count in daily_counts) * train_fraction
    )
    for cutoff_day, count in daily_counts:
        if n_train_remaining < count:
            break
        n_train_remaining -= count

    tiebreak_cols = [name for name in df.columns if name != date_col]
    cutoff_day_rows = df.filter(col(date_col) == date_from_unix_date(lit(cutoff_day)))
    distinct_rows = cutoff_day_rows.groupBy(*df.columns).agg(
        F.count("*").alias("_copies")
    )
    first_test_row = (
        with_running_total(distinct_rows, tiebreak_cols, col("_copies"), "_end")
        .withColumn("_train_copies", n_train_remaining - col("_end") + col("_copies"))
        .filter("_train_copies >= 0 AND _train_copies < _copies")
        .collect()[0]
    )

    cutoff_values = {
        name: lit(first_test_row[name]).cast(data_type).alias(name)
        for name, data_type in df.dtypes
    }
    sort_key = struct(date_col, *tiebreak_cols)
    cutoff_key = struct(
        cutoff_values[date_col], *[cutoff_values[name] for name in tiebreak_cols]
    )
    labelled = df.select("*", _split_label(sort_key < cutoff_key))
    if first_test_row["_train_copies"] == 0:
        return labelled
    # The cutoff falls within a group of duplicate rows. They are identical, so rebuild them and split by index.
    duplicates = df.sparkSession.range(first_test_row["_copies"]).select(
        *cutoff_values.values(),
        _split_label(col("id") < first_test_row["_train_copies"]),
    )
    return labelled.filter(sort_key != cutoff_key).unionByName(duplicates)


def stratified_split(
    df: DataFrame,
    stratum_col: str,
    id_cols: Sequence[str],
    test_fraction: Fraction = Fraction(1, 4),
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` and ``stratum_size``, assigning a random ``test_fraction`` of each stratum to test.

    Strata are ordered randomly and the cumulative test quota is rounded up. Each stratum's test size may
    therefore be rounded up or down, while the overall test size is exactly the fraction rounded up. Each
    stratum is ranked in a single task, so strata must be inherently small, e.g. the months of a postal code.
    """

    def compute_quota(total_sql: str) -> Column:
        numerator, denominator = test_fraction.as_integer_ratio()
        return expr(
            f"(({total_sql}) * {numerator} + {denominator - 1}) DIV {denominator}"
        )

    stratum_sizes = df.groupBy(stratum_col).agg(F.count("*").alias("stratum_size"))
    quotas = with_running_total(
        stratum_sizes,
        [seeded_hash(seed, stratum_col), stratum_col],
        col("stratum_size"),
        "_end",
    ).select(
        col(stratum_col).alias("_stratum"),
        "stratum_size",
        (compute_quota("_end") - compute_quota("_end - stratum_size")).alias("_quota"),
    )
    random_rank = row_number().over(
        Window.partitionBy(stratum_col).orderBy(
            seeded_hash(seed, stratum_col, *id_cols), *id_cols
        )
    )
    return df.join(quotas, col(stratum_col).eqNullSafe(col("_stratum"))).select(
        *df.columns, "stratum_size", _split_label(random_rank > col("_quota"))
    )


def assign_expanding_window_fold(
    row_number_col: str, n_rows: int, n_folds: int
) -> Column:
    """Return the validation fold for rows numbered from 1 to ``n_rows``.

    The last rows form ``n_folds`` folds of equal size, and all earlier rows are in fold 0. Fold f validates
    a model trained on the rows with a lower fold number.
    """
    fold_size = n_rows // (n_folds + 1)
    if fold_size == 0:
        return lit(0)
    return expr(
        f"int(greatest({n_folds} - ({n_rows}L - `{row_number_col}`) DIV {fold_size}L, 0))"
    )
