import datetime
import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import avg, col, count_distinct, desc, greatest, lit

from flatmarket.operators.ranking import (
    compute_mode_per_group,
    get_top_k_per_group,
    with_running_total,
)
from flatmarket.operators.reshape import create_small_df, stack
from flatmarket.operators.sampling import sample_per_group, sample_rows
from flatmarket.operators.splits import (
    chronological_split,
    assign_expanding_window_fold,
    stratified_split,
)
from tests.support import assert_same_rows, settings

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_stack_unions_by_column_name(spark):
    old_df = create_small_df(spark, [(1, "x")], {"a": "int", "b": "string"})
    new_df = create_small_df(spark, [("y",)], {"b": "string"})
    assert [tuple(row) for row in stack([old_df, new_df, old_df]).collect()] == [
        (1, "x"),
        (None, "y"),
        (1, "x"),
    ]


def test_running_total_accumulates_across_range_partitions(spark):
    with settings(spark, NO_PARTITION_COALESCING):
        shuffled_df = spark.range(1000).repartition(5)
        actual = dict(
            with_running_total(
                shuffled_df, [desc("id")], col("id") % 7, "total"
            ).collect()
        )
    ids = range(999, -1, -1)
    assert actual == dict(zip(ids, accumulate(i % 7 for i in ids)))


@pytest.mark.parametrize("k", [3, 1500], ids=["direct", "salted"])
def test_top_k_per_group(spark, k):
    df = spark.range(20_000).withColumn("is_hot", col("id") >= 2)
    actual = sorted(
        tuple(row)
        for row in get_top_k_per_group(df, ["is_hot"], ["id"], k, "rank").collect()
    )
    assert actual == [(0, False, 1), (1, False, 2)] + [
        (rank + 1, True, rank) for rank in range(1, k + 1)
    ]


def test_mode_breaks_ties_by_smallest_value(spark):
    df = create_small_df(
        spark, zip([3, 3, 2, 1, 1, None, None, None]), {"value": "int"}
    )
    assert tuple(compute_mode_per_group(df, [], "value").first()) == (1, 2, 3, 5)


@pytest.mark.parametrize("copies", [1, 2, 40])
def test_chronological_split_is_exact_with_duplicates_at_boundary(spark, copies):
    start_date = datetime.date(2024, 1, 1)
    records = [(start_date + datetime.timedelta(i % 3), f"2024-{i}") for i in range(29)]
    records += [(start_date, None)] + [
        (start_date + datetime.timedelta(2), "2024-20")
    ] * copies
    df = create_small_df(spark, records, {"day": "date", "deed": "string"}).repartition(
        4
    )
    with settings(spark, NO_PARTITION_COALESCING):
        actual = Counter(tuple(row) for row in chronological_split(df, "day").collect())

    sorted_records = sorted(records, key=lambda record: (record[0], record[1] or ""))
    n_train = len(records) * 4 // 5
    assert actual == Counter(
        (*record, "train" if i < n_train else "test")
        for i, record in enumerate(sorted_records)
    )


def test_stratified_split_is_proportional_and_independent_of_partitioning(spark):
    sizes = {code: code % 11 + 1 for code in range(60)}
    records = [(code, i) for code, size in sizes.items() for i in range(size)]
    df = create_small_df(spark, records, {"code": "int", "no": "int"})
    split_df = stratified_split(df, "code", ["no"])

    test_rows = [row for row in split_df.collect() if row.split == "test"]
    test_counts = Counter(row.code for row in test_rows)
    assert len(test_rows) == math.ceil(sum(sizes.values()) / 4)
    assert all(
        size // 4 <= test_counts[code] <= math.ceil(size / 4)
        for code, size in sizes.items()
    )
    assert all(row.stratum_size == sizes[row.code] for row in test_rows)
    assert len({row.no for row in test_rows}) > 8
    assert_same_rows(stratified_split(df.repartition(5), "code", ["no"]), split_df)


@pytest.mark.parametrize(
    "n_folds, expected",
    [(3, [0, 0, 0, 0, 1, 1, 2, 2, 3, 3]), (3, [0, 1, 2, 3]), (5, [0, 0, 0, 0, 0])],
)
def test_expanding_window_folds(spark, n_folds, expected):
    folds_df = spark.range(1, len(expected) + 1).select(
        assign_expanding_window_fold("id", len(expected), n_folds)
    )
    assert [row[0] for row in folds_df.collect()] == expected


def test_sample_larger_than_table_returns_all_rows(spark):
    records = [(1, None), (None, 1), (2, 2), (2, 2), (2, 2)]
    sampled_rows = sample_rows(
        create_small_df(spark, records, {"a": "int", "b": "int"}), 10
    ).collect()
    assert sorted(row.sample_no for row in sampled_rows) == [1, 2, 3, 4, 5]
    assert Counter(row[1:] for row in sampled_rows) == Counter(records)


def test_duplicate_rows_are_sampled_independently(spark):
    df = spark.range(3000).select(greatest("id", lit(999)).alias("id"))
    sample_df = sample_rows(df, 600)
    assert 160 < sample_df.filter("id = 999").count() < 240
    assert_same_rows(sample_rows(df.repartition(5), 600), sample_df)
    assert sample_rows(df, 600, seed=1).exceptAll(sample_df).count() > 400


def test_sample_per_group_is_uniform_and_independent_of_partitioning(spark):
    df = spark.range(4000).withColumn("group", col("id") % 2)
    sample_df = sample_per_group(df, ["group"], ["id"], 400)
    for _, size, mean in (
        sample_df.groupBy("group").agg(count_distinct("id"), avg("id")).collect()
    ):
        assert size == 400 and 1800 < mean < 2200
    assert_same_rows(
        sample_per_group(df.repartition(3), ["group"], ["id"], 400), sample_df
    )
