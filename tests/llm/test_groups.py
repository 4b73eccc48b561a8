import pytest
from pyspark.sql.functions import col

from flatmarket import limits
from flatmarket.llm import groups
from flatmarket.operators.joins import Lookup
from tests.llm.support import collect_sorted_rows, table
from tests.support import settings


def override_broadcast_limit(spark, n_rows: int):
    return settings(
        spark,
        {limits.BROADCAST_ROWS.key: n_rows, "spark.sql.autoBroadcastJoinThreshold": -1},
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filtered_join_matches_plain_join(spark, how):
    docs = table(
        spark,
        [(doc_id, f"text {doc_id}") for doc_id in [*range(200), None, *[7] * 100]],
    )
    notes = spark.range(0, 300, 7).select(
        col("id").alias("doc_id"), (col("id") * 2).alias("note")
    )
    expected_df = docs.join(notes, "doc_id", how)
    with override_broadcast_limit(spark, 2):
        joined_df = groups.selective_join(
            docs, Lookup.of(notes, ["doc_id"]), "doc_id", how
        )
        assert joined_df.columns == expected_df.columns
        assert collect_sorted_rows(joined_df, "*") == collect_sorted_rows(
            expected_df, "*"
        )


def test_bloom_filter_keeps_all_matches_and_prunes_most_other_rows(spark):
    with override_broadcast_limit(spark, 100):
        candidates_df, pruned_df = groups.split_by_bloom_filter(
            spark.range(20_000), spark.range(1_000), "id"
        )
        assert candidates_df.filter("id < 1000").count() == 1_000
        assert 17_000 < pruned_df.count() == 20_000 - candidates_df.count()


def test_excludes_documents_with_nulls_using_bloom_filter(spark):
    docs = table(
        spark, [(1, "a"), (1, "b"), (None, "a"), (2, None), (None, None), (3, "")]
    )
    excluded_keys = table(
        spark, [(1, "a"), (None, "a"), (2, None), (None, None)]
    ).select(groups.document_key())
    with override_broadcast_limit(spark, 0):
        remaining_df = groups.exclude_documents(docs, excluded_keys)
        assert remaining_df.columns == docs.columns
        assert collect_sorted_rows(remaining_df, "doc_id", "text") == [
            (1, "b"),
            (3, ""),
        ]
        assert groups.exclude_documents(docs.limit(0), excluded_keys).isEmpty()
