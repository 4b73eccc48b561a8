"""Corpus preprocessing pipeline: quality filtering, near and substring deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the directory of the input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from flatmarket.llm import (
    decontamination,
    groups,
    quality_classifier,
    queries,
    simhash,
    substrings,
)
from flatmarket.scratch import IterationCheckpointer, frees_scratch, scratch_scope
from flatmarket.sources.tables import read_table


@frees_scratch
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the co-trained classifier flags as low quality or toxic. Without labels, none are dropped."""
    return quality_classifier.drop_rejected(docs, read_table(spark, sf_dir, "labels"))


@frees_scratch
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each SimHash near-duplicate cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


@frees_scratch
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that occur in an earlier document. Rows are kept even if left empty."""
    spans_column = groups.unique_column_name(docs, "removed_spans")
    deduped_df = substrings.remove_duplicate_substrings(
        docs, min_words=50, spans_column=spans_column
    )
    n_chars = when(size(spans_column) > 0, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).drop(spans_column)


@frees_scratch
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as byte-level BPE token ids, with digests for verification. A null text yields no tokens."""
    return queries.encode_and_verify(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_documents),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        with scratch_scope() as retain:
            docs = retain(checkpointer.advance(stage(spark, docs, sf_dir)))
    return docs
