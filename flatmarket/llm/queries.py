"""Queries that run each operator on its full input table with default settings, given a session and a data directory.

For operators that output text or tokens, the query returns digests instead, which are cheap to store and compare.
"""

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    transform,
)

from flatmarket.llm import (
    bpe,
    decontamination,
    quality_classifier,
    quality_rules,
    simhash,
    substrings,
    urls,
    warc,
)
from flatmarket.llm.chat import format_chats, parse_chats
from flatmarket.llm.text import null_to_empty, sha256, extract_words
from flatmarket.llm.token_store import TokenStore
from flatmarket.llm.urls import ALLOW, BLOCK, UrlRule
from flatmarket.scratch import Arguments, frees_scratch, resolve_output_folder
from flatmarket.sources.tables import read_table

QUERIES: dict[str, Callable[..., DataFrame]] = {}

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def query(build: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    QUERIES[build.__name__] = frees_scratch(build)
    return QUERIES[build.__name__]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@query
def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training texts, with the spans to compute the loss on."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and return counts and digests of their turns and loss-masked text."""
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parse_chats(format_chats(turns)).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha256(array_join(lines, "")).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha256("loss_text").alias("loss_sha256"),
        "formatted_chars",
    )


@query
def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by benchmark 10-grams, and summarize the matching items."""
    docs, benchmark_items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark_items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha256(
            array_join(sort_array(col("item_ids").cast("array<string>")), ",")
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


@query
def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with byte-level BPE and decode it again."""
    return encode_and_verify(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def encode_and_verify(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, its token count, and digests of the ids and the decoded text."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return bpe.encode_and_decode(docs, ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha256("packed_ids").alias("ids_sha256"),
        sha256("decoded").alias("decoded_sha256"),
        "token_ids",
    )


@query
def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and classify it by a weighted vote of the quality rules."""
    evaluated = quality_rules.evaluate_quality(
        read_table(spark, data_dir, "documents")
    ).documents
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


@query
def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its component (Hamming distance <= 3 per edge)."""
    components = simhash.simhash_components(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


@query
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50 or more words found in an earlier document, and return word counts and a digest of the rest."""
    deduplicated = substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return deduplicated.select(
        "doc_id",
        extract_words(null_to_empty("text")).alias("kept"),
        n_removed.alias("n_removed"),
    ).select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha256(concat_ws(" ", "kept")).alias("kept_sha256"),
    )


@query
def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to models trained on the rule-labelled URLs."""
    classified = urls.filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "score", "allow_probability"
    )


@query
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict quality and toxicity probabilities for every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality_classifier.classify_quality(docs, labels).drop("document")


@query
def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC, with revisit records for duplicate payloads, then read them back and summarize them."""
    folder = resolve_output_folder(spark, output_dir)
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    return warc.describe_pages(
        warc.read_chunks(warc.list_archives(spark, folder))
    ).drop("url")


@query
def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents to indexed binary shards, and fetch every document by its key."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    store = TokenStore.write(
        docs, resolve_output_folder(spark, output_dir), tokenizer_path, end_id=0
    )
    return store.fetch(store.keys()).select(
        "doc_id", "start", "n_tokens", crc32("packed_ids").alias("ids_crc32")
    )
