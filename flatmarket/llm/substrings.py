"""Substring deduplication using a join on digests, verified with suffix automata built from reference shards.

Matching every document against an automaton for every shard would be quadratic in the corpus size, so a join on
anchors and 64-bit digests finds the spans first. *References* are passages whose digests recur in later documents;
they are partitioned into shards. *Suspects* are those later passages: candidate duplicates, each routed to the shard
of its reference. That shard's automaton verifies each candidate exactly, and matches it in full unless hashes collided.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flatmarket.llm import groups
from flatmarket.llm.batching import configure_arrow_batch_size
from flatmarket.llm.kernels import anchors, passages
from flatmarket.llm.kernels.automaton import Automaton
from flatmarket.llm.kernels.batches import WorkerCachedBroadcast, bounded_slices
from flatmarket.operators.joins import Lookup
from flatmarket.scratch import frees_scratch, materialize
from flatmarket.session import shuffle_partitions

_RANGES_TYPE = "array<struct<start: int, stop: int>>"


@dataclass(frozen=True)
class ShardingSettings:
    """Size limits, in words. They bound memory use and work, and do not affect the result."""

    # Average number of reference words per shard.
    shard_words: int = 40_000
    # Maximum number of reference words across all broadcast automata.
    broadcast_words: int = 250_000
    # Target number of candidate words per task, for shards that are not broadcast.
    task_words: int = 1_000_000


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 50,
    spans_column: str = "removed_spans",
    sharding: ShardingSettings = ShardingSettings(),
) -> DataFrame:
    """Remove from each ``text`` every span of at least ``min_words`` words that also occurs under a smaller ``doc_id``.

    Returns all input rows and columns, with ``text`` deduplicated and the maximal removed ranges of input words in
    ``spans_column`` (``start`` zero-based, ``stop`` exclusive). An existing column with that name is replaced. Words
    are split on ASCII whitespace and compared without normalization. All spans are matched against the original input.
    The remaining text keeps its whitespace.

    Null, empty and short texts are unchanged. A text is not compared with itself or with rows that share its id, so
    duplicate rows get identical results. Rows with a null id are neither modified nor used as references. Empty input
    produces empty output.
    """
    join_key = groups.unique_column_name(docs, "document")
    spans = col(spans_column)
    spans_lookup = _list_lookup(
        find_repeats(docs, min_words, sharding).toDF(join_key, spans_column)
    )
    keyed = docs.drop(spans_column).withColumn(join_key, groups.document_key())
    docs_with_spans = groups.selective_join(keyed, spans_lookup, join_key, "left").drop(
        join_key
    )

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        cleaned_texts = (
            text and passages.remove_spans(text, map(dict.values, span_list))
            for text, span_list in rows
        )
        return pa.array(cleaned_texts, pa.binary())

    deduplicated_text = remove_spans_udf(
        when(spans.isNotNull(), col("text").cast("binary")), spans
    ).cast("string")
    return docs_with_spans.withColumns(
        {
            "text": coalesce(deduplicated_text, "text"),
            spans_column: coalesce(spans, array().cast(_RANGES_TYPE)),
        }
    )


@frees_scratch
def find_repeats(
    docs: DataFrame, min_words: int, sharding: ShardingSettings
) -> DataFrame:
    """Return a materialized DataFrame of ``document`` (the key) and ``removed_spans`` for documents with duplicate spans."""
    if min_words < 1:
        raise ValueError("Expected min_words >= 1")
    texts = (
        configure_arrow_batch_size(docs)
        .select(*groups.key_columns(), col("text").cast("binary"))
        .dropna()
    )
    routed = _route_passages(texts, min_words, sharding.shard_words)
    spans = _match_suspects(routed, min_words, sharding)
    spans_by_document = spans.groupBy(struct("doc_id", "text_hash").alias("document"))
    ranges = sort_array(collect_set(struct("start", "stop")))
    return materialize(
        spans_by_document.agg(_merge_sorted_ranges(ranges).alias("removed_spans"))
    )


@frees_scratch
def _route_passages(texts: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Extract the reference and candidate passages and assign them to shards.

    A segment that matches the first segment with the same anchor is routed to that segment's shard. When an anchor's
    segments differ, their windows are looked up individually, so even a phrase shared by a third of all documents
    does not create a large group.
    """
    segments = texts.select("doc_id", "text").mapInArrow(
        partial(anchors.mark_stretches, window=window), anchors.MARK_SCHEMA
    )
    segments = _shared_marks(segments, ["anchor"])
    is_duplicate = (col("digest") == col("first.digest")) & (
        col("doc_id") > col("first.doc_id")
    )

    unresolved = segments.where(col("varies") & ~is_duplicate)
    unresolved = _join_text_locations(
        texts, unresolved, struct("start", "stop", "anchor"), "stretches"
    )
    windows = unresolved.mapInArrow(
        partial(anchors.mark_windows, window=window), anchors.MARK_SCHEMA
    )
    matches = segments.unionByName(_shared_marks(windows, ["anchor", "digest"])).where(
        is_duplicate
    )

    # Split long documents into blocks so that a single document cannot overload a shard.
    block = xxhash64("first.doc_id", floor(col("first.start") * 8 / shard_words)).alias(
        "block"
    )
    candidate = struct(
        "doc_id", block, lit(False).alias("is_reference"), "start", "stop"
    )
    reference = struct(
        "first.doc_id",
        block,
        lit(True).alias("is_reference"),
        "first.start",
        "first.stop",
    )
    ranges = matches.select(inline(array(candidate, reference))).groupBy(
        "doc_id", "block", "is_reference"
    )
    ranges = ranges.agg(
        _merge_sorted_ranges(sort_array(collect_set(struct("start", "stop")))).alias(
            "ranges"
        )
    )
    ranges = materialize(
        ranges.select("doc_id", "block", "is_reference", inline("ranges"))
    )

    reference_words = (
        ranges.where("is_reference").agg(F.sum(col("stop") - col("start"))).first()[0]
    )
    shard = pmod("block", lit(math.ceil((reference_words or 1) / shard_words))).alias(
        "shard"
    )
    texts_with_ranges = _join_text_locations(
        texts, ranges, struct(shard, "is_reference", "start", "stop"), "wanted"
    )
    return materialize(
        texts_with_ranges.mapInArrow(
            passages.cut_passages, from_arrow_schema(passages.PASSAGE_SCHEMA)
        )
    )


@frees_scratch
def _shared_marks(marks: DataFrame, keys: list[str]) -> DataFrame:
    """Return the marks whose key occurs in multiple documents, with its ``first`` mark and whether its digest ``varies``."""
    marks = materialize(marks)
    summary = groups.summarize(
        marks,
        keys,
        F.min(struct("doc_id", "start", "stop", "digest")).alias("first"),
        F.max("doc_id").alias("last_doc_id"),
        (F.min("digest") != F.max("digest")).alias("varies"),
    )
    shared_keys = summary.where(col("first.doc_id") < col("last_doc_id")).drop(
        "last_doc_id"
    )
    return materialize(groups.attach(marks, materialize(shared_keys), keys))


def _join_text_locations(
    texts: DataFrame, locations: DataFrame, location_struct: Column, output_column: str
) -> DataFrame:
    """Join each text to an array of its locations, dropping texts that have none."""
    locations_by_doc = locations.groupBy("doc_id").agg(
        collect_set(location_struct).alias(output_column)
    )
    return groups.selective_join(
        texts, _list_lookup(materialize(locations_by_doc)), "doc_id"
    )


def _list_lookup(table: DataFrame) -> Lookup:
    """Wrap a materialized (key, array) table in a ``Lookup`` that broadcasts based on element count, not row count."""
    key_column, array_column = table.columns
    return Lookup(
        table, [key_column], table.agg(F.sum(size(array_column))).first()[0] or 0
    )


def _match_suspects(
    routed: DataFrame, min_words: int, sharding: ShardingSettings
) -> DataFrame:
    """Return the verified duplicate spans of all candidate passages.

    Automata for the shards with the most candidate words are broadcast, up to ``broadcast_words``, so their candidates
    need no shuffle. Each remaining shard is sent only to the tasks that match its candidates.
    """
    is_reference = col("is_reference")
    n_words = col("n_words")
    shard_stats = materialize(
        routed.groupBy("shard").agg(
            F.sum(when(is_reference, n_words).otherwise(0)).alias("reference_words"),
            F.sum(when(is_reference, 0).otherwise(n_words)).alias("suspect_words"),
        )
    )
    hot_shards = (
        shard_stats.orderBy(desc("suspect_words"), "shard")
        .limit(sharding.broadcast_words // min_words)
        .collect()
    )
    cumulative_words = accumulate(row.reference_words for row in hot_shards)
    is_broadcast = col("shard").isin(
        [
            row.shard
            for row, n in zip(hot_shards, cumulative_words)
            if n <= sharding.broadcast_words
        ]
    )

    replica_counts = shard_stats.select(
        "shard", ceil(col("suspect_words") / sharding.task_words).alias("copies")
    )
    shuffle_passages = Lookup(replica_counts.where(col("copies") > 1), ["shard"]).join(
        routed.where(~is_broadcast), "left"
    )
    broadcast_matches = _match_by_broadcast(routed.where(is_broadcast), min_words)
    return broadcast_matches.union(
        _match_by_shuffle(shuffle_passages.fillna({"copies": 1}), min_words)
    )


def _match_by_broadcast(routed: DataFrame, min_words: int) -> DataFrame:
    def build_automaton(references: pa.Table) -> pa.Table:
        automaton = pickle.dumps(passages.build_reference_automaton(references))
        return pa.table({"shard": references["shard"][:1], "automaton": [automaton]})

    def load_automata(pickled: dict[int, bytes]) -> dict[int, Automaton]:
        return {shard: pickle.loads(automaton) for shard, automaton in pickled.items()}

    serialized = (
        routed.where("is_reference")
        .groupBy("shard")
        .applyInArrow(build_automaton, "shard long, automaton binary")
    )
    automata = WorkerCachedBroadcast(
        routed.sparkSession, load_automata, dict(serialized.collect())
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for candidates in bounded_slices(batches, "text"):
            yield passages.match_passages(candidates, automata.get(), min_words)

    return routed.where("NOT is_reference").mapInArrow(
        match_batches, from_arrow_schema(passages.SPAN_SCHEMA)
    )


def _match_by_shuffle(routed: DataFrame, min_words: int) -> DataFrame:
    def match_group(group: pa.Table) -> pa.Table:
        is_reference = group["is_reference"].to_numpy()
        automata = {
            group["shard"][0].as_py(): passages.build_reference_automaton(
                group.filter(is_reference)
            )
        }
        return pa.table(
            passages.match_passages(group.filter(~is_reference), automata, min_words)
        )

    all_salts = sequence(lit(0), col("copies") - 1)
    candidate_salt = array(pmod(xxhash64("doc_id", "start"), "copies"))
    salted = routed.withColumn(
        "copy", explode(when(col("is_reference"), all_salts).otherwise(candidate_salt))
    )
    salted = salted.repartition(
        shuffle_partitions(routed.sparkSession), "shard", "copy"
    )
    return salted.groupBy("shard", "copy").applyInArrow(
        match_group, from_arrow_schema(passages.SPAN_SCHEMA)
    )


def _merge_sorted_ranges(sorted_ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges in a sorted array."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("stop", greatest(last.stop, span.stop))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(span.start <= last.stop, merged).otherwise(array_append(acc, span))

    return aggregate(sorted_ranges, array().cast(_RANGES_TYPE), merge_span)
