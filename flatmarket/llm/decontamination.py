"""Benchmark decontamination as a prefix-filtered set similarity join, using only native Spark expressions.

Each window of a benchmark item is a set of (offset, shingle) pairs. A document span that contains ``needed`` of the
window's ``n`` pairs must contain at least one of any ``n - needed + 1`` of them. Shingles are therefore sorted by
ascending corpus frequency, and only a prefix of that size is joined. Length and position filters prune the candidates,
and the rest are verified word by word. Document texts are scanned twice and never shuffled.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from flatmarket import limits
from flatmarket.llm import groups
from flatmarket.llm.text import (
    NORMALIZED_WORD_PATTERN,
    lower_ascii,
    null_to_empty,
    extract_words,
)
from flatmarket.operators.reshape import stack
from flatmarket.scratch import materialize


@dataclass(frozen=True)
class MatchSettings:
    """Criteria for matching a document span against a benchmark item window.

    With a ``min_containment`` of 1, all words must be equal. With a lower value, at least that fraction of the
    window's shingles must match at the same offsets, which tolerates word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_containment: float = 1.0

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words
            and 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "Expected 1 <= shingle_words <= window_words and 0 < min_containment <= 1"
            )


def find_contamination(
    docs_df: DataFrame, items_df: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Search ``docs_df`` (``doc_id``, ``text``) for the windows of ``items_df`` (``item_id``, ``text``).

    Returns ``document`` (the document key), ``doc_id``, ``n_words``, ``matches`` (zero-based start word and length of
    each match), ``n_hit`` (number of words covered by any match) and the sorted ``item_ids`` that matched.

    Matching ignores ASCII case and punctuation. An item shorter than a window is treated as a single window. Null or
    empty texts have no words and never match. Items with a null id count toward ``n_hit`` but are omitted from
    ``item_ids``. Documents are deduplicated by id and text, with null ids comparing as equal. Other columns are
    ignored. An empty ``items_df`` produces no matches, and an empty ``docs_df`` produces no rows.
    """
    windows_df = materialize(_build_item_windows(items_df, settings))
    shingle_length = least(size("window"), lit(settings.shingle_words))
    entries_per_window = size("window") + size("item_ids")
    n_entries, shingle_lengths = windows_df.agg(
        F.sum(entries_per_window), collect_set(shingle_length)
    ).first()
    shingles_df = _document_shingles(
        docs_df, sorted(shingle_lengths) or [settings.shingle_words]
    )

    # Process a benchmark that exceeds the broadcast limit in blocks, which is cheaper than shuffling the corpus.
    n_blocks = math.ceil(
        (n_entries or 1) / limits.BROADCAST_ROWS.of(docs_df.sparkSession)
    )
    block_dfs = (
        windows_df.filter(pmod(xxhash64("window"), lit(n_blocks)) == i)
        for i in range(n_blocks)
    )
    matches_df = stack(
        _verify_candidates(
            shingles_df, _select_prefix_shingles(df, shingles_df, settings), settings
        )
        for df in block_dfs
    )

    doc_matches_df = matches_df.groupBy("document", "n_words").agg(
        sort_array(collect_set("match")).alias("matches"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    hit_positions = flatten(
        transform("matches", lambda m: sequence(m.start, m.start + m.length - 1))
    )
    n_hit = size(array_distinct(hit_positions)).cast("long")
    return doc_matches_df.select(
        "document",
        "document.doc_id",
        "n_words",
        "matches",
        n_hit.alias("n_hit"),
        "item_ids",
    )


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the rows of ``docs_df``, unchanged, for which ``find_contamination`` finds no match."""
    return groups.exclude_documents(
        docs_df,
        find_contamination(docs_df, items_df, settings).filter(size("matches") > 0),
    )


def _words() -> Column:
    return extract_words(
        lower_ascii(null_to_empty("text")), NORMALIZED_WORD_PATTERN
    ).alias("words")


def _shingle_hash(words_col: str, position_col: str, length: int) -> Column:
    """Hash ``length`` words starting at the given position, or fewer at the end of the array."""
    return xxhash64(
        *[get(words_col, col(position_col) + offset) for offset in range(length)]
    )


def _build_item_windows(items_df: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return the distinct windows with their ``item_ids``, ``n_shingles`` and minimum shingle overlap (``needed``)."""
    starts = sequence(
        lit(1), greatest(size("words") - settings.window_words + 1, lit(1))
    )
    windows = transform(
        starts, lambda start: F.slice("words", start, settings.window_words)
    )
    min_containment = lit(settings.min_containment).cast("decimal(10, 9)")
    return (
        items_df.select("item_id", _words())
        .select("item_id", explode(windows).alias("window"))
        .filter(size("window") > 0)
        .groupBy("window")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn(
            "n_shingles", greatest(size("window") - settings.shingle_words + 1, lit(1))
        )
        .withColumn("needed", ceil(col("n_shingles") * min_containment).cast("int"))
    )


def _document_shingles(docs_df: DataFrame, shingle_lengths: list[int]) -> DataFrame:
    """Explode documents into one row per word and shingle length, keeping a row for documents with no words.

    Everything up to verification runs in a single codegen loop, where all rows of a document share its ``words``.
    """
    tokenized_df = docs_df.select(groups.document_key(), _words())
    exploded_df = tokenized_df.select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    shingles = [
        _shingle_hash("words", "position", length) for length in shingle_lengths
    ]
    return exploded_df.withColumn(
        "shingle", explode(array(*shingles)) if len(shingles) > 1 else shingles[0]
    )


def _select_prefix_shingles(
    windows_df: DataFrame, corpus_df: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Select enough of each window's rarest shingles to guarantee that every match contains at least one."""
    offsets_df = windows_df.withColumn(
        "offset", explode(sequence(lit(0), col("n_shingles") - 1))
    )
    shingles_df = offsets_df.withColumn(
        "token", _shingle_hash("window", "offset", settings.shingle_words)
    )
    tokens_df = broadcast(shingles_df.select("token").distinct())
    counts_df = (
        corpus_df.select(col("shingle").alias("token"))
        .join(tokens_df, "token", "left_semi")
        .groupBy("token")
        .count()
    )
    rank = row_number().over(
        Window.partitionBy("window").orderBy(
            asc_nulls_first("count"), "token", "offset"
        )
    )
    ranked_df = shingles_df.join(broadcast(counts_df), "token", "left").withColumn(
        "rarity", rank
    )
    in_prefix = col("rarity") <= col("n_shingles") - col("needed") + 1
    return materialize(
        ranked_df.filter(in_prefix & col("count").isNotNull()).drop("count", "rarity")
    )


def _verify_candidates(
    corpus_df: DataFrame, prefixes_df: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return a row for each verified ``match``. Each document's first-word row is kept even if it has no match."""
    start = col("position") - col("offset")
    length = size("window")
    has_min_length = size("words") >= length
    in_bounds = (start >= 0) & (start + length <= size("words"))

    def shingle_matches_at(offset: int) -> Column:
        width = least(length, lit(settings.shingle_words))
        is_equal = F.slice("words", start + offset + 1, width) == F.slice(
            "window", offset + 1, width
        )
        return ((col("n_shingles") > offset) & is_equal).cast("int")

    overlap = reduce(
        add,
        map(
            shingle_matches_at,
            range(settings.window_words - settings.shingle_words + 1),
        ),
    )
    meets_threshold = when(has_min_length & in_bounds, overlap).otherwise(0) >= col(
        "needed"
    )
    joined_df = corpus_df.join(
        broadcast(prefixes_df),
        (col("shingle") == col("token")) & meets_threshold,
        "left",
    )
    is_match = col("token").isNotNull()
    return joined_df.filter(is_match | (coalesce("position", lit(0)) == 0)).select(
        "document",
        size("words").cast("long").alias("n_words"),
        when(is_match, struct(start.alias("start"), length.alias("length"))).alias(
            "match"
        ),
        "item_ids",
    )
