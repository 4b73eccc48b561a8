"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

For a Hamming radius ``r`` there are ``2 ** (r + 1) - 1`` bit masks, built so that any set of ``r`` bits is excluded by
at least one mask. Two fingerprints within the radius therefore match under some mask, so there are no false negatives.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    posexplode,
    struct,
    when,
    xxhash64,
)

from flatmarket.llm import groups
from flatmarket.llm.batching import configure_arrow_batch_size
from flatmarket.llm.components import EDGE_SCHEMA, connected_components
from flatmarket.llm.kernels.fingerprints import link_buckets, simhash
from flatmarket.llm.text import null_to_empty
from flatmarket.operators.joins import Lookup
from flatmarket.scratch import materialize

MAX_DISTANCE = 5


def simhash_components(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 2048,
) -> DataFrame:
    """Cluster rows of ``doc_id`` and ``text`` by connecting fingerprints within Hamming distance ``max_distance``.

    Returns ``document`` (the document key), ``doc_id``, ``fingerprint`` (a 64-bit long) and ``component_id``, the
    smallest id in the connected component. Fingerprints are deduplicated before the search. Buckets with more than
    ``bucket_size`` fingerprints are split by a second covering family, which also has no false negatives.

    A text shorter than a shingle counts as one shingle. A null or empty text has fingerprint 0 and is matched like any
    other. Each input row produces one output row, including duplicates. A row with a null id adds no edges: it gets
    the component of its fingerprint, or null if no row with an id has that fingerprint. Other columns are ignored,
    and empty input produces empty output.
    """
    if not (shingle_words > 0 and 0 <= max_distance <= MAX_DISTANCE):
        raise ValueError(
            f"Expected shingle_words > 0 and 0 <= max_distance <= {MAX_DISTANCE}"
        )
    fingerprints = materialize(fingerprint_texts(docs, shingle_words))
    return assign_components(fingerprints, max_distance, bucket_size).select(
        struct("doc_id", "text_hash").alias("document"),
        "doc_id",
        "fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the rows of ``docs`` with the smallest id in their component, unchanged. Rows with a null id are kept."""
    components = simhash_components(docs, shingle_words, max_distance)
    return groups.exclude_documents(
        docs, components.filter(col("doc_id") != col("component_id"))
    )


def fingerprint_texts(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``fingerprint``, the bitwise majority vote over all shingle hashes."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                [simhash(text.as_py(), shingle_words) for text in batch["text"]],
                pa.int64(),
            )
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    texts = configure_arrow_batch_size(docs).select(
        *groups.key_columns(), null_to_empty("text").cast("binary").alias("text")
    )
    return texts.mapInArrow(
        fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def assign_components(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    nodes = materialize(
        groups.summarize(fingerprints, ["fingerprint"], F.min("doc_id").alias("node"))
    )
    entries = _assign_buckets(
        nodes.select("fingerprint", "node").dropna(), max_distance, bucket_size
    )
    partitioned = entries.repartition("bucket").sortWithinPartitions("bucket")
    components = connected_components(
        partitioned.mapInArrow(partial(link_buckets, radius=max_distance), EDGE_SCHEMA)
    )
    labelled = nodes.join(components, "node", "left").select(
        "fingerprint", "group_rows", coalesce("component", "node").alias("component_id")
    )
    return groups.attach(fingerprints, materialize(labelled), ["fingerprint"]).drop(
        "group_rows"
    )


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build masks that all include ``fixed_mask``, such that any ``radius`` other bits are excluded by at least one.

    Each free bit is assigned a nonzero vector of ``radius + 1`` bits. Each nonzero vector defines a mask of the bits
    whose vectors have an odd dot product with it. No ``radius`` vectors span the space, so some nonzero vector is
    orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    vector_by_bit = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    return [
        fixed_mask
        | sum(
            1 << bit
            for bit in free_bits
            if (vector_by_bit[bit] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def _assign_buckets(nodes: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Assign each fingerprint to a ``bucket`` in each LSH table, splitting oversized buckets with secondary masks.

    At radius 3 the secondary masks leave at most 16 bits free, so no bucket can exceed 65,536 distinct fingerprints.
    """

    def to_sql_array(masks: list[int]) -> str:
        return f"array({', '.join(f'{mask - (mask >> 63 << 64)}L' for mask in masks)})"

    masks = covering_masks(radius)
    secondary_masks = expr(
        f"array({', '.join(to_sql_array(covering_masks(radius, mask)) for mask in masks)})"
    )
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "bucket"
    )
    entries = nodes.select(
        "*", posexplode(expr(to_sql_array(masks))).alias("table", "mask")
    ).select("*", bucket)
    oversized_buckets = materialize(
        groups.summarize(entries, ["bucket"]).filter(col("group_rows") > bucket_size)
    )
    entry_masks = when(col("group_rows").isNull(), array("mask")).otherwise(
        secondary_masks[col("table")]
    )
    entries = (
        Lookup(oversized_buckets, ["bucket"])
        .join(entries, "left")
        .withColumn("mask", explode(entry_masks))
    )
    return entries.select(bucket, "fingerprint", "node")
