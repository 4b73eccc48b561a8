"""Document quality classifier, co-trained on content and metadata views from a small labelled set."""

from collections.abc import Iterator, Mapping, Sequence
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    arrow_udf,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from flatmarket.llm import groups
from flatmarket.llm.batching import configure_arrow_batch_size
from flatmarket.llm.cotraining import CoTrainingSettings, co_train
from flatmarket.llm.kernels.batches import bounded_slices, iter_tuples
from flatmarket.llm.kernels.features import (
    Vocabulary,
    normalized_words,
    text_features,
    word_hashes,
)
from flatmarket.llm.logistic import sigmoid
from flatmarket.llm.text import null_to_empty
from flatmarket.scratch import materialize

# Maps each label column to predict to the value required to keep a document.
REQUIRED_LABELS = MappingProxyType({"quality": 1, "toxic": 0})

_VIEWS = ("content", "metadata")
# Number of hash buckets per metadata column, and number of document length buckets.
_METADATA_HASH_BUCKETS = {"lang": 16, "source": 64}
_LENGTH_BUCKETS = 20


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    required_labels: Mapping[str, int] = REQUIRED_LABELS,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Score each row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``).

    ``labels`` holds ``doc_id`` and a 0/1 column for each of ``required_labels``, for a subset of documents. The
    classifiers are fitted on a deterministic sample of at most ``settings.max_labelled`` of these, plus pseudo-labels.
    Returns ``document`` (the document key), ``doc_id``, the positive-class probability as ``<label>_probability``, and
    ``kept``, which is true if every required value has a probability of at least 0.5.

    Null text is treated as empty, and null metadata as a separate category. Null labels, conflicting labels, and
    labels for unknown or null IDs are ignored. If all labels have the same value, every document gets the smoothed
    base rate; with no labels, the probability is 0.5 and all documents are kept. The output has one row per input
    row, including duplicates and null IDs. Extra columns are ignored, and empty input produces empty output.
    """
    sample_df = broadcast(
        materialize(
            _sample_labels(labels, list(required_labels), settings.max_labelled)
        )
    )
    text = null_to_empty("text").cast("binary").alias("text")
    prepared_df = configure_arrow_batch_size(docs).select(
        *groups.key_columns(), text, _metadata_view()
    )
    vocabulary = _build_vocabulary(
        prepared_df.join(sample_df, "doc_id"), len(required_labels)
    )
    features_df = materialize(
        _with_content_view(prepared_df.join(sample_df, "doc_id", "left"), vocabulary)
    )

    def fit_predict_proba(label: Column) -> Column:
        labelled_df = features_df.filter(label.isNotNull()).withColumn("label", label)
        # Reapply the limit because many rows can share one labelled doc_id.
        examples = (
            labelled_df.orderBy("text_hash", "doc_id")
            .limit(settings.max_labelled)
            .toArrow()
        )
        unlabelled_df = features_df.filter(label.isNull()).select("doc_id", *_VIEWS)
        return sigmoid(co_train(examples, unlabelled_df, _VIEWS, settings).log_odds())

    prob_cols = [f"{label}_probability" for label in required_labels]
    prob_exprs = [
        fit_predict_proba(col("labels")[label_idx])
        for label_idx in range(len(required_labels))
    ]
    scored_df = features_df.withColumns(dict(zip(prob_cols, prob_exprs)))
    scored_df = scored_df.select(
        struct("doc_id", "text_hash").alias("document"), "doc_id", *prob_cols
    )
    checks = [
        col(name) >= 0.5 if value else col(name) <= 0.5
        for name, value in zip(prob_cols, required_labels.values())
    ]
    return scored_df.withColumn("kept", array_min(array(*checks)))


def drop_rejected(
    docs: DataFrame,
    labels: DataFrame,
    required_labels: Mapping[str, int] = REQUIRED_LABELS,
) -> DataFrame:
    """Filter ``docs`` to the rows that ``classify_quality`` keeps, leaving them unchanged."""
    return groups.exclude_documents(
        docs, classify_quality(docs, labels, required_labels).filter("NOT kept")
    )


def _sample_labels(
    labels: DataFrame, label_cols: Sequence[str], sample_size: int
) -> DataFrame:
    """Return a deterministic sample with ``doc_id``, a ``labels`` array and a ``held_out`` flag for calibration."""
    consensus_labels = [
        when(F.min(name) == F.max(name), F.min(name)).cast("int") for name in label_cols
    ]
    deduped_df = (
        labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(array(*consensus_labels).alias("labels"))
    )
    id_hash = xxhash64("doc_id")
    sample_df = (
        deduped_df.filter(size(array_compact("labels")) > 0)
        .orderBy(id_hash, "doc_id")
        .limit(sample_size)
    )
    return sample_df.withColumn("held_out", pmod(id_hash, lit(5)) == 0)


def _metadata_view() -> Column:
    def one_hot(bucket: Column, n_buckets: int) -> Column:
        return transform(
            sequence(lit(0), lit(n_buckets - 1)),
            lambda n: n.eqNullSafe(bucket).cast("float"),
        )

    hashed_features = [
        one_hot(pmod(xxhash64(name), lit(n)), n)
        for name, n in _METADATA_HASH_BUCKETS.items()
    ]
    length_bucket = least(
        floor(log2(greatest("n_chars", lit(1)))), lit(_LENGTH_BUCKETS - 1)
    )
    return concat(*hashed_features, one_hot(length_bucket, _LENGTH_BUCKETS)).alias(
        "metadata"
    )


def _build_vocabulary(labelled_df: DataFrame, n_labels: int) -> Vocabulary:
    """Build a vocabulary from the labelled sample, so its size scales with the sample rather than the corpus."""

    @arrow_udf("array<long>")
    def hash_distinct_words(texts: pa.Array) -> pa.Array:
        # Add the empty string to every text as a sentinel; its counts are the totals over all texts.
        return pa.array(
            [word_hashes({b"", *normalized_words(text.as_py())}) for text in texts],
            pa.list_(pa.int64()),
        )

    labels = [col("labels")[label_idx] for label_idx in range(n_labels)]
    counts_expr = array(
        *[
            n.cast("int")
            for label in labels
            for n in (count(label), count_if(label == 1))
        ]
    )
    words_df = labelled_df.select(
        "labels", explode_outer(hash_distinct_words("text")).alias("word")
    )
    counts_table = (
        words_df.groupBy("word")
        .agg(counts_expr.alias("tally"))
        .toArrow()
        .sort_by("word")
    )
    hashes = counts_table["word"].to_numpy()
    label_counts = (
        counts_table["tally"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_labels, 2)
    )
    return Vocabulary(
        hashes, label_counts, label_counts[hashes == word_hashes([b""])].sum(axis=0)
    )


def _with_content_view(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "text"):
            rows = iter_tuples(batch, "text", "labels")
            matrix = np.stack(
                [
                    text_features(text, broadcast_vocab.value, doc_labels)
                    for text, doc_labels in rows
                ]
            )
            offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
            yield batch.drop_columns("text").append_column(
                "content", pa.ListArray.from_arrays(offsets, matrix.ravel())
            )

    passthrough_schema = "doc_id long, text_hash long, metadata array<float>, labels array<int>, held_out boolean"
    return df.mapInArrow(
        extract_features, f"{passthrough_schema}, content array<float>"
    )
