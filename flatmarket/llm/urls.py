"""URL filtering by explicit rules, falling back to a character language model likelihood ratio when no rule matches.

One variable-order Markov model is trained on the URLs the rules allow, and another on those they block. A URL's score
is the difference in mean per-character log-likelihood between the two, calibrated to a probability on held-out URLs.

Both models share one table of exact n-gram counts. It is broadcast if small, and otherwise joined to the URLs' n-grams.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)

from flatmarket.llm.batching import configure_arrow_batch_size
from flatmarket.llm.kernels.batches import bounded_slices
from flatmarket.llm.kernels.markov import (
    NgramCounts,
    SymbolBatch,
    iter_ngrams,
    log_likelihoods,
)
from flatmarket.llm.logistic import Linear, calibrate, sigmoid
from flatmarket.llm.text import lower_ascii, null_to_empty
from flatmarket.operators.joins import Lookup
from flatmarket.scratch import frees_scratch, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Held-out scores are clipped to this magnitude and rounded to three decimals to bound the size of their histogram.
_MAX_SCORE = 20.0


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on a lowercase ``host`` or any of its subdomains when the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW!r} or {BLOCK!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class MarkovSettings:
    # Maximum context length in bytes, and the minimum count for a context to be used.
    order: int = 6
    min_context: int = 3
    # Weight of the lower-order context, as a pseudocount.
    smoothing: float = 8.0
    # About one in this many rule-labelled URLs is held out for calibration.
    hold_out_every: int = 5


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    settings: MarkovSettings = MarkovSettings(),
    min_probability: float = 0.5,
) -> DataFrame:
    """Classify each row of ``page_id`` and ``url`` as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest match, or null), ``score``, ``allow_probability``
    and ``verdict``. The matching rule sets the verdict; without one, the URL is allowed if its probability is at
    least ``min_probability``.

    A null URL, or one without ``://``, has an empty host and path and is classified by the models. Ties between rules
    of equal length go to the longer host, then to block. If the rules do not yield training examples of both
    verdicts, the models cannot be compared and the probability is 0.5. Each input row produces one output row,
    including duplicates and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    ruled = _apply_rules(configure_arrow_batch_size(pages), rules).withColumn(
        "allowed", col("verdict") == ALLOW
    )
    is_labelled = col("rule").isNotNull()
    is_held_out = pmod(xxhash64("url"), lit(settings.hold_out_every)) == 0
    counts = _count_ngrams(
        ruled.filter(is_labelled & ~is_held_out).select("url", "allowed"), settings
    )
    if not all(counts.table.agg(F.max("blocked"), F.max("allowed")).first()):
        scored = ruled.withColumn("score", lit(0.0))
    elif counts.fits_broadcast:
        scored = _score_by_broadcast(ruled, counts, settings)
    else:
        scored = _score_by_join(ruled, counts, settings)

    calibration = _fit_calibration(scored.filter(is_labelled & is_held_out))
    scored = scored.withColumn(
        "allow_probability", sigmoid(calibration.log_odds_column(array("score")))
    )
    model_verdict = when(col("allow_probability") >= min_probability, ALLOW).otherwise(
        BLOCK
    )
    verdict = coalesce("verdict", model_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "rule", "score", "allow_probability", verdict
    )


def _apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    url = null_to_empty("url")
    parsed_urls = pages.select(
        "page_id",
        lower_ascii(url).cast("binary").alias("url"),
        lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK),
        reverse=True,
    )
    matches = [
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in ranked_rules
    ]
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    return parsed_urls.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def _count_ngrams(examples: DataFrame, settings: MarkovSettings) -> Lookup:
    """Count each n-gram in the blocked and allowed URLs. Counts are pre-aggregated in each task before the shuffle."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "url"):
            yield from SymbolBatch(batch["url"], settings.order).count(
                batch["allowed"].to_numpy(zero_copy_only=False)
            )

    counts = examples.mapInArrow(
        count_batches, "gram binary, blocked long, allowed long"
    ).groupBy("gram")
    return Lookup.of(
        counts.agg(
            F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed")
        ),
        ["gram"],
    )


def _log_ratios(counts: Iterable[np.ndarray], settings: MarkovSettings) -> np.ndarray:
    blocked, allowed = log_likelihoods(
        counts, settings.smoothing, settings.min_context
    ).T
    return allowed - blocked


def _score_by_broadcast(
    ruled: DataFrame, counts: Lookup, settings: MarkovSettings
) -> DataFrame:
    models = ruled.sparkSession.sparkContext.broadcast(
        NgramCounts(counts.table.toArrow())
    )

    @arrow_udf("double")
    def likelihood_ratio(urls: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for batch in bounded_slices([pa.record_batch({"url": urls})], "url"):
            symbols = SymbolBatch(batch["url"], settings.order)
            scores.append(
                symbols.means(
                    _log_ratios(
                        map(models.value.of, iter_ngrams(symbols.windows)), settings
                    )
                )
            )
        return pa.array(np.concatenate(scores))

    return ruled.withColumn("score", likelihood_ratio("url"))


@frees_scratch
def _score_by_join(
    ruled: DataFrame, counts: Lookup, settings: MarkovSettings
) -> DataFrame:
    """Score URLs with a join, evaluating each distinct window once.

    Windows shared by most URLs are hot keys, which ``Lookup`` keeps spread across partitions to avoid skew.
    """

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "url"):
            symbols = SymbolBatch(batch["url"], settings.order)
            row_ids = batch["row_no"].take(symbols.string_nos)
            yield pa.record_batch(
                {"row_no": row_ids, "window": symbols.windows.take(symbols.window_nos)}
            )

    indexed_urls = materialize(
        ruled.withColumn("row_no", monotonically_increasing_id())
    )
    windows = materialize(
        indexed_urls.select("row_no", "url").mapInArrow(
            extract_windows, "row_no long, window binary"
        )
    )
    ratios = Lookup(
        _score_windows(windows.select("window").distinct(), counts, settings),
        ["window"],
    )
    scores = ratios.join(windows).groupBy("row_no").agg(avg("ratio").alias("score"))
    return materialize(indexed_urls.join(scores, "row_no").drop("row_no"))


@frees_scratch
def _score_windows(
    windows: DataFrame, counts: Lookup, settings: MarkovSettings
) -> DataFrame:
    """Return a materialized DataFrame of each ``window`` and the log-likelihood ``ratio`` of its target symbol."""

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_slices(batches, "window"):
            for ngram_index, ngrams in enumerate(iter_ngrams(batch["window"])):
                yield pa.record_batch(
                    {
                        "window": batch["window"],
                        "gram_no": np.full(len(batch), ngram_index),
                        "gram": ngrams,
                    }
                )

    @arrow_udf("double")
    def log_ratio(count_lists: pa.Array) -> pa.Array:
        flat_counts = count_lists.flatten()
        count_pairs = np.column_stack(
            (flat_counts.field("blocked"), flat_counts.field("allowed"))
        )
        return pa.array(
            _log_ratios(
                count_pairs.reshape(-1, 2 * settings.order + 2, 2).swapaxes(0, 1),
                settings,
            )
        )

    ngrams = materialize(windows).mapInArrow(
        extract_ngrams, "window binary, gram_no long, gram binary"
    )
    grouped_counts = (
        counts.join(ngrams, "left").fillna(0, ["blocked", "allowed"]).groupBy("window")
    )
    window_counts = grouped_counts.agg(
        sort_array(collect_list(struct("gram_no", "blocked", "allowed"))).alias(
            "counts"
        )
    )
    return materialize(
        window_counts.select("window", log_ratio("counts").alias("ratio"))
    )


def _fit_calibration(held_out: DataFrame) -> Linear:
    """Fit a logistic calibration model on the held-out scores.

    Falls back to the raw score as the log-odds unless both verdicts and at least two distinct scores are present.
    """
    score_bin = F.round(greatest(lit(-_MAX_SCORE), least("score", lit(_MAX_SCORE))), 3)
    histogram = np.array(
        sorted(held_out.groupBy(score_bin, "allowed").count().collect()), float
    ).reshape(-1, 3)
    scores, labels, counts = histogram.T
    if len(set(labels)) < 2 or len(set(scores)) < 2:
        return Linear(np.ones(1), 0.0)
    return calibrate(scores, labels, counts)
