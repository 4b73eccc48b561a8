"""Weakly supervised quality rules, implemented entirely with native Spark expressions.

No rule rejects a document directly. Each votes good, votes bad or abstains. Expectation-maximisation estimates each
rule's accuracy from their agreement, and documents are scored by their posterior probability of being good.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    right,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from flatmarket.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from flatmarket.llm.text import WHITESPACE_TOKEN_PATTERN, null_to_empty, extract_words
from flatmarket.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Fitting collects one count per vote pattern to the driver, and there are up to 3 ** n_rules patterns.
MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """Labelling rule that votes good if the SQL expression ``measure`` is within the ``usual`` range and bad if it is
    outside the ``tolerable`` range. It abstains otherwise, including when the value is null.
    """

    name: str
    measure: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        value = expr(self.measure)
        return (
            when(value.between(*self.usual), GOOD)
            .when(~value.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", (0, 0.05), (0, 0.1)),
    Rule("letters", "try_divide(n_other_chars, word_chars)", (0, 0.1), (0, 0.15)),
    Rule("capitals", "try_divide(n_capitals, word_chars)", (0, 0.15), (0, 0.4)),
    Rule("word_endings", "try_divide(n_odd_endings, n_words)", (0, 0.1), (0, 0.2)),
    Rule("word_length", "try_divide(word_chars, n_words)", (3.5, 8), (3, 10)),
    Rule(
        "variety",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        (0.8, math.inf),
        (0.7, math.inf),
    ),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", (0, 0.3), (0, 0.5)),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.3)),
    Rule(
        "finished_lines", "try_divide(n_finished_lines, n_lines)", (0.5, 1), (0.12, 1)
    ),
)


@dataclass(frozen=True)
class QualityResult:
    """Scored documents and estimated rule accuracies, keyed by rule name."""

    documents: DataFrame
    accuracies: dict[str, float]


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> QualityResult:
    """Score each row of ``docs`` (``doc_id``, ``text``) against the quality rules.

    The scored documents have the columns from ``compute_text_metrics``, plus ``votes``, ``quality_probability``,
    ``base_failed`` (too few words or too much repetition) and ``kept`` (passes the base check and meets
    ``min_probability``).

    Null or empty text has zero counts and fails the base check. Every input row, including duplicates and null IDs,
    produces one output row and contributes to the fit. Extra columns are ignored, and empty input produces empty
    output.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Expected 1 to {MAX_RULES} rules")
    votes_df = materialize(compute_text_metrics(docs)).withColumn(
        "votes", array(*[rule.vote() for rule in rules])
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    model = LabelModel.fit(pattern_counts, len(rules))

    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored_df = votes_df.withColumns(
        {
            "quality_probability": model.posterior_column(col("votes")),
            "base_failed": base_failed,
        }
    )
    should_keep = ~col("base_failed") & (col("quality_probability") >= min_probability)
    accuracies = {
        rule.name: model.accuracy(rule_idx) for rule_idx, rule in enumerate(rules)
    }
    return QualityResult(scored_df.withColumn("kept", should_keep), accuracies)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the text metrics used by the rules. Metrics are computed per row, without a shuffle."""
    text = col("text")
    tokenized_df = docs.select(
        "doc_id", null_to_empty("text").alias("text")
    ).withColumns(
        {
            "words": extract_words(text),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size("repeated_positions"),
        "n_distinct_words": size(array_distinct("words")),
        "n_lines": size("lines"),
        "n_finished_lines": size(F.filter("lines", _ends_a_sentence)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_other_chars": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
        "n_odd_endings": regexp_count(
            text, lit(r"[^\p{L}\s\p{M}\p{N}.,;:?)\"'](?!\S)")
        ),
    }
    metric_exprs = [count.cast("long").alias(name) for name, count in counts.items()]
    return _with_repeated_positions(tokenized_df).select("doc_id", *metric_exprs)


def _ends_a_sentence(line: Column) -> Column:
    return right(btrim(line, lit(" \t\r")), lit(1)).isin(*".!?\"'”»。")


def _with_repeated_positions(tokenized_df: DataFrame) -> DataFrame:
    """Add the positions of words covered by a trigram that occurs more than once in the text.

    Sorting makes duplicate trigrams adjacent. Integers sort much faster than strings, so the first pass sorts trigram
    hashes with the position packed into the low 32 bits. Only trigrams that share a hash are then compared as strings.
    """
    words = col("words")

    def pack_trigram_hash(word: Column, position: Column) -> Column:
        return shiftleft(
            xxhash64(word, words[position + 1], words[position + 2]), 32
        ).bitwiseOR(position)

    def resolve_trigram(packed: Column) -> Column:
        position = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        trigram = concat_ws(
            " ", words[position], words[position + 1], words[position + 2]
        )
        return struct(trigram.alias("window"), position.alias("position"))

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    candidates = _filter_adjacent_duplicates(
        "hashes", lambda packed: shiftright(packed, 32)
    )
    duplicates = _filter_adjacent_duplicates(
        "suspects", lambda candidate: candidate.window
    )
    positions = flatten(
        transform(
            duplicates, lambda trigram: sequence(trigram.position, trigram.position + 2)
        )
    )
    return (
        tokenized_df.withColumn(
            "hashes", sort_array(transform(start_words, pack_trigram_hash))
        )
        .withColumn("suspects", sort_array(transform(candidates, resolve_trigram)))
        .withColumn("repeated_positions", array_distinct(positions))
    )


def _filter_adjacent_duplicates(
    sorted_col: str, key: Callable[[Column], Column]
) -> Column:
    def is_duplicate(element: Column, index: Column) -> Column:
        return (key(element) == key(get(sorted_col, index - 1))) | (
            key(element) == key(get(sorted_col, index + 1))
        )

    return F.filter(sorted_col, is_duplicate)
