import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col

from flatmarket.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from flatmarket.llm.quality_rules import evaluate_quality
from flatmarket.sources.tables import read_table
from tests.llm.support import sort_rows, generate_text, collect_sorted_rows, table
from tests.support import data_dir

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_quality_metrics(doc_id, text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 100 * n_repeat > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(4)
    docs = [
        (n, "".join(rng.choices("ab😀#|\xa0   \n\n\r\t\x0b", k=3 * n)))
        for n in range(150)
    ]
    docs += [(None, "a a a a"), (200, None), (201, generate_text(1, 150_000)), docs[9]]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    scored_df = evaluate_quality(table(spark, docs)).documents
    assert collect_sorted_rows(scored_df, *columns) == sort_rows(
        brute_force_quality_metrics(doc_id, text or "") for doc_id, text in docs
    )
    assert scored_df.filter("kept IS NULL OR (kept AND base_failed)").count() == 0


def test_recovers_rule_accuracies_without_labels():
    rng = random.Random(5)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]

    def sample_votes(true_label):
        return tuple(
            (
                ABSTAIN
                if rng.random() < 0.3
                else true_label if rng.random() < accuracy else -true_label
            )
            for accuracy in accuracies
        )

    model = LabelModel.fit(
        Counter(sample_votes(rng.choice([GOOD, GOOD, BAD])) for _ in range(30_000)),
        len(accuracies),
    )
    assert [model.accuracy(rule_index) for rule_index in range(5)] == pytest.approx(
        accuracies, abs=0.02
    )
    assert model.good_share == pytest.approx(2 / 3, abs=0.02)
    assert model.posterior((GOOD, ABSTAIN, ABSTAIN, BAD, BAD)) > 0.5


def test_keeps_clean_corpus_despite_single_bad_vote(spark):
    docs = [(n, generate_text(n, 60 + 7 * n)) for n in range(80)] + [
        (99, generate_text(99, 200) + " unfinished")
    ]
    scored_df = evaluate_quality(table(spark, docs)).documents
    assert BAD in scored_df.filter("doc_id = 99").first().votes
    assert scored_df.filter("NOT kept").count() == 0


def test_predictions_agree_with_held_out_labels(spark):
    docs, labels = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    scored_df = (
        evaluate_quality(docs)
        .documents.join(labels, "doc_id")
        .filter("NOT base_failed")
    )
    keep_rates = dict(
        scored_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_empty_input(spark):
    assert evaluate_quality(table(spark, [])).documents.count() == 0
