import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flatmarket import limits
from flatmarket.llm.kernels.markov import (
    NgramCounts,
    SymbolBatch,
    iter_ngrams,
    log_likelihoods,
)
from flatmarket.llm.queries import URL_RULES
from flatmarket.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls
from tests.llm.support import sort_rows, collect_sorted_rows, table
from tests.support import settings

PAGE_SCHEMA = {"page_id": "bigint", "url": "string"}


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.ORG/en/12?x=/a#b",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", ALLOW),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("x://com/de/://y", "com", "/de/://y", "com/de/", BLOCK),
        ("://É.com/fr/\n", "É.com", "/fr/\n", "com/fr/", ALLOW),
        ("http://example.org", "example.org", "", None, None),
        ("http://example.org?/es/", "example.org", "", None, None),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, None),
        ("http://a.net/" + "x" * 300_000, "a.net", "/" + "x" * 300_000, None, None),
        ("example.org/es/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
        (None, "", "", None, None),
    ]
    scored_rows = filter_urls(
        table(spark, [(None, case[0]) for case in cases], PAGE_SCHEMA), URL_RULES
    ).collect()
    actual = [
        (row.host, row.path, row.rule, row.rule and row.verdict) for row in scored_rows
    ]
    assert sort_rows(actual) == sort_rows(case[1:] for case in cases)
    assert {row.verdict for row in scored_rows} <= {ALLOW, BLOCK}


def test_unmatched_urls_fall_back_to_markov_classifier(spark):
    # The URLs are synthetic.
    rng = random.Random(9)
    topics = {
        True: ["science", "history", "library", "garden"],
        False: ["casino", "win777", "pills", "xxx-bonus"],
    }

    def make_url(is_allowed, tld):
        return "https://{}.{}/{}/{}".format(
            rng.choice(topics[is_allowed]), tld, *rng.choices(topics[is_allowed], k=2)
        )

    pages = [
        (n, make_url(n % 2 == 0, "cc" if n >= 600 else "ab"[n % 2] * 2))
        for n in range(800)
    ]
    scored_df = filter_urls(
        table(spark, pages, PAGE_SCHEMA), [UrlRule(ALLOW, "aa"), UrlRule(BLOCK, "bb")]
    )
    unmatched_rows = scored_df.filter("rule IS NULL").collect()
    assert len(unmatched_rows) == 200
    assert all(
        (row.verdict == ALLOW)
        == (row.allow_probability >= 0.5)
        == (row.page_id % 2 == 0)
        for row in unmatched_rows
    )


def test_likelihoods_match_reference_markov_model():
    training = [b"abab", b"abc", b"", b"bca"]
    counts = NgramCounts(
        pa.Table.from_batches(
            SymbolBatch(pa.array(training), 2).count(np.zeros(4, bool))
        )
    )
    trigrams = [
        (f"$${text.decode()}$"[i : i + 3])
        for text in training
        for i in range(len(text) + 1)
    ]

    def smoothed_probability(trigram):
        probability = 1 / 257
        for context_start in (2, 1, 0):
            matches = [
                other
                for other in trigrams
                if other[context_start:2] == trigram[context_start:2]
            ]
            if len(matches) < 2:
                break
            probability = (
                sum(other[2] == trigram[2] for other in matches) + 3 * probability
            ) / (len(matches) + 3)
        return probability

    texts = ["abca", "", "zb"]
    expected = [
        np.mean(
            [
                np.log(smoothed_probability(f"$${t}$"[i : i + 3]))
                for i in range(len(t) + 1)
            ]
        )
        for t in texts
    ]
    symbols = SymbolBatch(pa.array(texts), 2)
    window_log_likelihoods = log_likelihoods(
        map(counts.of, iter_ngrams(symbols.windows)), 3, 2
    )
    assert symbols.means(window_log_likelihoods[:, 0]) == pytest.approx(expected)


@pytest.mark.parametrize("broadcast_rows", [limits.BROADCAST_ROWS.default, 10])
def test_scores_are_exact_for_high_cardinality_urls(spark, broadcast_rows):
    # The URLs are synthetic.
    rng = random.Random(4)
    urls = [
        f"http://a.{'abc'[n % 3] * 2}/{rng.randbytes(15).hex()}" for n in range(600)
    ]
    urls += [urls[0], urls[2], "", "http://a.cc/é\0\0", "http://a.cc/" + "0" * 9_000]
    pages = table(spark, enumerate(urls), PAGE_SCHEMA)

    def extract_events(url):
        symbols = (*[None] * 6, *url.encode(), None)
        return [
            [(symbols[i - n : i], symbols[i]) for n in range(7)]
            for i in range(6, len(symbols))
        ]

    counts = {host: Counter() for host in ("a.aa", "a.bb")}
    for (url,) in collect_sorted_rows(
        pages.filter("pmod(xxhash64(binary(url)), 5) > 0"), "url"
    ):
        ngrams = [
            ngram
            for event in extract_events(url)
            for context, symbol in event
            for ngram in ((context,), (context, symbol))
        ]
        counts.get(url[7:11], Counter()).update(ngrams)

    def log_probability(event, model):
        probability = 1 / 257
        for context, symbol in event:
            if model[context,] >= 3:
                probability = (model[context, symbol] + 8 * probability) / (
                    model[context,] + 8
                )
        return np.log(probability)

    log_ratios = [
        [
            log_probability(e, counts["a.aa"]) - log_probability(e, counts["a.bb"])
            for e in extract_events(url)
        ]
        for url in urls
    ]
    with settings(spark, {limits.BROADCAST_ROWS.key: broadcast_rows}):
        scored_rows = (
            filter_urls(pages, [UrlRule(ALLOW, "aa"), UrlRule(BLOCK, "bb")])
            .orderBy("page_id")
            .collect()
        )
    assert [row.score for row in scored_rows] == pytest.approx(
        list(map(np.mean, log_ratios)), abs=1e-9
    )


def test_allows_unmatched_urls_when_training_data_lacks_a_class(spark):
    pages = table(
        spark,
        [(n, f"http://a.{'bb' if n else 'cc'}/{n}") for n in range(20)],
        PAGE_SCHEMA,
    )
    for rules in ([], [UrlRule(BLOCK, "bb")]):
        assert collect_sorted_rows(
            filter_urls(pages, rules).filter("page_id = 0"),
            "verdict",
            "allow_probability",
        ) == [(ALLOW, 0.5)]
    assert filter_urls(pages.limit(0), URL_RULES).collect() == []
