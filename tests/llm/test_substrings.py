import random

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from flatmarket import limits
from flatmarket.llm.kernels.automaton import build_automaton, matching_statistics
from flatmarket.llm.substrings import ShardingSettings, remove_duplicate_substrings
from tests.llm.support import sort_rows, generate_text, collect_sorted_rows, table
from tests.support import settings


def brute_force_substring_dedup(docs, min_words):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, words in sorted(
        (row for row in tokenized if row[0] is not None), reverse=True
    ):
        first_doc_ids.update(
            (tuple(words[i : i + min_words]), doc_id)
            for i in range(len(words) - min_words + 1)
        )
    for doc_id, words in tokenized:
        starts = range(len(words) - min_words + 1 if doc_id is not None else 0)
        removed = {
            i + n
            for i in starts
            if first_doc_ids[tuple(words[i : i + min_words])] < doc_id
            for n in range(min_words)
        }
        yield doc_id, [
            word for i, word in enumerate(words) if i not in removed
        ], sorted(removed)


def collect_dedup_results(deduplicated_df):
    return sort_rows(
        (
            row.doc_id,
            (row.text or "").encode().split(),
            [i for span in row.removed_spans for i in range(*span)],
        )
        for row in deduplicated_df.collect()
    )


@given(
    st.lists(st.text("ab", max_size=12), max_size=5),
    st.text("abc", max_size=15),
    st.integers(0, 5),
)
@search_settings(max_examples=500, deadline=None, database=None)
def test_matching_statistics_count_only_earlier_documents(references, text, doc_id):
    automaton = build_automaton(
        (n, " ".join(reference).encode()) for n, reference in enumerate(references)
    )
    expected = [
        max(
            n
            for n in range(stop + 1)
            if text[stop - n : stop] in " ".join(references[:doc_id])
        )
        for stop in range(1, len(text) + 1)
    ]
    assert (
        list(
            matching_statistics(automaton, [letter.encode() for letter in text], doc_id)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("size", "sharding", "broadcast_rows"),
    [
        (50, ShardingSettings(), 10**6),
        (50, ShardingSettings(150, 500, 400), 0),
        (10, ShardingSettings(300, 0, 1000), 10**6),
    ],
    ids=["broadcast", "mixed", "sent"],
)
def test_matches_brute_force_for_each_sharding_strategy(
    spark, size, sharding, broadcast_rows
):
    rng = random.Random(8)
    word_pool = generate_text("pool", 900).split()
    shared_text = generate_text("common", 55)

    def sample_passage():
        start = rng.randrange(len(word_pool))
        return " ".join(word_pool[start : start + rng.choice([20, 49, 50, 51, 130])])

    texts = [
        f"{sample_passage()} {generate_text(n, n % 4)}\n{shared_text if n % 3 else ''}\t{sample_passage()}"
        for n in range(90)
    ]
    texts += [" ".join(rng.choices("ab", k=150)) for _ in range(6)]
    texts += [
        "x " * 49,
        "x " * 50,
        "x " * 300,
        "y x " * 90,
        "x y " * 40,
        None,
        "",
        *[texts[0]] * 30,
    ]
    docs = list(zip(rng.sample(range(-20, 500), len(texts)), texts))
    docs += [docs[5], (docs[6][0], texts[7]), (None, texts[8])]
    with settings(spark, {limits.BROADCAST_ROWS.key: broadcast_rows}):
        actual = collect_dedup_results(
            remove_duplicate_substrings(table(spark, docs), size, sharding=sharding)
        )
    assert actual == sort_rows(brute_force_substring_dedup(docs, size))


def test_preserves_remaining_text_and_other_columns(spark):
    docs = table(
        spark,
        [
            (1, "a b c a b c"),
            (2, " x\n\ny  a\tb c\n z "),
            (3, "A b c"),
            (4, None),
            (5, "a b c"),
        ],
    )
    deduplicated_df = remove_duplicate_substrings(docs, min_words=3)
    assert deduplicated_df.columns == [*docs.columns, "removed_spans"]
    expected = [
        (1, "a b c a b c"),
        (2, " x\n\ny  z "),
        (3, "A b c"),
        (4, None),
        (5, ""),
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected


def test_removes_long_duplicate_as_single_span(spark):
    long_text = generate_text("long", 120_000)
    deduplicated_df = remove_duplicate_substrings(
        table(spark, [(1, long_text), (2, f"before {long_text} after")])
    )
    assert collect_sorted_rows(
        deduplicated_df.filter("doc_id = 2"), "text", "removed_spans"
    ) == [("before after", [(1, 120_001)])]


def test_empty_input(spark):
    assert remove_duplicate_substrings(table(spark, [])).collect() == []
