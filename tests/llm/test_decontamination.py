import math
import random
import re

import pytest

from flatmarket import limits
from flatmarket.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import sort_rows, generate_text, collect_sorted_rows, table
from tests.support import settings

ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}
COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids")


def brute_force_contamination(docs, items, matching):
    def extract_words(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def is_match(window, candidate):
        width = min(matching.shingle_words, len(window))
        matches = [
            window[i : i + width] == candidate[i : i + width]
            for i in range(len(window) - width + 1)
        ]
        return sum(matches) >= math.ceil(matching.min_containment * len(matches))

    size = matching.window_words
    tokenized = [(item_id, extract_words(text)) for item_id, text in items]
    windows = [
        (i, words[pos : pos + size])
        for i, words in tokenized
        if words
        for pos in range(max(len(words) - size + 1, 1))
    ]
    for doc_id, text in set(docs):
        words, hit_positions, matched_ids = extract_words(text), set(), set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if is_match(window, words[start : start + len(window)]):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    ("matching", "broadcast_rows"),
    [
        (MatchSettings(), 10**6),
        (MatchSettings(), 150),
        (MatchSettings(6, 2, 0.6), 10**6),
    ],
)
def test_matches_brute_force_on_small_vocabulary(spark, matching, broadcast_rows):
    rng = random.Random(2)

    def random_text(n_words):
        return "".join(
            rng.choice(["a", "A", "b", "É", "é"]) + rng.choice(" ,\n")
            for _ in range(n_words)
        )

    items = [
        (1, random_text(14)),
        (2, random_text(25)),
        (10, random_text(10)),
        (None, random_text(11)),
        (4, "lone"),
        (5, "Two words"),
    ]
    items += [(6, None), (7, "?!"), (8, random_text(6)), items[0], (9, items[0][1])]
    docs = [
        (
            n,
            random_text(30)
            + (rng.choice(items)[1] or "")[rng.randrange(9) :]
            + random_text(n % 3),
        )
        for n in range(60)
    ]
    docs += [
        (60, None),
        (61, ""),
        (None, "a LONE two-words"),
        (62, "two"),
        (0, "lone"),
        docs[1],
    ]
    with settings(spark, {limits.BROADCAST_ROWS.key: broadcast_rows}):
        actual = collect_sorted_rows(
            find_contamination(
                table(spark, docs), table(spark, items, ITEM_SCHEMA), matching
            ),
            *COLUMNS,
        )
    assert actual == sort_rows(brute_force_contamination(docs, items, matching))


def test_detects_contamination_at_end_of_long_document(spark):
    item = generate_text("item", 30)
    docs = table(
        spark,
        [(1, f"{generate_text(1, 300_000)} {item}"), (2, " ".join(item.split()[:9]))],
    )
    result_df = find_contamination(docs, table(spark, [(7, item)], ITEM_SCHEMA))
    assert collect_sorted_rows(result_df, *COLUMNS) == [
        (1, 300_030, 30, [7]),
        (2, 9, 0, []),
    ]


def test_drops_only_contaminated_rows(spark):
    docs = table(
        spark,
        [
            (1, "a secret answer"),
            (1, "clean"),
            (None, "secret answer"),
            (None, None),
            *[(2, "x")] * 2,
        ],
    )
    clean_df = drop_contaminated(
        docs, table(spark, [(1, "Secret answer.")], ITEM_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        [(1, "clean"), (None, None), (2, "x"), (2, "x")]
    )


def test_empty_tables(spark):
    docs = table(spark, [(1, "a b")])
    items = table(spark, [(1, "a b")], ITEM_SCHEMA)
    assert collect_sorted_rows(find_contamination(docs, items.limit(0)), *COLUMNS) == [
        (1, 2, 0, [])
    ]
    assert find_contamination(docs.limit(0), items).count() == 0
