import random
from itertools import combinations

import pytest
import xxhash

from flatmarket import limits
from flatmarket.llm.components import connected_components
from flatmarket.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    assign_components,
    simhash_components,
)
from flatmarket.operators.reshape import create_small_df
from tests.llm.support import sort_rows, generate_text, collect_sorted_rows, table
from tests.support import settings


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_components(fingerprints):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    return find_connected_components(fingerprints, edges)


def test_masks_and_refined_masks_tolerate_any_three_bit_flips():
    refined_masks = {mask: covering_masks(3, mask) for mask in covering_masks(3)}
    for bits in combinations(range(64), 3):
        flipped = sum(1 << bit for bit in bits)
        disjoint_masks = [mask for mask in refined_masks if not mask & flipped]
        assert disjoint_masks and all(
            any(not refined & flipped for refined in refined_masks[mask])
            for mask in disjoint_masks
        )
    assert (
        min(mask.bit_count() for masks in refined_masks.values() for mask in masks)
        >= 64 - 16
    )


@pytest.mark.parametrize("bucket_size", [2048, 4])
def test_components_match_brute_force(spark, bucket_size):
    rng, fingerprints = random.Random(6), []
    for _ in range(900):
        base = (
            rng.choice(fingerprints[-20:])
            if fingerprints and rng.random() < 0.95
            else rng.getrandbits(64)
        )
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    fingerprints = dict(
        zip(rng.sample(range(-500, 5000), 1400), fingerprints + [fingerprints[0]] * 500)
    )
    fingerprints_df = create_small_df(
        spark,
        zip(fingerprints, map(signed, fingerprints.values())),
        {"doc_id": "long", "fingerprint": "long"},
    )
    components_df = assign_components(fingerprints_df, 3, bucket_size)
    assert dict(
        collect_sorted_rows(components_df, "doc_id", "component_id")
    ) == brute_force_components(fingerprints)


def test_components_of_paths_stars_and_random_graphs(spark):
    rng = random.Random(7)
    shuffled = rng.sample(range(1000, 1300), 300)
    edges = [(n + 1, n) for n in range(300)] + list(zip(shuffled, shuffled[1:]))
    edges += [(2500, n) for n in range(2000, 2900) if n != 2500]
    edges += [rng.sample(range(3000, 3600), 2) for _ in range(400)]
    edges_df = create_small_df(
        spark,
        [(max(edge), min(edge)) for edge in edges],
        {"child": "long", "parent": "long"},
    )
    with settings(spark, {limits.TASK_ROWS.key: 60}):
        actual = collect_sorted_rows(
            connected_components(edges_df), "node", "component"
        )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == sort_rows(
        (node, root) for node, root in expected.items() if node != root
    )


def test_assigns_fingerprints_and_components_and_drops_near_duplicates(spark):
    long_text = generate_text("long", 60_000)
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "É a",
        "é\ta",
        "a\xa0b c",
        long_text,
        f"{long_text} more",
    ]
    texts += [generate_text(1, 300), generate_text(2, 300)]
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in enumerate(texts)
    }
    components = brute_force_components(fingerprints)
    expected = [
        (doc_id, signed(bits), components[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    expected += [
        expected[4],
        (None, signed(fingerprints[3]), 3),
        (None, signed(reference_simhash("alone")), None),
    ]

    docs = table(spark, [*enumerate(texts), (4, "ONE"), (None, "one"), (None, "alone")])
    assert collect_sorted_rows(
        simhash_components(docs), "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in (0, 3, 5, 6, 7, 8, 10, 11, None, None)
    )


def test_empty_input(spark):
    assert simhash_components(table(spark, [])).count() == 0
