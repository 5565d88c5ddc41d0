"""Test SimHash fingerprints, the index and connected components against a brute-force all-pairs reference."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cohortcast.llm.components import EDGE_SCHEMA, connected_components, union_sets
from cohortcast.llm.gray_index import find_pairs_within_distance
from cohortcast.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicates,
    plan_searches,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    generate_prose,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, len(values)).min(axis=1), labels
    ):
        labels = new_labels
    return labels


def generate_random_walks(n_walks, n_steps):
    """Generate fingerprints by flipping a few bits per step, so pairs fall on both sides of the distance threshold."""
    rng = random.Random(6)
    values = {0, 2**63, 2**64 - 1}
    for _ in range(n_walks):
        value = rng.getrandbits(64)
        for _ in range(n_steps):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(rng.choice([12, 64])), rng.randint(1, 5))
            )
            values.add(value)
    return np.sort(np.array(list(values), np.uint64).view(np.int64))


def test_index_returns_exactly_the_pairs_within_hamming_distance():
    values = generate_random_walks(10, 60).view(np.uint64)
    left = values[::2]
    right = values[1::3]
    match_mask = np.uint64(0xFF << 40)
    actual = sorted(
        pair
        for pairs in find_pairs_within_distance(left, right, 6, match_mask)
        for pair in zip(*pairs)
    )
    diff_bits = left[:, None] ^ right
    assert actual == list(
        zip(
            *np.nonzero(
                (np.bitwise_count(diff_bits) <= 6) & (diff_bits & match_mask == 0)
            )
        )
    )


@pytest.mark.parametrize("n_distinct", [1000, 10**7], ids=["short keys", "long keys"])
def test_components_match_brute_force_when_keys_span_many_pages(spark, n_distinct):
    values = generate_random_walks(8, 100)
    fingerprints_df = spark.createDataFrame(
        zip(values.tolist()), "fingerprint bigint"
    ).coalesce(2)
    roots = dict(
        connected_components(
            link_fingerprints(fingerprints_df, n_distinct, 4, page_size=16)
        ).collect()
    )
    expected = values[brute_force_components(values.view(np.uint64), 4)]
    assert [roots.get(value, value) for value in values.tolist()] == expected.tolist()


def generate_clustered_fingerprints(n_values, n_varying_bits):
    """Generate fingerprints that differ only in their high bits, including the sign bit."""
    high_bits = np.array(
        random.Random(9).sample(range(2**n_varying_bits), n_values), np.uint64
    )
    return np.sort(
        (high_bits << np.uint64(64 - n_varying_bits) | np.uint64(12345)).view(np.int64)
    )


def test_components_match_brute_force_when_hot_keys_are_extended_twice(spark):
    values = np.union1d(
        generate_clustered_fingerprints(700, 24), generate_random_walks(2, 30)
    )
    fingerprints_df = spark.createDataFrame(
        zip(values.tolist()), "fingerprint bigint"
    ).coalesce(2)
    edges = np.array(
        link_fingerprints(
            fingerprints_df, len(values), 4, page_size=2, key_pages=16
        ).collect()
    )
    expected = brute_force_components(values.view(np.uint64), 4)
    assert (
        union_sets(np.arange(len(values)), *values.searchsorted(edges.T)).tolist()
        == expected.tolist()
    )
    assert 100 < len(set(expected)) < 700


def test_hot_key_avoids_all_pairs_page_comparison(strained):
    values = generate_clustered_fingerprints(2000, 40)
    fingerprints_df = strained.createDataFrame(
        zip(values.tolist()), "fingerprint bigint"
    ).coalesce(2)
    searches_df = plan_searches(fingerprints_df, len(values), 4, page_size=8)
    n_pages, n_pairs = searches_df.selectExpr(
        "count_if(others IS NULL)", "count(others)"
    ).first()
    # Each of the five key masks produces 250 pages. Two have hot keys and each expands into five longer masks.
    assert n_pairs < n_pages == pytest.approx((5 + 2 * 5) * 250, rel=0.02)


def test_long_chain_and_large_star_each_form_one_component(strained):
    session = strained.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    chain = random.Random(7).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (2000, leaf) for leaf in range(1000, 1200)
    ]
    roots = dict(
        connected_components(
            session.createDataFrame(edges, EDGE_SCHEMA).coalesce(2)
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1001, 1200), 2000], 1000
    )


def test_assigns_fingerprint_and_min_doc_id_of_component(strained):
    rng = random.Random(8)
    originals = [generate_prose(rng, 400) for _ in range(15)]
    texts = [
        *EDGE_CASE_TEXTS,
        "A\vb\fC\rd\xa0e",
        *originals,
        *(f"{text} x" for text in originals),
        *[originals[3]] * 30,
    ]
    rows = collect_sorted(find_near_duplicates(make_documents(strained, texts)))
    expected = [fingerprint(text) for text in texts]
    assert [row.fingerprint % 2**64 for row in rows] == expected
    assert [row.component_id for row in rows] == brute_force_components(
        expected, 4
    ).tolist()
    assert len(set(expected)) > len({row.component_id for row in rows})


def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (None, "a"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
        (5, None),
        (4, ""),
    ]
    deduped_df = drop_near_duplicates(
        spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    )
    assert [tuple(row) for row in collect_sorted(deduped_df, "text")] == [
        (4, ""),
        (1, "a"),
        (2, "b"),
        (None, "c"),
    ]
