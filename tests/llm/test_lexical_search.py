"""Test tiled BM25 search against brute-force scoring of every pair with Python integers."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from cohortcast.llm.lexical_search import Bm25, search_documents
from cohortcast.llm.score_tiles import (
    DocumentTile,
    Hits,
    item_tiles,
    merge_top_k,
    score_tile,
)
from cohortcast.llm.texts import BLOCK_BYTES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    plain_words,
    generate_prose,
)
from tests.support.compare import to_sorted_rows


def brute_force_bm25(docs, items, k, k1=8, b=90):
    term_counts = [
        (doc_id, Counter(words))
        for doc_id, text in docs
        if (words := plain_words(text))
    ]
    n_docs = len(term_counts)
    n_terms = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    weights = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * freq + 1)))
        for term, freq in doc_freqs.items()
    }

    def score_document(terms, counts):
        norm = 100 - b + b * counts.total() * n_docs // n_terms
        return sum(
            weights[t] * (10**9 * counts[t] // (1000 * counts[t] + k1 * norm))
            for t in terms
            if t in counts
        )

    hits = []
    for item_id, text in items:
        terms = set(plain_words(text))
        ranked = sorted(
            (-score, doc_id)
            for doc_id, counts in term_counts
            if (score := score_document(terms, counts)) > 0
        )
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
        ]
    return hits


def make_items(spark, rows, id_type="bigint"):
    return spark.createDataFrame(rows, f"item_id {id_type}, text string").coalesce(1)


@pytest.mark.parametrize("part_bytes", [2**24, 6000])
def test_ranks_match_brute_force_with_many_tiles_and_duplicates(spark, part_bytes):
    rng = random.Random(5)
    duplicate_text = generate_prose(rng, 30)
    texts = [
        duplicate_text if n % 3 == 0 else generate_prose(rng, rng.randint(1, 60))
        for n in range(2600)
    ]
    docs = rng.sample(list(enumerate(texts, -100)), len(texts))
    items = list(
        enumerate([duplicate_text, *(generate_prose(rng, 8) for _ in range(40))])
    )
    docs_df = spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(2)
    result = search_documents(docs_df, make_items(spark, items), part_bytes=part_bytes)
    assert to_sorted_rows(result) == brute_force_bm25(docs, items, 10)


def test_handles_edge_case_documents_and_items(spark):
    many_terms = " ".join(f"w{n}" for n in range(5000))
    docs = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "Lorem ONE dolor. " * (BLOCK_BYTES // 8), many_terms]
        ),
        (4, "one"),
    ]
    items = [
        ("a", "one"),
        ("a", "AB one"),
        ("b", many_terms),
        ("c", None),
        ("d", "unheard"),
        (None, "中文 É"),
    ]
    conflicting_cols = [
        "'x' AS terms",
        "1 AS n_terms",
        "2 AS score",
        "3 AS rank",
        "4 AS item_no",
        "5 AS part",
    ]
    docs_df = spark.createDataFrame(
        [*docs, (None, "one one")], "doc_id int, text string"
    ).coalesce(2)
    result = search_documents(
        docs_df.selectExpr("*", *conflicting_cols),
        make_items(spark, items, "string").selectExpr("*", *conflicting_cols),
        4,
        Bm25(12, 75),
    )
    assert to_sorted_rows(result) == brute_force_bm25(
        docs, [("a", "one ab"), *items[2:]], 4, k1=12, b=75
    )


def test_empty_documents_or_items_return_no_rows(spark):
    docs = make_documents(spark, ["one"])
    items = make_items(spark, [(1, "one")])
    assert (
        search_documents(docs.limit(0), items).isEmpty()
        and search_documents(docs, items.limit(0)).isEmpty()
    )


def test_sums_are_exact_beyond_double_precision():
    terms = np.arange(100)
    offsets = np.array([0, 100])
    weights = 2**26 + 2 * terms + 1
    impacts = 2**24 + 2 * terms + 1
    (item_tile,) = item_tiles(np.array([1]), terms, offsets)
    expected = sum(
        int(weight) * int(impact) for weight, impact in zip(weights[:-1], impacts)
    )
    doc_tile = DocumentTile.of(
        np.array([7]), terms[:-1], impacts[:-1], np.array([0, 99])
    )
    assert expected != int(float(expected))
    assert score_tile(item_tile, weights, doc_tile).tolist() == [[expected]]
    with pytest.raises(OverflowError):
        score_tile(item_tile, 8 * weights, doc_tile)


def test_top_k_breaks_ties_by_smaller_id_across_tiles():
    top_k = merge_top_k(
        Hits(), np.array([[5, 5, 5, 9], [0, 0, 0, 1]]), np.array([40, 30, 20, 50]), 2
    )
    top_k = merge_top_k(top_k, np.array([[5, 5], [0, 0]]), np.array([60, 10]), 2)
    assert list(zip(*top_k)) == [(0, 50, 9), (0, 10, 5), (1, 50, 1)]


def test_length_norm_is_exact_when_product_exceeds_64_bits(spark):
    n_docs, n_terms = 3 * 10**10 + 1, 2 * 10**13 + 7
    norm = spark.sql(
        f"SELECT {Bm25().norm(n_docs, n_terms)} FROM VALUES (100000003L) AS docs(n_terms)"
    ).first()[0]
    assert norm == 10 + 90 * 100000003 * n_docs // n_terms
