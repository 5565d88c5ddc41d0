"""Test phrase counts and collocations against brute-force n-gram counting."""

import random
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from cohortcast.llm import phrase_counts
from cohortcast.llm.collocations import (
    cohesion_score,
    find_collocations,
    top_collocations,
)
from cohortcast.llm.phrase_counts import count_phrases
from cohortcast.llm.suffix_sort import END_OF_SUFFIX, frequent_prefixes
from cohortcast.llm.texts import BLOCK_BYTES
from cohortcast.operators.joins import LookupTable
from tests.llm.support import EDGE_CASE_TEXTS, generate_mixed_texts, generate_prose
from tests.support.compare import to_sorted_rows

SCHEMA = "lang string, text string"


def count_all_ngrams(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^ \t]+", segment))
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts["und" if lang is None else lang, words[start:end]] += 1
    return counts


def brute_force_collocations(rows, max_words, min_count, limit):
    counts = count_all_ngrams(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), parent_count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
        if end - start < len(words)
        and 100 * parent_count >= 50 * counts[lang, words[start:end]]
    }
    by_language = {}
    for lang, words in candidates.keys() - subsumed:
        count, splits = counts[lang, words], []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            splits.append((10**6 * count * count // (left * right), k, left, right))
        score, _, left, right = min(splits)
        by_language.setdefault(lang, []).append(
            (-score, -count, b" ".join(words), left, right)
        )
    return [
        (
            lang,
            rank,
            phrase.decode(),
            -neg_count,
            left,
            right,
            counts[lang, ()],
            -neg_score,
        )
        for lang, collocations in sorted(by_language.items())
        for rank, (neg_score, neg_count, phrase, left, right) in enumerate(
            sorted(collocations)[:limit], 1
        )
    ]


@pytest.fixture(scope="module")
def corpus():
    """Build a skewed corpus: a third of the texts are one passage; the rest cover prose and every separator type."""
    rng = random.Random(8)
    fragments = [
        "New York",
        " ",
        "\t",
        " new",
        " É",
        " é",
        "!",
        "\v",
        "\x00",
        " a a a",
        " ",
        "-",
    ]
    texts = [
        *generate_mixed_texts(fragments, 1000),
        *(generate_prose(rng, 40) for _ in range(1000)),
        *["terms of use apply here"] * 1000,
    ]
    return [
        (rng.choice(["en", "en", "", None, "und"]), text)
        for text in [*EDGE_CASE_TEXTS, *texts]
    ]


@pytest.mark.parametrize(
    "max_words, min_count, route_bytes", [(3, 10, 2**21), (4, 3, 10_000)]
)
def test_collocations_match_brute_force(
    spark, strained, corpus, max_words, min_count, route_bytes
):
    session = spark if route_bytes == 2**21 else strained
    docs = (
        session.createDataFrame(corpus, SCHEMA)
        .coalesce(3)
        .selectExpr("*", "1 AS phrase", "2 AS route", "3 AS a")
    )
    result = top_collocations(
        find_collocations(docs, max_words, min_count, route_bytes=route_bytes), 150
    )
    expected = brute_force_collocations(corpus, max_words, min_count, 150)
    assert (
        to_sorted_rows(
            result.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        )
        == expected
    )


def test_counts_are_exact_for_skewed_phrases_and_very_long_texts(spark, corpus):
    rows = [
        *corpus,
        ("en", "On and on, " * (BLOCK_BYTES // 8)),
        ("la", "unbrokenness " * 200_000),
        ("rare", "word"),
    ]
    result = count_phrases(
        spark.createDataFrame(rows, SCHEMA).coalesce(3), min_count=2, route_bytes=50_000
    )
    expected = [
        (lang, b" ".join(words).decode(), len(words), count)
        for (lang, words), count in count_all_ngrams(rows, 3).items()
        if count >= 2 or not words
    ]
    assert sorted(map(tuple, result.collect())) == sorted(expected)


def test_texts_without_words_return_no_rows(spark):
    assert find_collocations(
        spark.createDataFrame([("en", None), (None, ""), ("en", " ...")], SCHEMA)
    ).isEmpty()


def test_suffix_sort_prunes_rare_partitions_unless_skewed():
    words = np.array(
        [[1, 2], [3, 4], [1, 2], [1, END_OF_SUFFIX], [5, 6], [1, 7], [1, 2]]
    )
    weights = np.array([1, 1, 2, 5, 1, 1, 2])
    n_spread = np.array([0, 0, 0, 0, 1, 0, 0])
    prefixes = [
        (example // 6, words[example, :length].tolist(), count)
        for length, examples, counts in frequent_prefixes(
            words, weights, n_spread, np.array([6, 1]), min_count=3
        )
        for example, count in zip(examples, counts)
    ]
    assert sorted(prefixes) == [(0, [1], 9), (0, [1, 2], 3), (0, [5], 1)]


def test_skewed_bigram_does_not_overload_any_route(spark):
    rows = [
        ("en", ". ".join(f"of the w{n}x{i}" for i in range(20))) for n in range(1000)
    ]
    skewed_prefixes = phrase_counts.find_skewed_prefixes(
        spark.createDataFrame(rows, SCHEMA), 3, route_bytes=20_000
    )
    (suffixes,) = phrase_counts.iter_block_suffixes(
        [pa.record_batch(list(zip(*rows)), ["lang", "text"])], 3
    )
    route_sizes = [
        len(batch)
        for batch in phrase_counts.pack_suffixes_by_route(
            suffixes, skewed_prefixes, 20, 0
        )["n_spread"].to_pylist()
    ]
    assert sum(route_sizes) == 60_000 and max(route_sizes) < 1.2 * 60_000 / 20


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    large = 10**14
    counts = [
        (large, large, large),
        (large, large, large + 1),
        (large, 1000 * large - 1, 1000 * large + 1),
        (10, large, 11),
    ]
    scores = spark.createDataFrame(counts, "a bigint, l bigint, r bigint").select(
        cohesion_score()
    )
    assert [row[0] for row in scores.collect()] == [
        10**6 * a * a // (left * right) for a, left, right in counts
    ]


def test_subphrase_lookup_does_not_recompute_splits(strained, capsys):
    docs = strained.createDataFrame([("en", "new york city")] * 10, SCHEMA)
    with patch.object(
        LookupTable, "attach", autospec=True, side_effect=LookupTable.attach
    ) as attach_spy:
        result = find_collocations(docs)
    (subphrases,) = (
        call.args[1]
        for call in attach_spy.call_args_list
        if "part" in call.args[0].keys
    )
    subphrases.explain()
    assert "Generate" not in capsys.readouterr().out
    assert to_sorted_rows(result.select("phrase", "a", "l", "r", "score")) == [
        ("new york city", 10, 10, 10, 10**6)
    ]
