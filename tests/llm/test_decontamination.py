"""Test the FM-index and benchmark contamination detection against brute-force search."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortcast.llm import decontamination
from cohortcast.llm.decontamination import (
    PART_BYTES,
    find_contamination,
    remove_contamination,
)
from cohortcast.llm.fm_index import FMIndex
from cohortcast.operators.lineage import materialize_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    plain_words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(sequence, pattern):
    index = FMIndex(np.array([*sequence, 0]))
    encoded_pattern = np.array(
        [symbol if symbol in sequence else -1 for symbol in pattern]
    )
    _, first_rows, counts = index.search(
        encoded_pattern, np.array([0]), np.array([len(pattern)])
    )
    rows = np.arange(first_rows.sum(), first_rows.sum() + counts.sum())
    expected = [
        pos
        for pos in range(len(sequence))
        if sequence[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(rows)) == expected


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 200])
def test_contaminated_words_and_item_ids_match_brute_force(spark, part_bytes):
    rng = random.Random(5)

    def generate_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é", "7", "ab"]) + rng.choice(" ,\n")
            for _ in range(n_words)
        )

    items = [(i, generate_text(rng.randint(3, 9))) for i in range(25)]
    items += [
        items[0],
        (1, items[2][1]),
        (None, "one"),
        (30, None),
        (31, " ."),
        (32, "ab " * 8),
        (33, "unseen a"),
    ]
    docs = make_documents(
        spark, EDGE_CASE_TEXTS + [generate_text(rng.randint(0, 40)) for _ in range(300)]
    )
    windows = [
        (item_id, words[start : start + 4])
        for item_id, words in ((item_id, plain_words(text)) for item_id, text in items)
        for start in range(max(len(words) - 3, bool(words)))
    ]
    for row in find_contamination(
        docs, spark.createDataFrame(items, ITEMS_SCHEMA), 4, part_bytes=part_bytes
    ).collect():
        words, hit_positions, item_ids = plain_words(row.text), set(), set()
        for item_id, window in windows:
            for start in (
                pos
                for pos in range(len(words))
                if words[pos : pos + len(window)] == window
            ):
                hit_positions.update(range(start, start + len(window)))
                item_ids.add(item_id)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            sorted(item_ids - {None}),
        )
        assert [span.first_word for span in row.spans] == sorted(
            pos for pos in hit_positions if pos - 1 not in hit_positions
        )
        for first_word, end_word, begin_byte, end_byte in row.spans:
            assert (
                plain_words(row.text.encode()[begin_byte:end_byte].decode())
                == words[first_word:end_word]
            )


def test_removes_benchmark_passages_and_preserves_clean_texts(spark):
    benchmark = spark.createDataFrame(
        [(1, "Red green blue, black"), (2, "up left down")], ITEMS_SCHEMA
    )
    texts = [
        None,
        "red green",
        "É: RED green\nblue black! Go.",
        "Green blue black.",
        "so up red green blue left down",
    ]
    cleaned = remove_contamination(make_documents(spark, texts), benchmark, window=3)
    assert [tuple(row) for row in collect_sorted(cleaned)] == [
        (0, None),
        (1, "red green"),
        (2, "É: ! Go."),
        (4, "so "),
    ]


@pytest.mark.parametrize("part_bytes", [PART_BYTES, 20])
def test_removal_is_independent_of_benchmark_partitioning(spark, part_bytes):
    benchmark = spark.createDataFrame(
        [(1, "red green blue"), (2, "blue left down")], ITEMS_SCHEMA
    )
    overlapping = "É red green blue left down!"
    nested = "so red blue left down green blue."
    docs = make_documents(
        spark, [None, "red green", overlapping, nested, "Red green blue."]
    ).selectExpr("*", "7 AS spans")
    cleaned = remove_contamination(docs, benchmark, window=3, part_bytes=part_bytes)
    assert cleaned.columns == docs.columns
    assert list(map(tuple, collect_sorted(cleaned))) == [
        (0, None, 7),
        (1, "red green", 7),
        (2, "É !", 7),
        (3, "so .", 7),
    ]


def test_empty_benchmark_matches_nothing(spark):
    result = find_contamination(
        make_documents(spark, ["some words"]), spark.createDataFrame([], ITEMS_SCHEMA)
    )
    assert tuple(result.select("n_words", "n_hit", "spans", "item_ids").first()) == (
        2,
        0,
        [],
        [],
    )


def test_text_is_not_materialized_between_benchmark_partitions(strained, monkeypatch):
    materialized = []

    def materialize_spy(df):
        materialized.append(materialize_table(df))
        return materialized[-1]

    items = [(1, "red green blue"), (2, "blue left down"), (3, "one two three")]
    texts = [
        None,
        "",
        "telltale",
        "one two three, telltale",
        *["telltale: red green blue left down"] * 300,
    ]
    docs = make_documents(strained, texts).selectExpr("*", "7 AS spans")
    benchmark = strained.createDataFrame(items, ITEMS_SCHEMA)
    unpartitioned = collect_sorted(find_contamination(docs, benchmark, 3))
    monkeypatch.setattr(decontamination, "materialize_table", materialize_spy)
    partitioned = collect_sorted(find_contamination(docs, benchmark, 3, part_bytes=20))
    assert [row.asDict() for row in partitioned] == [
        row.asDict() for row in unpartitioned
    ]
    assert materialized and not any(
        "telltale" in str(df.collect()) or df.count() > 3 for df in materialized
    )
