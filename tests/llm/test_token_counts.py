"""Test prefix token counts against encoding each prefix with the tokenizers library."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortcast.llm.tables import BYTE_TOKENIZER, tokenizer_path
from cohortcast.llm.token_counts import (
    chars_within_budget,
    count_tokens,
    prefix_token_counts,
    tokens_in_prefix,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    generate_mixed_texts,
    generate_prose,
)

EDGE_CASE_FRAGMENTS = [
    *(" ", " ", "  ", "\n", "\n\n", "\t", "\xa0", "\x85", "\x1c", "\x00"),
    *(
        "'",
        "'s",
        "'re",
        "'ll",
        "r",
        "e",
        "l",
        "the",
        "aaaa",
        "12",
        "²",
        "!",
        "...",
        "=" * 20,
    ),
    *("<|endoftext|>", "<|", "é", "é", "中文", "😀", "\U0001e4d0"),
]


@pytest.fixture(scope="module")
def n_tokens():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_prefix_counts_match_reference_tokenizer(spark, n_tokens):
    texts = [
        None,
        *generate_mixed_texts(EDGE_CASE_FRAGMENTS, 1200),
        *(generate_prose(random.Random(seed), 15) for seed in range(60)),
    ]
    for row in prefix_token_counts(
        make_documents(spark, texts), tokenizer_path(BYTE_TOKENIZER)
    ).collect():
        text = row.text or ""
        assert row.prefix_tokens == [
            n_tokens(text[: end + 1]) for end in range(len(text))
        ], text


def test_in_task_budget_cutoff_matches_prefix_count_lookup(spark, n_tokens):
    docs_df = make_documents(spark, [*EDGE_CASE_TEXTS, "an extraordinarily long word"])
    path = tokenizer_path(BYTE_TOKENIZER)
    counts_col = F.col("prefix_tokens")
    result_df = prefix_token_counts(
        count_tokens(docs_df, path, budget=2), path
    ).withColumns(
        {
            "from_table": chars_within_budget(counts_col, F.lit(2)),
            "first_ten": tokens_in_prefix(counts_col, F.lit(10)),
        }
    )
    rows = collect_sorted(result_df)
    for row in rows:
        assert (row.n_tokens, row.first_ten) == (
            n_tokens(row.text),
            n_tokens((row.text or "")[:10]),
        )
        assert row.chars_within_budget == row.from_table
    # Counts are not monotonic: some prefixes of "extraordinarily" need more tokens than the full word.
    assert (
        rows[-1].chars_within_budget == len("an extraordinarily")
        and max(rows[-1].prefix_tokens[:17]) > 2
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_documents(spark, []), tokenizer_path("word_bpe_49k.json"), 10)
