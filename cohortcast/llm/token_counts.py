"""Exact token counts for every prefix of a text, using a byte-level BPE vocabulary.

All counts are computed in a single pass, so truncation and token budget queries become lookups. Counts are not
monotonic: "th" may take two tokens while "the" takes one. No shuffle is required.
"""

import json
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.byte_pairs import BytePairEncoder
from cohortcast.llm.pre_tokens import PreTokenizer, PreTokens
from cohortcast.llm.ragged import lengths_to_offsets, spread, to_lists
from cohortcast.llm.texts import Texts, add_text_columns


def prefix_token_counts(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``prefix_tokens``, whose n-th element is the token count of the first n characters encoded on their own.

    A special token in the text counts as one token, and none are added. Null or empty texts yield an empty array, and
    long texts are not truncated. All rows, including duplicates, and all other columns are preserved; an existing
    ``prefix_tokens`` is overwritten. Empty input yields empty output. A task needs about 30 times the size of its
    longest text in memory.
    """
    counter = PrefixCounter(tokenizer_path)
    return add_text_columns(
        docs,
        text_col,
        "prefix_tokens array<int>",
        lambda texts: [to_lists(*counter.count(texts))],
    )


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column) -> Column:
    """Return the token count of the text truncated to at most ``n_chars`` characters."""
    return F.coalesce(
        F.get(prefix_tokens, F.least(n_chars, F.size(prefix_tokens)).cast("int") - 1),
        F.lit(0),
    )


def chars_within_budget(prefix_tokens: Column, budget: Column) -> Column:
    """Return the length in characters of the longest prefix with at most ``budget`` tokens."""
    lengths = F.transform(
        prefix_tokens, lambda count, i: F.when(count <= budget, i + 1)
    )
    return F.coalesce(F.array_max(lengths), F.lit(0))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, budget: int, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and ``chars_within_budget`` for a fixed token budget.

    Both are derived from the prefix counts inside the task, which avoids transferring the full array. Rows and
    columns are handled as in ``prefix_token_counts``. Both values are 0 for null or empty texts.
    """
    counter = PrefixCounter(tokenizer_path)

    def summarize_counts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        counts, bounds = counter.count(texts)
        prefix_lengths = np.diff(bounds)
        totals = np.zeros(len(texts), np.int64)
        totals[prefix_lengths > 0] = counts[bounds[1:][prefix_lengths > 0] - 1]
        for i in np.flatnonzero(totals > budget):
            prefix_lengths[i] = (
                np.flatnonzero(counts[bounds[i] : bounds[i + 1]] <= budget).max(
                    initial=-1
                )
                + 1
            )
        return totals, prefix_lengths

    return add_text_columns(
        docs, text_col, "n_tokens bigint, chars_within_budget bigint", summarize_counts
    )


class PrefixCounter:
    def __init__(self, tokenizer_path: str):
        """Load a ``tokenizer.json``, raising ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (model.get("type"), pre_tokenizer.get("type")) != (
            "BPE",
            "ByteLevel",
        ) or any(unsupported_options):
            raise ValueError(
                f"{tokenizer_path} is not a plain byte-level BPE tokenizer"
            )
        self.splitter = PreTokenizer([token["content"] for token in added_tokens])
        self.pairs = BytePairEncoder(
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )

    def count(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of the prefix ending at each character (inclusive), and the per-text offsets."""
        split = self.splitter.split(texts)
        running_counts = self._running_counts(texts, split)
        if len(split.recut_ends):
            tail_ids, tails = texts.excerpts(
                split.offsets[split.recut_starts], split.offsets[split.recut_ends]
            ).distinct()
            tail_split = self.splitter.split(tails)
            tail_counts = np.diff(
                self._running_counts(tails, tail_split)[tail_split.text_bounds]
            )
            running_counts[split.recut_ends] = (
                running_counts[split.recut_starts] + tail_counts[tail_ids]
            )
        bounds = split.text_bounds
        return (
            running_counts[1:]
            - np.repeat(running_counts[bounds[:-1]], np.diff(bounds)),
            bounds,
        )

    def _running_counts(self, texts: Texts, split: PreTokens) -> np.ndarray:
        """Return, per position, the token count of all preceding pre-tokens plus the current pre-token's prefix."""
        boundaries = split.offsets[split.edges]
        word_ids, words = Texts(texts.data, boundaries).distinct()
        starts = words.bounds[word_ids]
        lengths = np.diff(boundaries)
        special_indices = np.searchsorted(split.edges, split.specials)
        counts = np.append(
            self.pairs.prefix_counts(words),
            np.ones(lengths[special_indices].max(initial=0), np.int32),
        )
        starts[special_indices] = len(words.data)

        preceding_counts = lengths_to_offsets(counts[starts + lengths - 1])[:-1].astype(
            np.int32
        )
        running_counts = np.zeros(len(texts.data) + 1, np.int32)
        np.add(
            counts[spread(starts, lengths)],
            np.repeat(preceding_counts, lengths),
            out=running_counts[1:],
        )
        return running_counts[split.offsets]
