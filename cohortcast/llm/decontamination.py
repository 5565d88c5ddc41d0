"""Detect and remove benchmark contamination using a word-level FM-index of each shard of training text.

A shard is the batch of documents a task holds in memory at once. Each shard is indexed locally, and the benchmark's
windows (word n-grams) are shipped to the task. The benchmark is split into parts of bounded size; each part takes
one pass over the corpus, and only the matches are materialized. The final pass joins them back to their texts. The
corpus is shuffled, once, only if the matches are too large to broadcast.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.fm_index import FMIndex
from cohortcast.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    spread,
    segment_sums,
    to_lists,
)
from cohortcast.llm.texts import Texts, Words, add_text_columns, temp_column_name
from cohortcast.operators.grouping import running_totals
from cohortcast.operators.joins import lookup_join
from cohortcast.operators.lineage import materialize_pass, materialize_table

PART_BYTES = 16 * 2**20

_SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, begin: bigint, end: bigint>>"
)
_END_OF_SHARD, _END_OF_TEXT, _FIRST_WORD = range(3)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    *,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate each text with all matches of ``window`` consecutive words of a benchmark item (``item_id``, ``text``).

    Words are runs of letters and digits, with A to Z lowercased. An item shorter than ``window`` forms one window,
    and an item without words forms none. The added columns are ``n_words``; ``spans``, the matches as word and UTF-8
    byte offsets, with overlapping or adjacent ones merged; ``n_hit``, the number of matched words; and ``item_ids``,
    distinct and sorted.

    A null or empty text has no words. Items that share an id appear once in ``item_ids``, and items with a null id
    are matched but not listed. All rows, including duplicates, keep their other columns, except that columns named
    like an added column are overwritten. Empty input produces empty output, and an empty benchmark matches nothing.
    """
    return _find(docs, _split_benchmark(benchmark, part_bytes), window, text_col)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    *,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove the spans reported by ``find_contamination``, and drop documents that lose all their words.

    Removing a span can create a new match from the surrounding words, so modified texts are searched again. The
    columns are preserved, and texts without a match, including null and empty ones, are left unchanged.
    """
    parts = _split_benchmark(benchmark, part_bytes)
    if len(parts) > 1:
        return _remove_spans_iteratively(docs, parts, window, text_col)
    cleaned_col = temp_column_name()
    is_emptied_col = temp_column_name()
    windows = BenchmarkWindows(parts[0].toArrow(), window)
    cleaned_docs = add_text_columns(
        docs,
        text_col,
        f"{cleaned_col} string, {is_emptied_col} boolean",
        partial(_remove_matched_spans, windows),
    )
    return (
        cleaned_docs.filter(~F.col(is_emptied_col))
        .withColumn(text_col, F.coalesce(cleaned_col, text_col))
        .drop(cleaned_col, is_emptied_col)
    )


def _find(
    docs: DataFrame, parts: list[DataFrame], window: int, text_col: str
) -> DataFrame:
    item_ids_type = f"array<{parts[0].schema['item_id'].dataType.simpleString()}>"
    schema = (
        f"n_words bigint, n_hit bigint, spans {_SPANS_TYPE}, item_ids {item_ids_type}"
    )
    match_cols = {"spans": _SPANS_TYPE, "item_ids": item_ids_type}
    initial_docs = docs.withColumns(
        {name: F.lit(None).cast(data_type) for name, data_type in match_cols.items()}
    )

    def search_part(df: DataFrame, part: DataFrame) -> DataFrame:
        search_shard = partial(
            _find_shard_contamination, BenchmarkWindows(part.toArrow(), window)
        )
        return add_text_columns(
            df, text_col, schema, search_shard, *map(F.col, match_cols)
        )

    *earlier_parts, last_part = parts
    if not earlier_parts:
        return search_part(initial_docs, last_part)

    # Matches depend only on the text, so key them by its hash: no id is needed, and duplicate texts share them.
    join_key = temp_column_name()
    digest = F.unhex(F.sha2(F.col(text_col).cast("string"), 256))
    part_matches = (
        search_part(initial_docs, part)
        .filter("n_hit > 0")
        .select(digest.alias(join_key), *match_cols)
        for part in earlier_parts
    )
    earlier_matches = reduce(
        DataFrame.union,
        (materialize_table(df.dropDuplicates([join_key])) for df in part_matches),
    )
    matches_by_digest = earlier_matches.groupBy(join_key).agg(
        *(F.flatten(F.collect_list(name)).alias(name) for name in match_cols)
    )
    return search_part(
        lookup_join(
            docs.withColumn(join_key, digest).drop(*match_cols),
            matches_by_digest,
            [join_key],
        ).drop(join_key),
        last_part,
    )


def _remove_spans_iteratively(
    docs: DataFrame, parts: list[DataFrame], window: int, text_col: str
) -> DataFrame:
    """Remove matched spans until none remain, searching only the modified documents on each further pass.

    Matches from different benchmark parts may overlap, so all parts are searched before any span is removed.
    """
    gap_start = "coalesce(get(spans, gap - 1).end, 0)"
    gap_end = "coalesce(get(spans, gap).begin, length(octets))"
    gap_sql = (
        f"string(substring(octets, int({gap_start}) + 1, int({gap_end} - {gap_start})))"
    )
    cleaned_text = F.expr(
        f"array_join(transform(sequence(0, size(spans)), gap -> {gap_sql}), '')"
    )
    pending = docs.select(F.struct("*").alias("record"))
    clean_dfs = []
    while True:
        annotated, metrics = materialize_pass(
            _find(pending, parts, window, f"record.{text_col}"), n_hit="sum(n_hit)"
        )
        clean_dfs.append(annotated.filter("n_hit = 0").select("record.*"))
        if not metrics["n_hit"]:
            return reduce(DataFrame.union, clean_dfs)
        contaminated = annotated.filter("n_hit > 0 AND n_hit < n_words")
        contaminated = contaminated.withColumn(
            "octets", F.make_valid_utf8(f"record.{text_col}").cast("binary")
        )
        pending = contaminated.select(
            F.col("record").withField(text_col, cleaned_text).alias("record")
        )


class BenchmarkWindows:
    """Sliding windows over benchmark items, represented as slices of ``words``, an array of ``vocabulary`` indices."""

    def __init__(self, items: pa.Table, size: int):
        if size < 1:
            raise ValueError("A window must hold at least one word")
        words = Texts.of(items["text"].combine_chunks()).words()
        self.words, self.vocabulary = words.lowered.distinct()
        self.item_ids = items["item_id"].to_pylist()
        self.item_bounds = words.bounds
        n_words = np.diff(words.bounds)
        self.widths = np.minimum(n_words, size)
        # Split each item into seeds half a window long, so that every window contains a complete seed.
        item_seed_lengths = np.maximum((self.widths + 1) // 2, 1)
        seed_bounds = lengths_to_offsets(n_words // item_seed_lengths)
        self.seed_items = parent_indices(seed_bounds)
        self.seed_lengths = item_seed_lengths[self.seed_items]
        indices_in_item = np.arange(seed_bounds[-1]) - seed_bounds[self.seed_items]
        self.seed_starts = (
            words.bounds[self.seed_items] + indices_in_item * self.seed_lengths
        )

    def around(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index, start offset and length of each window whose first complete seed is in ``seeds``."""
        items = self.seed_items[seeds]
        starts = self.seed_starts[seeds]
        min_starts = np.maximum(
            starts - self.seed_lengths[seeds] + 1, self.item_bounds[items]
        )
        max_starts = np.minimum(
            starts, self.item_bounds[items + 1] - self.widths[items]
        )
        counts = np.maximum(max_starts - min_starts + 1, 0)
        return (
            np.repeat(items, counts),
            spread(min_starts, counts),
            np.repeat(self.widths[items], counts),
        )


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Split the benchmark into one or more parts, each no larger than ``part_bytes`` plus one item."""
    items = benchmark.select("item_id", F.col("text").cast("string")).filter(
        "text IS NOT NULL"
    )
    item_bytes = F.octet_length("text") + F.octet_length(F.concat_ws("", "item_id"))
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes < part_bytes:
        return [items]
    items_with_totals = materialize_table(
        running_totals(items, [], ["item_id", "text"], filled=item_bytes)
    )
    return [
        items_with_totals.filter(f"filled div {part_bytes} = {part_index}")
        for part_index in range(total_bytes // part_bytes + 1)
    ]


def _find_shard_contamination(
    windows: BenchmarkWindows,
    texts: Texts,
    earlier_spans: pa.Array,
    earlier_ids: pa.Array,
) -> tuple:
    """Search one shard and merge the matches with those from earlier benchmark parts."""
    words = texts.words()
    item_ids = [set(ids or ()) for ids in earlier_ids.to_pylist()]
    starts, ends, matches = _find_window_matches(windows, words)
    for text_index, items in matches:
        item_ids[text_index].update(windows.item_ids[item] for item in items)

    earlier_offsets = np.repeat(
        words.bounds[:-1], earlier_spans.value_lengths().fill_null(0)
    )
    earlier_starts, earlier_ends, *_ = (
        field.to_numpy() + earlier_offsets
        for field in earlier_spans.flatten().flatten()
    )
    starts, ends = _merge(
        np.append(starts, earlier_starts), np.append(ends, earlier_ends), words.bounds
    )

    span_bounds = starts.searchsorted(words.bounds)
    word_offsets = words.bounds[parent_indices(span_bounds)]
    byte_offsets = texts.bounds[parent_indices(span_bounds)]
    spans = pa.StructArray.from_arrays(
        [
            starts - word_offsets,
            ends - word_offsets,
            words.starts[starts] - byte_offsets,
            words.ends[ends - 1] - byte_offsets,
        ],
        ["first_word", "end_word", "begin", "end"],
    )
    sorted_ids = [sorted(ids - {None}) for ids in item_ids]
    return (
        np.diff(words.bounds),
        segment_sums(ends - starts, span_bounds, np.int64),
        to_lists(spans, span_bounds),
        sorted_ids,
    )


def _remove_matched_spans(
    windows: BenchmarkWindows, texts: Texts
) -> tuple[list[bytes | None], np.ndarray]:
    """Return each text of a shard with its matches removed (None if it had none), and whether it lost all its words."""
    cleaned_texts = [None] * len(texts)
    is_emptied = np.zeros(len(texts), bool)
    text_indices = np.arange(len(texts))
    words = texts.words()
    while len(text_indices):
        starts, ends = _merge(*_find_window_matches(windows, words)[:2], words.bounds)
        keep_mask = np.ones(len(texts.data), bool)
        keep_mask[
            spread(words.starts[starts], words.ends[ends - 1] - words.starts[starts])
        ] = False
        filtered = Texts(
            texts.octets[keep_mask].tobytes(),
            lengths_to_offsets(segment_sums(keep_mask, texts.bounds, np.int64)),
        )
        modified_indices = np.flatnonzero(filtered.lengths < texts.lengths)
        text_indices = text_indices[modified_indices]
        texts = Texts.of([filtered[i] for i in modified_indices])
        words = texts.words()
        is_emptied[text_indices] = np.diff(words.bounds) == 0
        for position, text_index in enumerate(text_indices):
            cleaned_texts[text_index] = texts[position]
    return cleaned_texts, is_emptied


def _find_window_matches(
    windows: BenchmarkWindows, words: Words
) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray]]]:
    """Return the start and end word offsets of every match in the shard, and (text index, item indices) pairs."""
    word_ids, vocabulary = words.lowered.distinct()
    symbols = np.insert(word_ids + _FIRST_WORD, words.bounds[1:], _END_OF_TEXT)
    symbols[-1] = _END_OF_SHARD
    index = FMIndex(symbols)
    symbol_lookup = pc.add(
        pc.index_in(windows.vocabulary.to_arrow(), vocabulary.to_arrow()), _FIRST_WORD
    )
    query_symbols = symbol_lookup.fill_null(-1).to_numpy()[windows.words]

    # Prefilter by seed: there are far fewer seeds than windows, and very few of them match in most shards.
    items, starts, lengths = windows.around(
        index.search(query_symbols, windows.seed_starts, windows.seed_lengths)[0]
    )
    matched, first_rows, n_rows = index.search(query_symbols, starts, lengths)

    # Duplicate windows, within or across items, map to the same index rows, so locate them only once.
    order = np.lexsort([lengths[matched], first_rows])
    matched, first_rows, n_rows = matched[order], first_rows[order], n_rows[order]
    group_bounds = run_offsets(first_rows, lengths[matched])
    group_indices = parent_indices(lengths_to_offsets(n_rows[group_bounds[:-1]]))
    positions = index.locate(
        spread(first_rows[group_bounds[:-1]], n_rows[group_bounds[:-1]])
    )
    text_indices = (words.bounds + np.arange(len(words.bounds))).searchsorted(
        positions, "right"
    ) - 1
    match_starts = positions - text_indices

    pairs = np.unique(np.column_stack([text_indices, group_indices]), axis=0).tolist()
    matches = [
        (text_index, items[matched[group_bounds[group] : group_bounds[group + 1]]])
        for text_index, group in pairs
    ]
    return (
        match_starts,
        match_starts + lengths[matched[group_bounds[group_indices]]],
        matches,
    )


def _merge(
    starts: np.ndarray, ends: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word spans within each text."""
    order = starts.argsort()
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    after_gap = starts > np.roll(max_ends, 1)
    group_bounds = run_offsets(
        after_gap.cumsum(), text_bounds.searchsorted(starts, "right")
    )
    return starts[group_bounds[:-1]], max_ends[group_bounds[1:] - 1]
