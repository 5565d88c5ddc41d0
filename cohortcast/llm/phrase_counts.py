"""Exact counts of all frequent phrases, computed with a depth-limited suffix sort of the corpus.

Every word starts a suffix, truncated at the maximum depth or the next punctuation mark. Identical suffixes are
pre-aggregated per block, then hash-partitioned by first word into many small routes. Each route is sorted independently
and holds all occurrences of its phrases, so infrequent phrases can be pruned early.

To handle skew, a word too frequent for one route is partitioned by the first two words, a skewed pair by three, and so
on. A full suffix that is still skewed is salted with its input partition ID. Partial counts of skewed phrases are
summed afterwards. Skew is detected from a sample, which affects only routing. Words are shuffled as text, so hash
collisions cannot affect the counts.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cohortcast.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    slice_by_size,
    run_offsets,
)
from cohortcast.llm.suffix_sort import END_OF_SUFFIX, frequent_prefixes
from cohortcast.llm.texts import BLOCK_BYTES, Texts, text_blocks, sanitize_text
from cohortcast.operators.grouping import add_row_number
from cohortcast.operators.lineage import materialize_table
from cohortcast.settings import SHUFFLE_PARTITIONS

UNKNOWN_LANGUAGE = "und"

# Target amount of input text per route.
ROUTE_BYTES = 2 * 2**20

# Phrases never cross a delimiter. Words are separated by delimiters, spaces and tabs.
_DELIMITERS = b".,;:!?\n\v\f\r"
_IS_DELIMITER = bytes(byte in _DELIMITERS for byte in range(256))
_IS_WORD_BYTE = bytes(byte not in _DELIMITERS + b" \t" for byte in range(256))

# Skew threshold: one occurrence per this many bytes of a route, or about a tenth of the route's suffixes.
_ROUTE_BYTES_PER_OCCURRENCE = 64
_SAMPLE_FRACTION = 0.01

# Caps the broadcast at 32 MiB. Any prefix beyond the cap accounts for less than a millionth of the suffixes.
_MAX_SKEWED_PREFIXES = 2**22

_PACKED_SUFFIXES_SCHEMA = (
    "route bigint, lang string, words binary, weights binary, n_spread binary"
)
_COUNTS_SCHEMA = (
    "lang string, phrase string, n_words int, count bigint, is_spread boolean"
)


class Suffixes(NamedTuple):
    """The distinct suffixes of a block, each with its language, words and occurrence count.

    Languages and words are indices into ``languages`` and ``vocabulary``. The last vocabulary entry is an empty string.
    """

    languages: pa.Array
    vocabulary: pa.Array
    language: np.ndarray
    words: np.ndarray
    weights: np.ndarray

    def prefix_hashes(self) -> np.ndarray:
        """Hash each suffix's language and leading words, returning one row per prefix length, starting at 1."""
        word_hashes = _hash_texts(self.vocabulary)
        hashes = [_hash_texts(self.languages)[self.language]]
        for column in self.words.T:
            hashes.append(_combine_hashes(hashes[-1], word_hashes[column]))
        return np.stack(hashes[1:])


def count_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    *,
    route_bytes: int = ROUTE_BYTES,
) -> DataFrame:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    Returns ``lang, phrase, n_words, count``. Each ``text`` is split into segments on ``.,;:!?`` and line breaks, then
    into words on spaces and tabs, with ASCII letters lowercased. A phrase is a sequence of consecutive words in one
    segment, joined by spaces; overlapping occurrences are counted. The empty phrase holds each language's total word
    count and is included regardless of ``min_count``.

    A null ``lang`` becomes 'und', and null text is treated as empty. Long texts are processed in chunks without
    truncation, and rows are not deduplicated. Other columns are ignored. Input with no words yields no rows.
    """
    if max_words < 1 or min_count < 1:
        raise ValueError("Phrases have at least one word and occur at least once")
    spark = docs.sparkSession
    lang = F.when(F.col("lang").isNull(), UNKNOWN_LANGUAGE).otherwise(
        sanitize_text("lang")
    )
    texts = docs.select(lang.alias("lang"), sanitize_text("text").alias("text"))
    n_routes = ceil(
        (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / route_bytes
    )
    skewed_hashes = spark.sparkContext.broadcast(
        find_skewed_prefixes(texts, max_words, route_bytes)
    )

    def route_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in iter_block_suffixes(batches, max_words):
            yield pack_suffixes_by_route(
                suffixes, skewed_hashes.value, n_routes, TaskContext.get().partitionId()
            )

    def count_route(route_table: pa.Table) -> pa.Table:
        return _count_route_phrases(route_table, max_words, min_count)

    # Sorting is expensive relative to its input size, so these partitions must not be coalesced by size.
    packed = texts.mapInArrow(route_suffixes, _PACKED_SUFFIXES_SCHEMA).repartition(
        SHUFFLE_PARTITIONS.of(spark), "route"
    )
    counts = materialize_table(
        packed.groupBy("route").applyInArrow(count_route, _COUNTS_SCHEMA)
    )
    skewed_totals = (
        counts.filter("is_spread")
        .groupBy("lang", "phrase", "n_words")
        .agg(F.sum("count").alias("count"))
    )
    frequent_skewed = materialize_table(
        skewed_totals.filter(f"count >= {min_count} OR n_words = 0")
    )
    return counts.filter("NOT is_spread").drop("is_spread").unionByName(frequent_skewed)


def find_skewed_prefixes(
    texts: DataFrame, max_words: int, route_bytes: int
) -> np.ndarray:
    """Return the sorted hashes of prefixes that are too frequent for one route, estimated from a sample."""

    def emit_prefix_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffixes in iter_block_suffixes(batches, max_words):
            hashes = suffixes.prefix_hashes().ravel().view(np.int64)
            yield pa.record_batch(
                {"hash": hashes, "n": np.tile(suffixes.weights, max_words)}
            )

    sampled = texts.sample(_SAMPLE_FRACTION, seed=0).mapInArrow(
        emit_prefix_counts, "hash bigint, n bigint"
    )
    counts = sampled.groupBy("hash").agg(F.sum("n").alias("n"))
    skewed = counts.filter(
        F.col("n") > _SAMPLE_FRACTION * route_bytes / _ROUTE_BYTES_PER_OCCURRENCE
    )
    top_skewed = add_row_number(skewed, [], [F.desc("n"), "hash"], "place").filter(
        F.col("place") <= _MAX_SKEWED_PREFIXES
    )
    return np.sort(
        top_skewed.select("hash").toArrow()["hash"].to_numpy().view(np.uint64)
    )


def iter_block_suffixes(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[Suffixes]:
    for block in text_blocks(batches):
        texts = Texts.of(block["text"])
        languages = block["lang"].dictionary_encode()
        bounds = np.sort(
            np.concatenate([texts.bounds, np.flatnonzero(texts.marked(_IS_DELIMITER))])
        )
        bounds = bounds[run_offsets(bounds)[:-1]]
        language_ids = languages.indices.to_numpy()[
            texts.bounds.searchsorted(bounds[:-1], "right") - 1
        ]
        for chunk in slice_by_size(np.diff(bounds), BLOCK_BYTES):
            chunk_bounds = bounds[chunk.start : chunk.stop + 1]
            segments = Texts(
                texts.data[chunk_bounds[0] : chunk_bounds[-1]],
                chunk_bounds - chunk_bounds[0],
            )
            yield _build_suffixes(
                segments, languages.dictionary, language_ids[chunk], max_words
            )


def _build_suffixes(
    segments: Texts, languages: pa.Array, language_ids: np.ndarray, max_words: int
) -> Suffixes:
    tokens = segments.words(_IS_WORD_BYTE)
    word_ids, vocabulary = tokens.lowered.distinct()
    segment_ids = parent_indices(tokens.bounds)
    positions = np.arange(len(word_ids))
    n_remaining = tokens.bounds[1:][segment_ids] - positions
    columns = [
        np.where(n_remaining > depth, np.roll(word_ids, -depth), len(vocabulary))
        for depth in range(max_words)
    ]

    group_ids = language_ids[segment_ids]
    for column in columns:
        group_ids = (
            pa.array(group_ids.astype(np.int64) << 32 | column)
            .dictionary_encode()
            .indices.to_numpy()
        )
    weights = np.bincount(group_ids)
    representatives = np.zeros(len(weights), np.int64)
    representatives[group_ids] = positions
    padded_vocabulary = Texts(
        vocabulary.data, np.append(vocabulary.bounds, len(vocabulary.data))
    ).to_arrow()
    words = np.column_stack([column[representatives] for column in columns])
    return Suffixes(
        languages,
        padded_vocabulary,
        language_ids[segment_ids[representatives]],
        words,
        weights,
    )


def pack_suffixes_by_route(
    suffixes: Suffixes, skewed_hashes: np.ndarray, n_routes: int, salt: int
) -> pa.RecordBatch:
    """Pack suffixes into one row per route and language, serializing words as space-terminated text."""
    hashes = suffixes.prefix_hashes()
    skew_depths = np.zeros(len(suffixes.words), np.uint8)
    active = np.arange(len(suffixes.words))
    for level_hashes in hashes if len(skewed_hashes) else ():
        candidates = level_hashes[active]
        active = active[
            skewed_hashes.take(skewed_hashes.searchsorted(candidates), mode="clip")
            == candidates
        ]
        skew_depths[active] += 1
    keys = np.vstack([hashes, _combine_hashes(hashes[-1], np.uint64(salt))])[
        skew_depths, np.arange(len(skew_depths))
    ]
    routes = (keys % np.uint64(n_routes)).astype(np.int64)

    # Keep suffixes with the same first word adjacent to improve shuffle compression.
    group_keys = routes * len(suffixes.languages) + suffixes.language
    order = np.argsort(group_keys * len(suffixes.vocabulary) + suffixes.words[:, 0])
    bounds = run_offsets(group_keys[order])
    first_indices = order[bounds[:-1]]
    terminated_words = Texts.of(suffixes.vocabulary).framed(b"", b" ").to_arrow()
    serialized = Texts.of(terminated_words.take(suffixes.words[order].ravel()))
    payload = {
        "words": Texts(
            serialized.data, serialized.bounds[bounds * suffixes.words.shape[1]]
        ),
        "weights": Texts(suffixes.weights[order].astype("<u4").tobytes(), 4 * bounds),
        "n_spread": Texts(skew_depths[order].tobytes(), bounds),
    }
    key_columns = {
        "route": routes[first_indices],
        "lang": suffixes.languages.take(suffixes.language[first_indices]),
    }
    return pa.record_batch(
        key_columns
        | {name: col.to_arrow().cast(pa.binary()) for name, col in payload.items()}
    )


def _count_route_phrases(packed: pa.Table, max_words: int, min_count: int) -> pa.Table:
    """Return one route's frequent phrase counts and its partial counts for skewed phrases."""
    packed = packed.sort_by("lang")
    text, weights, skew_depths = (
        Texts.of(packed[name].combine_chunks())
        for name in ("words", "weights", "n_spread")
    )
    word_ids, vocabulary = Texts(
        text.data, np.append(0, np.flatnonzero(text.octets == ord(" ")) + 1)
    ).distinct()
    words = np.where(
        vocabulary.lengths[word_ids] == 1, END_OF_SUFFIX, word_ids
    ).reshape(-1, max_words)
    weights = np.frombuffer(weights.data, "<u4")
    languages = packed["lang"].combine_chunks().dictionary_encode()
    bounds = skew_depths.bounds[run_offsets(languages.indices.to_numpy())]
    word_strings = pc.binary_slice(vocabulary.to_arrow(), 0, -1).cast(pa.string())

    def build_counts_table(
        length: int, representatives: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        prefix_words = word_strings.take(words[representatives, :length].ravel())
        phrases = pa.LargeListArray.from_arrays(
            length * np.arange(len(representatives) + 1), prefix_words
        )
        return pa.table(
            {
                "lang": languages.dictionary.take(
                    bounds.searchsorted(representatives, "right") - 1
                ),
                "phrase": pc.binary_join(phrases, " "),
                "n_words": np.full(len(representatives), length, np.int32),
                "count": counts,
                "is_spread": skew_depths.octets[representatives] >= length,
            }
        )

    totals = build_counts_table(
        0, bounds[:-1], np.diff(lengths_to_offsets(weights)[bounds])
    )
    prefixes_by_length = frequent_prefixes(
        words, weights, skew_depths.octets, np.diff(bounds), min_count
    )
    return pa.concat_tables(
        [totals, *(build_counts_table(*prefixes) for prefixes in prefixes_by_length)]
    )


def _hash_texts(texts: pa.Array) -> np.ndarray:
    byte_strings = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh64_intdigest, byte_strings), np.uint64, len(texts))


def _combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes * np.uint64(31) + next_hashes) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(32)
