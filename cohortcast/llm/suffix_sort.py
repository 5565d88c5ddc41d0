"""Frequent phrase counting by multikey three-way quicksort of suffix pointers.

Each partition is split on the word at the current depth into suffixes less than, equal to and greater than a pivot.
Suffixes in the equal partition share one more word, so its size is that phrase's count and it advances to the next
depth. The other two are split again at the same depth. Partitions with too little weight to contain a frequent phrase
are pruned without sorting. NumPy splits all partitions at a given depth at once, so Python only loops over the passes.
"""

from collections.abc import Iterator

import numpy as np

from cohortcast.llm.ragged import lengths_to_offsets, segment_sums

# Sentinel for word positions past the end of a suffix.
END_OF_SUFFIX = -1


def frequent_prefixes(
    words: np.ndarray,
    weights: np.ndarray,
    shared_depths: np.ndarray,
    sizes: np.ndarray,
    min_count: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each phrase length from 1, yield the length, a representative suffix per frequent phrase, and the counts.

    ``words`` has one row per suffix, and ``weights`` holds each row's occurrence count. Rows form groups of the given
    ``sizes``, which are counted separately. A suffix's prefixes of up to ``shared_depths`` words also occur in other
    sorts, so their partial counts are reported even when below ``min_count``.
    """
    pointers = np.arange(len(words))
    rng = np.random.default_rng(0)
    for depth, column in enumerate(np.ascontiguousarray(words.T)):
        support = np.where(
            shared_depths > depth, min_count, np.minimum(weights, min_count)
        )
        pointers, sizes = _filter_pointers(
            pointers, lengths_to_offsets(sizes), column[pointers] != END_OF_SUFFIX
        )
        pointers, sizes = _partition_by_column(
            column, pointers, sizes, support, min_count, rng
        )
        offsets = lengths_to_offsets(sizes)
        yield depth + 1, pointers[offsets[:-1]], segment_sums(
            weights[pointers], offsets, np.int64
        )


def _partition_by_column(
    column: np.ndarray,
    pointers: np.ndarray,
    sizes: np.ndarray,
    support: np.ndarray,
    min_count: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Split the partitions until each has a single value in ``column``, and return those that were not pruned."""
    equal_partitions = [(pointers[:0], sizes[:0])]
    pointers, sizes = _prune_infrequent_partitions(pointers, sizes, support, min_count)
    while len(pointers):
        keys = column[pointers]
        offsets = lengths_to_offsets(sizes)
        medians = np.sort(
            keys[offsets[:-1] + rng.integers(sizes, size=(3, len(sizes)))], axis=0
        )[1]
        pivots = np.repeat(medians, sizes)
        equal_partitions.append(_filter_pointers(pointers, offsets, keys == pivots))
        remaining = _filter_pointers(
            pointers, offsets, keys < pivots
        ), _filter_pointers(pointers, offsets, keys > pivots)
        pointers, sizes = _prune_infrequent_partitions(
            *map(np.concatenate, zip(*remaining)), support, min_count
        )
    return _prune_infrequent_partitions(
        *map(np.concatenate, zip(*equal_partitions)), support, min_count
    )


def _filter_pointers(
    pointers: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pointers selected by ``mask`` and the resulting partition sizes."""
    indices = np.flatnonzero(mask)
    return pointers[indices], np.diff(indices.searchsorted(offsets))


def _prune_infrequent_partitions(
    pointers: np.ndarray, sizes: np.ndarray, support: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    has_min_support = (
        segment_sums(support[pointers], lengths_to_offsets(sizes), np.int64)
        >= min_count
    )
    return pointers[np.repeat(has_min_support, sizes)], sizes[has_min_support]
