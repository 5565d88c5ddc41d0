"""A hierarchical index of 64-bit fingerprints for Hamming distance search.

Fingerprints that are adjacent in Gray code order share many bits. Each tree node stores, as a mask and a pattern, the
bits common to all fingerprints in its subtree that no ancestor has already fixed. A dual-tree traversal accumulates
the distance over the bits fixed on both sides, and prunes a pair of subtrees once that distance exceeds the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FAN_OUT = 2
_PAIRS_PER_BATCH = 2**16


class TreeLevel(NamedTuple):
    """Per node: the bits it fixes (``own``), all bits fixed from the root (``mask``) and their values (``pattern``)."""

    own: np.ndarray
    mask: np.ndarray
    pattern: np.ndarray


def build_tree(fingerprints: np.ndarray, height: int) -> list[TreeLevel]:
    """Build the tree levels, ordered from root to leaves. The fingerprints must be sorted in Gray code order."""
    ones, zeros = fingerprints, ~fingerprints
    levels = []
    for _ in range(height):
        starts = np.arange(0, len(ones), _FAN_OUT)
        shared_ones = np.bitwise_and.reduceat(ones, starts)
        shared_zeros = np.bitwise_and.reduceat(zeros, starts)
        parent_mask = np.repeat(shared_ones | shared_zeros, _FAN_OUT)[: len(ones)]
        levels.append(TreeLevel((ones | zeros) & ~parent_mask, ones | zeros, ones))
        ones, zeros = shared_ones, shared_zeros
    return [TreeLevel(ones | zeros, ones | zeros, ones), *reversed(levels)]


def find_pairs_within_distance(
    left: np.ndarray, right: np.ndarray, max_distance: int, match_mask: np.uint64
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, the indices of all pairs within ``max_distance`` that are equal on the ``match_mask`` bits.

    For a self-join, where both sides are the same array object, each pair is yielded once.
    """
    height = (max(len(left), len(right)) - 1).bit_length()
    trees = build_tree(left, height), build_tree(right, height)
    left_offsets, right_offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    root = np.zeros(1, np.int64)
    stack = [(0, root, root, root)]
    while stack:
        depth, left_idx, right_idx, distances = stack.pop()
        left_level = trees[0][depth]
        right_level = trees[1][depth]
        is_valid = (
            (left_idx < len(left_level.mask))
            & (right_idx < len(right_level.mask))
            & ((left_idx <= right_idx) | (left is not right))
        )
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        new_bits = (
            (left_level.own[left_idx] | right_level.own[right_idx])
            & left_level.mask[left_idx]
            & right_level.mask[right_idx]
        )
        diff_bits = (
            left_level.pattern[left_idx] ^ right_level.pattern[right_idx]
        ) & new_bits
        distances = distances[is_valid] + np.bitwise_count(diff_bits)
        candidates = np.flatnonzero(
            (distances <= max_distance) & (diff_bits & match_mask == 0)
        )
        if depth == height:
            yield left_idx[candidates], right_idx[candidates]
            continue
        for start in range(0, len(candidates), _PAIRS_PER_BATCH):
            batch = candidates[start : start + _PAIRS_PER_BATCH, None]
            children = (_FAN_OUT * left_idx[batch] + left_offsets).ravel(), (
                _FAN_OUT * right_idx[batch] + right_offsets
            ).ravel()
            stack.append(
                (depth + 1, *children, np.repeat(distances[batch], _FAN_OUT**2))
            )
