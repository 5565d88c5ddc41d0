"""SentencePiece normalisation that tracks the source byte offset of every character."""

from typing import NamedTuple

import numpy as np

from cohortcast.llm.piece_model import SPACE_MARK, PieceModel
from cohortcast.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    spread,
)
from cohortcast.llm.texts import Texts

_SPACE, _MARK = ord(" "), ord(SPACE_MARK)


class AlignedTexts(NamedTuple):
    """Normalised texts as code points, with source byte offsets for each code point and for the end of each text."""

    codes: np.ndarray
    sources: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray


class CharacterMap:
    """A precompiled character map: a double-array trie over UTF-8, followed by null-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self.labels = units & 0x800000FF
        self.offsets = (units >> 10) << ((units & 0x200) >> 6)
        self.has_leaf = units & 0x100 != 0
        self.values = units & 0x7FFFFFFF
        self.replacements, self.replacement_starts = Texts.of(
            [compiled[4 + trie_bytes :]]
        ).characters()
        self.terminators = np.flatnonzero(self.replacements == 0)

    def longest_prefixes(
        self, texts: Texts, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length (0 if no match) and value of the longest matching key at each start offset."""
        limits = texts.bounds[np.searchsorted(texts.bounds, starts, "right")]
        lengths, values = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self.offsets[0])
        depth = 0
        while len(active):
            octets = texts.octets[starts[active] + depth]
            children = nodes ^ octets
            exists = self.labels[children] == octets
            active = active[exists]
            children = children[exists]
            depth = depth + 1
            nodes = children ^ self.offsets[children]
            is_key = self.has_leaf[children]
            lengths[active[is_key]], values[active[is_key]] = (
                depth,
                self.values[nodes[is_key]],
            )
            has_more = starts[active] + depth < limits[active]
            active, nodes = active[has_more], nodes[has_more]
        return lengths, values

    def replace(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply longest-match replacements, treating each match or unmatched character as one source span.

        Returns the output code points, the starting byte offset of each span, and the number of code points per span.
        """
        codes, starts = texts.characters()
        lengths, values = self.longest_prefixes(texts, starts)
        match_ends = np.searchsorted(starts, starts + lengths)
        is_span_start = np.ones(len(starts), bool)
        for position in np.flatnonzero(match_ends > np.arange(len(starts)) + 1):
            if is_span_start[position]:
                is_span_start[position + 1 : match_ends[position]] = False
        matched = lengths > 0
        offsets = np.arange(len(starts))
        sizes = np.ones(len(starts), np.int64)
        replacement_offsets = np.searchsorted(self.replacement_starts, values[matched])
        offsets[matched] = len(codes) + replacement_offsets
        sizes[matched] = (
            self.terminators[np.searchsorted(self.terminators, replacement_offsets)]
            - replacement_offsets
        )
        buffer = np.concatenate([codes, self.replacements])
        return (
            buffer[spread(offsets[is_span_start], sizes[is_span_start])],
            starts[is_span_start],
            sizes[is_span_start],
        )


class Normalizer:
    def __init__(self, model: PieceModel):
        self.map = CharacterMap(model.character_map) if model.character_map else None
        self.dummy_prefix = model.dummy_prefix
        self.squeeze_spaces = model.squeeze_spaces

    def normalize(self, texts: Texts) -> AlignedTexts:
        if self.map:
            codes, span_starts, sizes = self.map.replace(texts)
            offsets = np.repeat(span_starts, sizes)
        else:
            codes, offsets = texts.characters()
            span_starts = offsets
            sizes = np.ones(len(codes), np.int8)
        starts = texts.bounds[:-1]
        ends = texts.bounds[1:]
        has_prefix = texts.lengths > 0
        if self.squeeze_spaces:
            starts = _skip_leading_spaces(starts, codes, span_starts, sizes)
            codes, offsets, ends = _remove_extra_spaces(codes, offsets, texts.bounds)
        bounds = np.searchsorted(offsets, texts.bounds)
        if self.squeeze_spaces:
            has_prefix = np.diff(bounds) > 0
        has_prefix &= self.dummy_prefix
        positions = bounds[:-1][has_prefix]
        codes = np.insert(codes, positions, _MARK)
        codes[codes == _SPACE] = _MARK
        return AlignedTexts(
            codes,
            np.insert(offsets, positions, starts[has_prefix]),
            bounds + lengths_to_offsets(has_prefix),
            ends,
        )


def _skip_leading_spaces(
    starts: np.ndarray, codes: np.ndarray, span_starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    is_space = sizes == 1
    is_space[is_space] = codes[lengths_to_offsets(sizes)[:-1][is_space]] == _SPACE
    non_space_starts = np.append(span_starts[~is_space], np.iinfo(np.int64).max)
    return non_space_starts[np.searchsorted(non_space_starts, starts)]


def _remove_extra_spaces(
    codes: np.ndarray, offsets: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Trim spaces from each text, and collapse each run of spaces to those sharing the run's first source offset."""
    bounds = np.searchsorted(offsets, text_bounds)
    text_ids = parent_indices(bounds)
    is_space = codes == _SPACE
    run_bounds = run_offsets(text_ids, is_space)
    first_in_run = np.repeat(run_bounds[:-1], np.diff(run_bounds))
    keep_mask = ~is_space | (
        (first_in_run > bounds[text_ids]) & (offsets == offsets[first_in_run])
    )
    codes = codes[keep_mask]
    offsets = offsets[keep_mask]
    text_ids = text_ids[keep_mask]

    bounds = np.searchsorted(offsets, text_bounds)
    is_blank = (codes == _SPACE) | (codes == _MARK)
    run_bounds = run_offsets(text_ids, is_blank)
    run_starts = run_bounds[:-1]
    is_trailing = is_blank[run_starts] & (
        run_bounds[1:] == bounds[text_ids[run_starts] + 1]
    )
    ends = text_bounds[1:].copy()
    ends[text_ids[run_starts[is_trailing]]] = offsets[run_starts[is_trailing]]
    keep_mask = np.repeat(~is_trailing, np.diff(run_bounds))
    return codes[keep_mask], offsets[keep_mask], ends
