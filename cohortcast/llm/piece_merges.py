"""BPE merging: repeatedly merge the adjacent pair with the highest piece score, taking the leftmost on ties."""

import heapq

import numpy as np
import pandas as pd

from cohortcast.llm.piece_model import NORMAL, PieceModel
from cohortcast.llm.ragged import lengths_to_offsets, spread

# Maximum segment length for the vectorised merge, whose cost is quadratic in the length.
_MATRIX_WIDTH = 48
_NEIGHBOUR_SLOTS = 2**20
_NO_RANK = np.iinfo(np.int32).max
_GAP = -1


class Merges:
    """BPE merge rules. A symbol is a piece ID, or ``n_pieces`` plus an out-of-vocabulary character's code point."""

    def __init__(self, model: PieceModel):
        self.n_pieces = len(model.pieces)
        ids = {
            piece: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if model.kinds[piece_id] == NORMAL
        }
        symbols = {
            character: self.n_pieces + ord(character)
            for piece in ids
            for character in piece
        } | ids
        pairs = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self.pairs = pd.Index(list(pairs), dtype=np.int64)
        self.results = np.array(list(pairs.values()), np.int32)
        ranks = np.unique(-np.array(model.scores), return_inverse=True)[1]
        self.ranks = np.append(ranks[self.results], _NO_RANK).astype(np.int32)

        char_ids = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self.letters = pd.Index(list(char_ids), dtype=np.int32)
        self.letter_ids = np.array(list(char_ids.values()))
        bigrams = {
            (ord(left), ord(right))
            for piece in ids
            for left, right in zip(piece, piece[1:])
        }
        self.may_join = np.zeros(_NEIGHBOUR_SLOTS, bool)
        self.may_join[
            _hash_code_point_pairs(*np.array(list(bigrams), np.int32).reshape(-1, 2).T)
        ] = True

    def segments(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return boundaries no merge can cross: between texts, and between characters never adjacent in a piece."""
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = ~self.may_join.take(
            _hash_code_point_pairs(codes[:-1], codes[1:])
        )
        is_boundary[bounds] = True
        return np.flatnonzero(is_boundary)

    def merge(
        self, codes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to each segment of code points and return the resulting symbols and segment offsets."""
        char_indices = self.letters.get_indexer(codes)
        symbols = np.where(
            char_indices < 0, self.n_pieces + codes, self.letter_ids[char_indices]
        ).astype(np.int32)
        starts, lengths = bounds[:-1], np.diff(bounds)
        merged_lengths = self._merge_short(symbols, starts, lengths)
        for segment in np.flatnonzero(lengths > _MATRIX_WIDTH):
            merged = self._merge_long(
                symbols[starts[segment] : bounds[segment + 1]].tolist()
            )
            (
                symbols[starts[segment] : starts[segment] + len(merged)],
                merged_lengths[segment],
            ) = merged, len(merged)
        return symbols[spread(starts, merged_lengths)], lengths_to_offsets(
            merged_lengths
        )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        ).reshape(left.shape)

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge short segments in place and return the new lengths.

        Matrix rows hold segments of equal length, each followed by a ``_GAP`` sentinel. Each iteration merges one
        pair per row; segments whose original length matches the reduced width are then added to the matrix.
        """
        merged_lengths = lengths.copy()
        segments = np.zeros(0, np.int64)
        matrix = ranks = np.zeros(0, np.int32)
        for width in range(lengths[lengths <= _MATRIX_WIDTH].max(initial=0), 0, -1):
            new_segments = np.flatnonzero(lengths == width)
            new_rows, new_ranks = (
                np.full((len(new_segments), width + 1), fill, np.int32)
                for fill in (_GAP, _NO_RANK)
            )
            new_rows[:, :-1] = symbols[starts[new_segments, None] + np.arange(width)]
            new_ranks[:, :-2] = self.ranks[
                self._find(new_rows[:, :-2], new_rows[:, 1:-1])
            ]
            segments = np.concatenate([segments, new_segments])
            matrix = np.vstack([matrix.reshape(-1, width + 1), new_rows])
            ranks = np.vstack([ranks.reshape(-1, width + 1), new_ranks])

            best = ranks.argmin(axis=1)
            done = ranks[np.arange(len(best)), best] == _NO_RANK
            symbols[starts[segments[done], None] + np.arange(width)] = matrix[done, :-1]
            merged_lengths[segments[done]] = width

            keep_mask = np.repeat(~done[:, None], width + 1, axis=1)
            keep_mask[np.arange(len(best)), best + 1] = False
            rows = np.flatnonzero(~done)
            segments = segments[~done]
            best = best[~done]
            merged = self.results[
                self._find(matrix[rows, best], matrix[rows, best + 1])
            ]
            matrix = matrix[keep_mask]
            ranks = ranks[keep_mask]
            positions = np.arange(len(best)) * width + best
            matrix[positions] = merged
            ranks[positions - 1] = self.ranks[self._find(matrix[positions - 1], merged)]
            ranks[positions] = self.ranks[self._find(merged, matrix[positions + 1])]
        return merged_lengths

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one segment of any length using a heap and a linked list."""
        symbols.append(_GAP)
        next_index = list(range(1, len(symbols) + 1))
        prev_index = list(range(-1, len(symbols) - 1))
        heap, merge_cache = [], {}

        def push_candidate(left: int, right: int) -> None:
            pair = symbols[left] << 32 | symbols[right]
            if pair not in merge_cache:
                index = self.pairs.get_loc(pair) if pair in self.pairs else None
                merge_cache[pair] = index is not None and (
                    int(self.ranks[index]),
                    int(self.results[index]),
                )
            if merge_cache[pair]:
                heapq.heappush(heap, (merge_cache[pair][0], left, pair))

        for left in range(len(symbols) - 2):
            push_candidate(left, left + 1)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = next_index[left]
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = merge_cache[pair][1], _GAP
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left], left)
                push_candidate(left, next_index[left])
        return [symbol for symbol in symbols if symbol != _GAP]


def _hash_code_point_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash pairs of code points. Collisions only make segments longer than necessary."""
    return (left * 1021 + right) & (_NEIGHBOUR_SLOTS - 1)
