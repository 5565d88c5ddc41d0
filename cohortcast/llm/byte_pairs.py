"""Byte-level BPE using dynamic programming over word prefixes.

Dropping the last token of a word's encoding gives the encoding of the remaining prefix. Each prefix is therefore
represented by its last token, and its token count is one more than that of the prefix before that token.

The last token starts as the final byte and is extended by merging leftwards. The prefix to its left is already
encoded, and that prefix's last token has a known merge history: its final byte, then successively longer suffixes.
The current token merges with the shortest of these suffixes whose merge with it ranks before the merge that
consumed that suffix.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd

from cohortcast.llm.texts import Texts

_N_BYTES = 256
_NO_MERGE = np.iinfo(np.int64).max

# With fewer remaining words than this, a vectorized step is slower than a plain loop.
_SMALL_BATCH_WORDS = 128


class BytePairEncoder:
    """Byte-level BPE encoder. Token ids are assigned to the 256 bytes first, then to each merge in rank order."""

    def __init__(self, merges: Iterable[Sequence[str]]):
        token_ids = {
            character: byte for byte, character in enumerate(_bytes_to_unicode())
        }
        pairs = []
        for left, right in merges:
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                raise ValueError(
                    f"Every merge must make a new token of two earlier ones, unlike {left!r} {right!r}"
                )
            pairs.append(token_ids[left] << 32 | token_ids[right])
            token_ids[left + right] = len(token_ids)
        self.merged = dict(zip(pairs, range(_N_BYTES, len(token_ids))))
        self.pairs = pd.Index(pairs, dtype=np.int64)
        self.right_parts = np.concatenate(
            [np.full(_N_BYTES, -1), self.pairs.to_numpy() & 0xFFFFFFFF]
        )
        self.sizes = np.array([len(token) for token in token_ids])

    def prefix_counts(self, words: Texts) -> np.ndarray:
        """Return the token count of the word prefix ending at each byte."""
        last_tokens = words.octets.astype(np.int64)
        counts = np.ones(len(words.data), np.int32)
        starts = words.bounds[:-1]
        ends = words.bounds[1:]
        offset = 1
        while True:
            is_active = starts + offset < ends
            starts, ends = starts[is_active], ends[is_active]
            if len(starts) < _SMALL_BATCH_WORDS:
                break
            self._extend_all(last_tokens, counts, starts, starts + offset)
            offset += 1
        for start, end in zip(starts, ends):
            self._finish(
                memoryview(last_tokens[start:end]),
                memoryview(counts[start:end]),
                offset,
            )
        return counts

    def _extend_all(
        self,
        last_tokens: np.ndarray,
        counts: np.ndarray,
        starts: np.ndarray,
        positions: np.ndarray,
    ) -> None:
        """Update ``last_tokens`` and ``counts`` in place for the prefixes ending at ``positions``, one per word."""
        while len(positions):
            prev_positions = positions - self.sizes[last_tokens[positions]]
            in_word = prev_positions >= starts
            counts[positions] = np.where(in_word, counts[prev_positions] + 1, 1)
            positions = positions[in_word]
            starts = starts[in_word]
            prev_positions = prev_positions[in_word]
            merged = self._absorb(last_tokens[prev_positions], last_tokens[positions])
            merged_indices = np.flatnonzero(merged >= 0)
            positions = positions[merged_indices]
            starts = starts[merged_indices]
            last_tokens[positions] = merged[merged_indices]

    def _absorb(self, left_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Merge each token with its left token or a suffix of it. Return the new ids, or -1 where no merge applies."""
        pair_codes, pairs = pd.factorize(left_tokens << 32 | tokens)
        left_tokens = pairs >> 32
        tokens = pairs & 0xFFFFFFFF
        merged = np.full(len(pairs), -1)
        rows = np.arange(len(pairs))
        rank_limits = _NO_MERGE
        while len(rows):
            candidates = self.pairs.get_indexer(left_tokens << 32 | tokens) + _N_BYTES
            can_merge = (candidates >= _N_BYTES) & (candidates < rank_limits)
            merged[rows[can_merge]] = candidates[can_merge]
            splittable = np.flatnonzero(left_tokens >= _N_BYTES)
            rows = rows[splittable]
            tokens = tokens[splittable]
            rank_limits = left_tokens[splittable]
            left_tokens = self.right_parts[rank_limits]
        return merged[pair_codes]

    def _finish(self, last_tokens: memoryview, counts: memoryview, offset: int) -> None:
        """Encode the remaining prefixes of a single word from ``offset``, using a scalar loop."""
        sizes = memoryview(self.sizes)
        right_parts = memoryview(self.right_parts)
        for position in range(offset, len(last_tokens)):
            prev_position = position - 1
            while prev_position >= 0:
                token = last_tokens[position]
                left_token = last_tokens[prev_position]
                rank_limit = _NO_MERGE
                while left_token >= 0:
                    candidate = self.merged.get(left_token << 32 | token, _NO_MERGE)
                    if candidate < rank_limit:
                        last_tokens[position] = candidate
                    left_token, rank_limit = right_parts[left_token], left_token
                if last_tokens[position] == token:
                    break
                prev_position = position - sizes[last_tokens[position]]
            counts[position] = counts[prev_position] + 1 if prev_position >= 0 else 1


def _bytes_to_unicode() -> list[str]:
    """Map bytes to their characters in vocabulary files: Latin-1 for visible bytes, U+0100 onwards for the rest."""
    fallback_code_points = iter(range(_N_BYTES, 2 * _N_BYTES))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_code_points)
        )
        for byte in range(_N_BYTES)
    ]
