"""An FM-index over a sequence of integer symbols, with vectorized multi-pattern search."""

import numpy as np

from cohortcast.llm.ragged import lengths_to_offsets, run_offsets, spread

# Suffix array sampling interval. Unsampled positions are recovered by LF-mapping back to a sampled one.
SAMPLE_STEP = 16


class FMIndex:
    """FM-index of a sequence, which must end in a unique sentinel symbol 0. Rows are the suffixes in sorted order."""

    def __init__(self, symbols: np.ndarray):
        suffixes = suffix_array(symbols)
        self.transform = WaveletTree(symbols[suffixes - 1])
        self.first_rows = lengths_to_offsets(np.bincount(symbols))
        is_sampled = suffixes % SAMPLE_STEP == 0
        self.sampled = RankBitVector(is_sampled)
        self.positions = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run a backward search for the patterns ``symbols[start:start + length]``. Negative symbols never match.

        Returns the indices of the matching patterns, with the first row and row count of each.
        """
        start_rows = np.zeros(len(starts), np.int64)
        end_rows = np.full(len(starts), self.first_rows[-1])
        for n_matched in range(lengths.max(initial=0)):
            active = np.flatnonzero((start_rows < end_rows) & (lengths > n_matched))
            next_symbols = symbols[starts[active] + lengths[active] - 1 - n_matched]
            end_rows[active[next_symbols < 0]] = 0
            active = active[next_symbols >= 0]
            next_symbols = next_symbols[next_symbols >= 0]
            rows = np.stack([start_rows[active], end_rows[active]])
            start_rows[active], end_rows[active] = self.first_rows[
                next_symbols
            ] + self.transform.rank(next_symbols, rows)
        matched = np.flatnonzero(start_rows < end_rows)
        return matched, start_rows[matched], (end_rows - start_rows)[matched]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix in the sequence."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_STEP):
            is_sampled = self.sampled.get(rows)
            positions[pending[is_sampled]] = (
                self.positions[self.sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            symbols, ranks = self.transform.read(rows[~is_sampled])
            rows = self.first_rows[symbols] + ranks
        return positions


class WaveletTree:
    """Wavelet tree with one level per symbol bit. The nodes of a level share one bit vector, 0-branches first."""

    def __init__(self, symbols: np.ndarray):
        alphabet = np.arange(symbols.max() + 1)
        self.levels = []
        for bit in reversed(range(int(alphabet[-1]).bit_length())):
            is_one = symbols & (1 << bit) != 0
            zeros = symbols.compress(~is_one)
            ones = symbols.compress(is_one)
            self.levels.append((1 << bit, RankBitVector(is_one), len(zeros)))
            symbols = np.concatenate([zeros, ones])
        leaf_offsets = run_offsets(symbols)[:-1]
        self.leaf_starts = np.zeros(len(alphabet), np.int64)
        self.leaf_starts[symbols[leaf_offsets]] = leaf_offsets

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position. Every symbol must occur in the sequence."""
        for mask, bits, n_zeros in self.levels:
            n_ones = bits.rank(positions)
            positions = np.where(symbols & mask, n_zeros + n_ones, positions - n_ones)
        return positions - self.leaf_starts[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and its rank at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for mask, bits, n_zeros in self.levels:
            is_one = bits.get(positions)
            n_ones = bits.rank(positions)
            positions = np.where(is_one, n_zeros + n_ones, positions - n_ones)
            symbols += is_one * mask
        return symbols, positions - self.leaf_starts[symbols]


class RankBitVector:
    """Packed bit vector that stores the cumulative popcount before each 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        self.words = np.zeros(len(bits) // 64 + 1, "<i8")
        packed = np.packbits(bits, bitorder="little")
        self.words.view(np.uint8)[: len(packed)] = packed
        self.earlier = lengths_to_offsets(np.bitwise_count(self.words.view(np.uint64)))

    def get(self, positions: np.ndarray) -> np.ndarray:
        return self.words[positions >> 6] >> (positions & 63) & 1 != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        lower_bits = self.words[positions >> 6] & ~(-1 << (positions & 63))
        return self.earlier[positions >> 6] + np.bitwise_count(
            lower_bits.view(np.uint64)
        )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    ranks = symbols.astype(np.int64)
    suffixes = np.arange(len(symbols))
    tied_rows, prefix_length = suffixes.copy(), 1
    while len(tied_rows):
        tied_suffixes = suffixes[tied_rows]
        keys = ranks[tied_suffixes] << 32 | ranks.take(
            tied_suffixes + prefix_length, mode="clip"
        )
        order = keys.argsort()
        suffixes[tied_rows] = tied_suffixes = tied_suffixes[order]
        group_bounds = run_offsets(keys[order])
        starts = tied_rows[group_bounds[:-1]]
        sizes = np.diff(group_bounds)
        ranks[tied_suffixes] = np.repeat(starts, sizes)
        tied_rows = spread(starts[sizes > 1], sizes[sizes > 1])
        prefix_length = 2 * prefix_length
    return suffixes
