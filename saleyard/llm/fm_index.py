"""An FM-index over one shard's symbol sequence, built and queried within a task.

Based on Ferragina and Manzini, "Opportunistic data structures with applications", 2000. All
operations are vectorized, so a benchmark's phrases are searched as a batch.
"""

import numpy as np

from saleyard.llm.texts import concat_ranges


class BitVector:
    """A packed bit vector with cumulative popcounts for constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = np.r_[
            0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        ]

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        word_idx = positions >> 6
        shifted = self._words[word_idx] >> (positions & 63).astype(np.uint64)
        return (shifted & 1).astype(bool), self._before[
            word_idx + 1
        ] - np.bitwise_count(shifted)


class WaveletTree:
    """A balanced wavelet tree that stores each level in a single bit vector.

    It branches on the least significant bit first and places all left children before all right
    children, so the leaves are sorted by symbol.
    """

    def __init__(self, symbols: np.ndarray, n_bits: int):
        self._levels = []
        for shift in range(n_bits):
            is_right = symbols & (1 << shift) != 0
            left_symbols = symbols.compress(~is_right)
            self._levels.append((BitVector(is_right), len(left_symbols)))
            symbols = np.concatenate([left_symbols, symbols.compress(is_right)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping).

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for shift, (bits, n_left) in enumerate(self._levels):
            stored_bits, n_ones = bits.probe(positions)
            positions = np.where(
                stored_bits if symbols is None else symbols >> shift & 1,
                n_left + n_ones,
                positions - n_ones,
            )
        return positions


class FmIndex:
    """A phrase index over symbols from 1 to ``n_symbols - 1``. The input sequence is not stored."""

    def __init__(self, symbols: np.ndarray, n_symbols: int, sample_rate: int):
        terminated = np.append(symbols, 0).astype(np.min_scalar_type(n_symbols))
        n_bits = n_symbols.bit_length()
        suffixes = suffix_array(terminated, n_bits)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(terminated)
        self._preceding = WaveletTree(terminated[suffixes - 1], n_bits)
        self._sampled = BitVector(is_sampled)
        self._positions = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start offset of each match. Phrases are zero-padded rows."""
        ranges = np.tile([0, self._size], (len(phrases), 1))
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((symbols > 0) & (ranges[:, 0] < ranges[:, 1]))
            ranges[active] = self._preceding.sorted_rank(
                ranges[active], symbols[active, None]
            )
        counts = ranges[:, 1] - ranges[:, 0]
        rows = concat_ranges(ranges[:, 0], counts)
        return np.repeat(np.arange(len(phrases)), counts), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to offsets by following the LF mapping to a sampled row."""
        starts = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled, sample_idx = self._sampled.probe(rows)
            starts[pending[is_sampled]] += self._positions[sample_idx[is_sampled]]
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            starts[pending] += 1
        return starts


def suffix_array(symbols: np.ndarray, n_bits: int) -> np.ndarray:
    """Build the suffix array of a sequence terminated by a unique 0 sentinel.

    Uses prefix doubling. The first pass sorts by as many symbols as fit in an int64 key. Each later
    pass doubles the prefix length and re-sorts only the suffixes that are still tied.
    """
    size, prefix_len = len(symbols), 63 // n_bits
    padded = np.pad(symbols, (0, prefix_len))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= n_bits
        keys |= padded[offset : offset + size]
    suffixes = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = tied = np.arange(size)
    while len(tied):
        sort_idx = np.argsort(keys)
        keys, tied = keys[sort_idx], tied[sort_idx]
        is_boundary = np.r_[True, keys[1:] != keys[:-1], True]
        suffixes[rows], ranks[tied] = tied, np.maximum.accumulate(
            rows * is_boundary[:-1]
        )
        unresolved = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, tied = rows[unresolved], tied[unresolved]
        keys = ranks[tied] * size + ranks[tied + prefix_len]
        prefix_len = 2 * prefix_len
    return suffixes
