"""An FM-index (Ferragina and Manzini, 2000) with vectorised batch search."""

import numpy as np

from corpuslake.llm import arrays
from corpuslake.llm.suffix_array import build_suffix_array

_LOW_BIT_MASKS = np.array([2**count - 1 for count in range(64)], np.uint64)


class BitVector:
    """A packed bit vector with cumulative popcounts per 64-bit word, for constant-time rank."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        self._ones_before = arrays.lengths_to_offsets(
            np.bitwise_count(self._words).astype(np.int64)
        )
        self.zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self._words.view(np.int64)[positions >> 6] >> (positions & 63)) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_indices = positions >> 6
        rank_in_word = np.bitwise_count(
            self._words[word_indices] & _LOW_BIT_MASKS[positions & 63]
        )
        return self._ones_before[word_indices] + rank_in_word


class WaveletTree:
    """Rank queries over a symbol sequence, with one bit vector per level (a wavelet matrix)."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range(max(1, (alphabet_size - 1).bit_length())):
            is_set = symbols & (1 << level) != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        # Track the start offset of the symbol's node alongside the position at each level.
        positions = np.stack([positions, np.zeros_like(positions)])
        for level, bits in enumerate(self._levels):
            positions = self._descend(bits, positions, symbols & (1 << level) != 0)
        return positions[0] - positions[1]

    def symbols_with_ranks(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros_like(positions)
        positions = np.stack([positions, symbols])
        for level, bits in enumerate(self._levels):
            go_right = bits.at(positions[0])
            symbols |= go_right.astype(np.int64) << level
            positions = self._descend(bits, positions, go_right)
        return symbols, positions[0] - positions[1]

    @staticmethod
    def _descend(
        bits: BitVector, positions: np.ndarray, go_right: np.ndarray
    ) -> np.ndarray:
        ranks = bits.rank(positions)
        return np.where(go_right, bits.zeros + ranks, positions - ranks)


class FMIndex:
    """An index over positive symbols that stores neither the text nor its full suffix array."""

    def __init__(self, symbols: np.ndarray, sample_interval: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        self._first_row = arrays.lengths_to_offsets(np.bincount(text))
        self._transform = WaveletTree(text[suffixes - 1], len(self._first_row) - 1)
        is_sampled = suffixes % sample_interval == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's first suffix array row and match count, using backward search.

        Each pattern is a row of symbols from the text's alphabet, right-padded with zeros.
        """
        bounds = np.zeros((2, len(patterns)), np.int64)
        bounds[1] = self._first_row[-1]
        for column in patterns.T[::-1]:
            active = np.flatnonzero((column > 0) & (bounds[0] < bounds[1]))
            symbols = column[active]
            ranks = self._transform.rank(symbols, bounds[:, active])
            bounds[:, active] = self._first_row[symbols] + ranks
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by LF-mapping back to a sampled row."""
        positions = np.zeros_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.symbols_with_ranks(rows[~is_sampled])
            rows = self._first_row[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
