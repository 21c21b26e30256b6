"""Shingle sets and their parity sketches.

In a parity sketch, each shingle flips the bit indexed by its hash. Shingles shared by two sets
cancel out, so the Hamming distance between two sketches is at most the size of the symmetric
difference. The bound still holds when a sketch is XOR-folded to fewer bits.

The full sketch has 2**64 bits and is never materialized. It is used in two forms: split into
*parts*, each with an XOR digest, to generate candidates; and folded to a few bits per shingle, to
prune them.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from corpuslake.llm import arrays
from corpuslake.llm.texts import Texts

# The low bits of a part's signature hold its size band.
BAND_MASK = 63

_BAND_RATIO = 1.5
_PART_COUNT_FACTOR = 1.25
_BITS_PER_DIFFERENCE = 8


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the per-text offsets."""
    words = texts.lowered().words()
    lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    padded_offsets = arrays.lengths_to_offsets(lengths)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    windows = arrays.rolling_hashes(padded, width)
    shingles = arrays.mix64(
        windows[arrays.valid_window_mask(padded_offsets, width)[: len(windows)]]
    )
    offsets = arrays.lengths_to_offsets(np.maximum(lengths - width + 1, 0))
    arrays.sort_rows(shingles, offsets)
    distinct_mask = arrays.run_start_mask(shingles, arrays.offsets_to_row_ids(offsets))
    return shingles[distinct_mask], arrays.lengths_to_offsets(distinct_mask)[offsets]


def fold_sketch(sketch: bytes, size: int) -> np.ndarray:
    """XOR-fold a sketch to ``size`` bytes and return it as 64-bit words."""
    return np.bitwise_xor.reduce(
        np.frombuffer(sketch, np.uint64).reshape(-1, size // 8)
    )


@dataclass(frozen=True)
class SketchScheme:
    """Sketching scheme for ``width``-word shingle sets at a minimum Jaccard similarity."""

    width: int
    threshold: Fraction

    @cached_property
    def band_limits(self) -> list[int]:
        """The maximum set size of each band."""
        limits = [4]
        while limits[-1] < 2**32:
            limits.append(math.ceil(limits[-1] * _BAND_RATIO))
        return limits

    @cached_property
    def band_parts(self) -> list[int]:
        """The number of sketch parts per band, large enough that similar sets match in one."""
        return [
            math.ceil(_PART_COUNT_FACTOR * (self.slack(limit) + 1))
            for limit in self.band_limits
        ]

    def slack(self, size):
        """Return the maximum symmetric difference between a set of this size and a similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // numerator

    def allows(self, difference, size, other_size):
        """Return whether sets with these sizes and this symmetric difference meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return difference * (denominator + numerator) <= (size + other_size) * (
            denominator - numerator
        )

    def sketches(self, shingles: np.ndarray, offsets: np.ndarray) -> Texts:
        """Build each set's folded sketch. Sizes are powers of two to allow further folding."""
        min_bits = np.maximum(_BITS_PER_DIFFERENCE * self.slack(np.diff(offsets)), 64)
        widths = 1 << np.ceil(np.log2(min_bits)).astype(np.int64)
        starts = arrays.lengths_to_offsets(widths)
        row_ids = arrays.offsets_to_row_ids(offsets)
        bits = starts[row_ids] + (shingles.view(np.int64) & (widths[row_ids] - 1))
        return Texts(
            np.packbits(np.bincount(bits, minlength=starts[-1]) & 1), starts // 8
        )

    def signatures(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash of every part of each text's sketch, and the row index of each hash.

        Two sets are compared in the smaller set's band, so each set is partitioned once for its
        own band and once for each lower band that could contain a similar set.
        """
        shingles, offsets = shingle_sets(texts, self.width)
        sizes = np.diff(offsets)
        numerator, denominator = self.threshold.as_integer_ratio()
        min_bands = np.searchsorted(
            self.band_limits, -(-sizes * numerator // denominator)
        )
        band_counts = (np.searchsorted(self.band_limits, sizes) - min_bands + 1) * (
            sizes > 0
        )
        row_ids = np.repeat(np.arange(len(texts)), band_counts)
        bands = arrays.concat_ranges(min_bands, band_counts)
        part_counts = np.array(self.band_parts)[bands]
        part_offsets = arrays.lengths_to_offsets(part_counts)

        bits = shingles[arrays.concat_ranges(offsets[row_ids], sizes[row_ids])]
        part_ids = (bits >> 33).view(np.int64) * np.repeat(
            part_counts, sizes[row_ids]
        ) >> 31
        digests = np.zeros(part_offsets[-1], np.uint64)
        np.bitwise_xor.at(
            digests, part_ids + np.repeat(part_offsets[:-1], sizes[row_ids]), bits
        )
        hashes = arrays.mix64(
            arrays.salt_hashes(digests, arrays.concat_ranges(1, part_counts))
        ).view(np.int64)
        banded_hashes = hashes & ~BAND_MASK | np.repeat(bands, part_counts)
        return banded_hashes.view(np.uint64), np.repeat(row_ids, part_counts)
