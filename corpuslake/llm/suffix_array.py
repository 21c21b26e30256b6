"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from corpuslake.llm import arrays

_SLAB_SUFFIXES = 1 << 16


def build_suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Build the suffix array of a sequence of non-negative integers.

    If ``depth`` is given, the order is only guaranteed for the first ``depth`` symbols.

    Suffixes are first bucketed by their leading q symbols. Each has a *bucket pointer*, the last
    position of its bucket in the array. A bucket with a common prefix of length ``d`` is sorted by
    the pointers of the suffixes at offset ``d``, and its sub-buckets are refined until all are
    sorted. Buckets are processed in batches (slabs) and pointers are updated immediately, so each
    batch reuses the work of earlier ones.
    """
    size = len(symbols)
    depth = size if depth is None else depth
    qgrams, qgram_length = _pack_qgram_prefixes(symbols)
    qgrams, order = arrays.sort_with_indices(qgrams)
    bounds = arrays.run_offsets(qgrams)
    counts = np.diff(bounds)

    # Pointers are 1-based, reserving 0 for the empty suffix. ``shared`` holds each bucket's known
    # common prefix length and is indexed by pointer.
    pointers = np.zeros(size + 1, np.int32)
    pointers[order] = np.repeat(bounds[1:], counts)
    shared = np.full(size + 1, qgram_length, np.int32)

    unsorted = np.flatnonzero((counts > 1) & (qgram_length < depth))
    for batch in arrays.slices_by_size(counts[unsorted], _SLAB_SUFFIXES):
        positions = arrays.concat_ranges(
            bounds[unsorted[batch]], counts[unsorted[batch]]
        )
        while len(positions):
            positions = _refine_buckets(positions, order, pointers, shared, depth)
    return order


def _pack_qgram_prefixes(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack each suffix's first q symbols into one integer, and return the integers and q.

    Uses the largest q that still allows a fast sort.
    """
    size = len(symbols)
    bits = (int(symbols.max(initial=0)) + 1).bit_length()
    length = max(1, (63 - size.bit_length()) // bits)
    padded = np.zeros(size + length, np.int64)
    np.add(symbols, 1, out=padded[:size], dtype=np.int64)
    qgrams = padded[:size].copy()
    for offset in range(1, length):
        qgrams <<= bits
        qgrams |= padded[offset : offset + size]
    return qgrams, length


def _refine_buckets(
    positions: np.ndarray,
    order: np.ndarray,
    pointers: np.ndarray,
    shared: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Refine the buckets at ``positions`` once, in place, and return the unsorted positions."""
    suffixes = order[positions]
    buckets = pointers[suffixes]
    prefix_lengths = shared[buckets]
    offset_pointers = pointers[suffixes + prefix_lengths]
    keys = np.cumsum(arrays.run_start_mask(buckets)) * len(pointers) + offset_pointers
    keys, permutation = arrays.sort_with_indices(keys)
    order[positions] = suffixes = suffixes[permutation]

    bounds = arrays.run_offsets(keys)
    counts = np.diff(bounds)
    last_indices = bounds[1:] - 1
    new_pointers = positions[last_indices] + 1
    new_lengths = (
        prefix_lengths[last_indices]
        + shared[offset_pointers[permutation[last_indices]]]
    )
    pointers[suffixes] = np.repeat(new_pointers, counts)
    shared[new_pointers] = np.minimum(new_lengths, depth)
    return positions[np.repeat((counts > 1) & (new_lengths < depth), counts)]
