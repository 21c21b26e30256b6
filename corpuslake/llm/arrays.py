"""NumPy utilities for hashing, runs of equal values and ragged arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Salt hashes with small integers, so equal hashes stay equal only if their salts match."""
    return hashes + salts.astype(np.uint64) * GOLDEN_RATIO_64


def rolling_hashes(symbols: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """Compute a polynomial hash of each window of ``width`` well-mixed symbols ``stride`` apart."""
    if len(symbols) <= (width - 1) * stride:
        return symbols[:0]
    hashes, current_width = symbols, 1
    for bit in f"{width:b}"[1:]:
        hashes = _concat_hashes(hashes, hashes[current_width * stride :], current_width)
        current_width *= 2
        if bit == "1":
            hashes = _concat_hashes(hashes, symbols[current_width * stride :], 1)
            current_width += 1
    return hashes


def _concat_hashes(
    prefix_hashes: np.ndarray, suffix_hashes: np.ndarray, suffix_width: int
) -> np.ndarray:
    combined = prefix_hashes[: len(suffix_hashes)] * np.uint64(
        pow(int(GOLDEN_RATIO_64), suffix_width, 2**64)
    )
    combined += suffix_hashes
    return combined


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row id of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_to_row_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row ids of the given flat positions in a ragged array."""
    return np.searchsorted(offsets, positions, "right") - 1


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    result = np.repeat(starts - offsets[:-1], lengths)
    result += np.arange(offsets[-1])
    return result


def valid_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the positions where a window can start without crossing a row boundary."""
    mask = np.ones(offsets[-1], bool)
    tail_lengths = np.minimum(np.diff(offsets), width - 1)
    mask[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return mask


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal keys."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal keys."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative integers; return the sorted keys and their original indices.

    When a key and its index fit in one machine word, sorting the packed words is several times
    faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = np.left_shift(keys, index_bits, dtype=np.int64)
    packed |= np.arange(len(keys))
    packed.sort()
    order = packed & ((1 << index_bits) - 1)
    packed >>= index_bits
    return packed, order


def sort_rows(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort each row of a ragged array in place."""
    bounds = offsets.tolist()
    for start, end in zip(bounds, bounds[1:], strict=False):
        values[start:end].sort()


def merge_spans(
    row_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent half-open spans; sort them by row and start."""
    if not len(row_ids):
        return row_ids, starts, ends
    row_offsets = row_ids.astype(np.int64) * (int(ends.max()) + 1)
    sorted_starts, order = sort_with_indices(row_offsets + starts)
    running_max_end = np.maximum.accumulate((row_offsets + ends)[order])
    group_starts = np.flatnonzero(
        np.append(True, sorted_starts[1:] > running_max_end[:-1])
    )
    return (
        row_ids[order[group_starts]],
        starts[order[group_starts]],
        np.maximum.reduceat(ends[order], group_starts),
    )


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by the spans, which must be sorted and disjoint."""
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(positions_to_row_ids(offsets, offsets[start] + limit)), start + 1
        )
        yield slice(start, stop)
        start = stop


def to_list_array(
    values: pa.Array | np.ndarray, row_ids: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group values into one Arrow list per row. The values must be sorted by row id."""
    offsets = lengths_to_offsets(np.bincount(row_ids, minlength=row_count))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(list_array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten an Arrow list array into values and their row ids. Null lists are treated as empty."""
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten(), np.repeat(np.arange(len(list_array)), lengths)
