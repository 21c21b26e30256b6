"""Texts stored in one contiguous byte array for vectorized tokenization and hashing."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from corpuslake.llm.arrays import (
    span_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    salt_hashes,
)

# Regex for Spark and DuckDB that matches the same words as :meth:`Texts.words`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SPACE, NEWLINE = ord(" "), ord("\n")
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_byte_in(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a mask of the bytes that are in a small set of ``values``."""
    mask = data == values[0]
    for value in values[1:]:
        mask |= data == value
    return mask


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == SPACE) | between(data, "\t", "\r")


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Build from an Arrow string or binary array. Nulls become empty texts."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> Self:
        """Return the texts with only ASCII letters lowercased."""
        is_upper = between(self.data, "A", "Z").view(np.uint8)
        return Texts(self.data + is_upper * np.uint8(32), self.offsets)

    def single_spaced(self) -> Self:
        """Normalize whitespace by joining each text's words with single spaces."""
        return self.words().joined()

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Extract byte ranges of ``data`` as separate texts."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def words(self) -> "Tokens":
        """Split each text on ASCII whitespace."""
        return self.runs(~is_whitespace(self.data))

    def runs(self, mask: np.ndarray) -> "Tokens":
        """Return the maximal runs of bytes selected by ``mask`` within each text."""
        is_start, is_end = mask.copy(), mask.copy()
        is_start[1:] &= ~mask[:-1]
        is_end[:-1] &= ~mask[1:]
        non_empty = self.sizes > 0
        first_pos = self.offsets[:-1][non_empty]
        last_pos = self.offsets[1:][non_empty] - 1
        is_start[first_pos], is_end[last_pos] = mask[first_pos], mask[last_pos]
        starts = np.flatnonzero(is_start)
        ends = np.flatnonzero(is_end) + 1
        return Tokens(
            self.data, mask, starts, ends, np.searchsorted(starts, self.offsets)
        )


@dataclass(frozen=True)
class Tokens:
    """Byte spans, such as words. Text ``i`` has tokens ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token's full content, deterministic across processes."""
        windows = uint64_windows(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            salt_hashes(
                windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
            )
        )
        long_tokens = np.flatnonzero(lengths > 8)
        if len(long_tokens):
            n_blocks = (lengths[long_tokens] - 1) // 8
            indices = np.repeat(long_tokens, n_blocks)
            byte_offsets = 8 * concat_ranges(1, n_blocks)
            mask = _LOW_BYTE_MASKS[np.minimum(lengths[indices] - byte_offsets, 8)]
            block_hashes = mix64(
                salt_hashes(
                    windows[self.starts[indices] + byte_offsets] & mask, -byte_offsets
                )
            )
            hashes[long_tokens] = mix64(
                hashes[long_tokens]
                + np.add.reduceat(block_hashes, lengths_to_offsets(n_blocks)[:-1])
            )
        return hashes

    def to_arrow(self) -> pa.Array:
        """Return the tokens as an Arrow binary array."""
        return Texts(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        ).to_arrow()

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the tokens and return their indices and the vocabulary."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def joined(self, keep: np.ndarray | None = None) -> Texts:
        """Join each text's tokens with single spaces, optionally filtered by the ``keep`` mask."""
        starts = self.starts
        ends = self.ends
        offsets = self.offsets
        byte_mask = self.inside.copy()
        if keep is not None:
            byte_mask &= ~span_mask(len(byte_mask), starts[~keep], ends[~keep])
            starts = starts[keep]
            ends = ends[keep]
            offsets = lengths_to_offsets(keep)[offsets]
        # Reuse the byte before each token as the separator, except for a text's first token.
        needs_space = np.ones(len(starts) + 1, bool)
        needs_space[offsets] = False
        space_positions = starts[needs_space[:-1]] - 1
        data = self.data.copy()
        byte_mask[space_positions], data[space_positions] = True, SPACE
        return Texts(
            data[byte_mask],
            lengths_to_offsets(ends - starts + needs_space[:-1])[offsets],
        )
