"""Structural text statistics shared by the quality rules and the classifier."""

from functools import cached_property

import numpy as np

from corpuslake.llm import arrays
from corpuslake.llm.texts import NEWLINE, Texts, Tokens, is_byte_in

# Characters typical of markup, tables and spam.
SYMBOLS = b"#*$%&|<>"

_REPEAT_WINDOW = 8


class TextStats:
    """Per-text counts for a chunk. Words, lines and n-grams are compared by 64-bit hash."""

    def __init__(self, texts: Texts):
        self.texts = texts
        self.words = texts.words()

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask``."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.texts.offsets))

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask``."""
        return arrays.row_sums(mask, self.words.offsets)

    def word_chars(self) -> np.ndarray:
        """Count the code points in words."""
        word_bytes = arrays.row_sums(
            self.words.ends - self.words.starts, self.words.offsets
        )
        return word_bytes - self.count_bytes(self.texts.data & 0xC0 == 0x80)

    def characters(self, chars: bytes) -> np.ndarray:
        """Count the occurrences of the given ASCII characters."""
        return self.count_bytes(is_byte_in(self.texts.data, chars))

    def duplicate_lines(self) -> np.ndarray:
        """Count the non-blank lines that duplicate an earlier line."""
        start, stop = np.searchsorted(
            self.words.starts, [self.lines.starts, self.lines.ends]
        )
        offsets = arrays.lengths_to_offsets(stop > start)[self.lines.offsets]
        return np.diff(offsets) - _count_distinct(
            self.lines.hashes()[stop > start], offsets
        )

    def distinct_words(self) -> np.ndarray:
        """Count the distinct words."""
        return _count_distinct(self._hashes.copy(), self.words.offsets)

    def doubled_words(self) -> np.ndarray:
        """Count the words that equal the preceding word."""
        return self.count_words(~arrays.run_start_mask(self._hashes, self._owners))

    def repeated_words(self) -> np.ndarray:
        """Count the words covered by 8-grams repeated in a text, including first occurrences."""
        starts = np.flatnonzero(
            arrays.valid_window_mask(self.words.offsets, _REPEAT_WINDOW)
        )
        window_hashes = arrays.rolling_hashes(self._hashes, _REPEAT_WINDOW)[starts]
        keys = arrays.salt_hashes(window_hashes, self._owners[starts])
        order = np.argsort(keys)
        is_run_start = arrays.run_start_mask(keys[order])
        starts = starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
        row_ids, starts, ends = arrays.merge_spans(
            self._owners[starts], starts, starts + _REPEAT_WINDOW
        )
        return np.bincount(row_ids, ends - starts, len(self.texts)).astype(np.int64)

    @cached_property
    def lines(self) -> Tokens:
        """The non-empty lines of each text."""
        return self.texts.runs(self.texts.data != NEWLINE)

    @cached_property
    def _hashes(self) -> np.ndarray:
        return self.words.hashes()

    @cached_property
    def _owners(self) -> np.ndarray:
        return arrays.offsets_to_row_ids(self.words.offsets)


def _count_distinct(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    arrays.sort_rows(hashes, offsets)
    return arrays.row_sums(
        arrays.run_start_mask(hashes, arrays.offsets_to_row_ids(offsets)), offsets
    )
