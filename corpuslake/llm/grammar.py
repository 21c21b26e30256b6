"""Re-Pair grammar compression (Larsson and Moffat, 2000) of a sequence of token ids."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from corpuslake.llm import arrays

# Stop compressing once a pass shortens the sequence by less than this fraction.
_MIN_GAIN = 0.02


@dataclass(frozen=True)
class Grammar:
    """A compressed symbol sequence and the production rules that expand it.

    The lowest symbols map to the token ids in ``terminals``. The rest are nonterminals: each has a
    pair of earlier symbols in ``rules`` and its fully expanded length in ``rule_lengths``.
    """

    terminals: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(len(self.terminals), np.int64), self.rule_lengths]
        )

    @cached_property
    def _offsets(self) -> np.ndarray:
        return arrays.lengths_to_offsets(self._lengths.take(self.sequence))

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that cover them."""
        first = arrays.positions_to_row_ids(self._offsets, start)
        last = np.searchsorted(self._offsets, stop)
        base_offset = self._offsets[first]
        n_terminals = len(self.terminals)
        left_symbols, right_symbols = np.ascontiguousarray(self.rules.T, np.int64)
        expanded = np.empty(self._offsets[last] - base_offset, np.int64)
        positions = self._offsets[first:last] - base_offset
        symbols = self.sequence[first:last]
        while len(positions):
            expanded[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= n_terminals)
            positions = positions[nonterminals]
            rule_ids = symbols[nonterminals].astype(np.int64) - n_terminals
            left = left_symbols[rule_ids]
            positions = np.concatenate([positions, positions + self._lengths[left]])
            symbols = np.concatenate([left, right_symbols[rule_ids]])
        return self.terminals[expanded[start - base_offset : stop - base_offset]]


def compress(token_ids: np.ndarray, min_count: int = 4) -> Grammar:
    """Repeatedly replace pairs that occur at least ``min_count`` times with new symbols.

    Standard Re-Pair replaces the most frequent pair first. Here each pass batches many such steps,
    replacing every occurrence of a pair that is more frequent than both pairs overlapping it.
    """
    is_present = np.bincount(token_ids) > 0
    terminals = np.flatnonzero(is_present)
    sequence = (np.cumsum(is_present, dtype=np.int32) - 1).take(token_ids)
    rules = np.empty((0, 2), np.int64)
    lengths = np.ones(len(terminals), np.int64)
    while len(sequence) > 1:
        n_symbols = len(lengths)
        pairs, positions, pair_ids = _select_frequent_pairs(
            sequence, n_symbols, min_count
        )

        # Reuse the symbol of any pair that already has a rule from an earlier pass.
        symbols = np.full(len(pairs), -1)
        _, existing, rule_ids = np.intersect1d(
            pairs, rules @ [n_symbols, 1], True, return_indices=True
        )
        symbols[existing] = len(terminals) + rule_ids
        is_new = (symbols < 0) & (np.bincount(pair_ids, minlength=len(pairs)) > 1)
        symbols[is_new] = n_symbols + np.arange(is_new.sum())
        new_rules = np.column_stack(np.divmod(pairs[is_new], n_symbols))
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])

        replacements = symbols[pair_ids]
        positions = positions[replacements >= 0]
        sequence[positions] = replacements[replacements >= 0]
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        if len(positions) < _MIN_GAIN * len(keep_mask):
            break
    return Grammar(terminals, rules, lengths[len(terminals) :], sequence)


def _select_frequent_pairs(
    sequence: np.ndarray, n_symbols: int, min_count: int
) -> tuple[np.ndarray, ...]:
    """Return frequent pairs, positions where one outranks its neighbours, and its index at each."""
    keys = np.multiply(sequence[:-1], n_symbols, dtype=np.int64)
    keys += sequence[1:]
    keys, order = arrays.sort_with_indices(keys)
    bounds = arrays.run_offsets(keys)
    counts = np.diff(bounds)
    frequent = np.flatnonzero(counts >= min_count)
    frequent = frequent[arrays.sort_with_indices(counts[frequent])[1]]
    ranks = np.zeros(len(counts), np.int32)
    ranks[frequent] = np.arange(1, len(frequent) + 1)

    padded = np.zeros(len(sequence) + 1, np.int32)
    position_ranks = padded[1:-1]
    position_ranks[order] = np.repeat(ranks, counts)
    # In a run of identical symbols the pair overlaps itself, so skip every second occurrence.
    repeat_positions = np.flatnonzero(sequence[:-1] == sequence[1:])
    run_lengths = np.diff(
        arrays.run_offsets(repeat_positions - np.arange(len(repeat_positions)))
    )
    position_ranks[repeat_positions[arrays.concat_ranges(0, run_lengths) % 2 == 1]] = 0
    positions = np.flatnonzero(
        (position_ranks > padded[:-2]) & (position_ranks > padded[2:])
    )
    return (
        keys[bounds[frequent]],
        positions,
        position_ranks[positions].astype(np.int64) - 1,
    )
