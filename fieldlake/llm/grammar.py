"""Re-Pair grammar compression (Larsson and Moffat, 2000) of one shard's token ids."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from fieldlake.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    find_segment_indices,
    index_within_run,
)


@dataclass(frozen=True)
class Grammar:
    """A sequence of symbols and the rules that expand it.

    Symbols below ``first_rule`` are token ids. Symbol ``first_rule + i`` represents ``left[i]``
    followed by ``right[i]``, which together expand to ``lengths[i]`` ids.
    """

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, expanding only the overlapping symbols."""
        low = find_segment_indices(self._bounds, start)
        high = np.searchsorted(self._bounds, end)
        symbols = self.sequence[low:high]
        offsets = self._bounds[low:high] - start
        token_ids = np.empty(end - start, np.uint32)
        while len(token_ids) and len(symbols):
            if offsets.min() < 0 or offsets.max() >= len(token_ids):
                in_range = (offsets < len(token_ids)) & (
                    offsets + self._lengths_of(symbols) > 0
                )
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            # A nonterminal is a placeholder at its start offset until its expansion overwrites it.
            token_ids[np.maximum(offsets, 0)] = symbols
            nonterminals = np.flatnonzero(symbols >= self.first_rule)
            rules = symbols[nonterminals] - np.intp(self.first_rule)
            offsets = offsets[nonterminals]
            left = self.left[rules]
            symbols = np.append(left, self.right[rules])
            offsets = np.append(offsets, offsets + self._lengths_of(left))
        return token_ids

    @cached_property
    def _bounds(self) -> np.ndarray:
        return lengths_to_offsets(self._lengths_of(self.sequence))

    def _lengths_of(self, symbols: np.ndarray) -> np.ndarray:
        return _expansion_lengths(symbols, self.first_rule, self.lengths)


def compress(token_ids: np.ndarray, min_count: int = 4) -> Grammar:
    """Replace frequent pairs with new symbols until no pair occurs ``min_count`` times.

    Each pass replaces every frequent pair that does not overlap a more frequent one, which takes a
    logarithmic number of passes instead of one per rule. A rule takes three numbers to store, so it
    saves space once it is used four times.
    """
    symbols = token_ids.astype(np.uint32)
    first_rule = int(symbols.max(initial=0)) + 1
    is_symbol_start = np.ones(len(symbols), bool)
    left = right = lengths = np.empty(0, np.uint32)
    # Track each active pair, the boundary between its symbols, and whether it overlaps the next.
    # Rare pairs are pruned permanently, as no longer phrase containing one can be more frequent.
    pairs = np.stack([symbols[:-1], symbols[1:]], axis=1).view(np.uint64).ravel()
    boundaries = np.arange(1, len(symbols), dtype=np.uint32)
    overlaps_next = boundaries < len(symbols) - 1
    while len(pairs):
        encoded = pa.array(pairs).dictionary_encode()
        distinct_pairs = encoded.dictionary.to_numpy()
        pair_ids = encoded.indices.to_numpy().astype(np.intp)
        is_active, selected = _select_frequent_pairs(pair_ids, overlaps_next, min_count)
        is_new_rule = (
            np.bincount(pair_ids.take(selected), minlength=len(distinct_pairs))
            >= min_count
        )
        selected = selected.compress(is_new_rule.take(pair_ids.take(selected)))

        new_symbols = (np.cumsum(is_new_rule) + (first_rule + len(lengths) - 1)).take(
            pair_ids.take(selected)
        )
        new_rules = distinct_pairs[is_new_rule].view(np.uint32).reshape(-1, 2)
        left = np.append(left, new_rules[:, 0])
        right = np.append(right, new_rules[:, 1])
        new_lengths = _expansion_lengths(new_rules, first_rule, lengths).sum(
            1, np.uint32
        )
        lengths = np.append(lengths, new_lengths)

        merge_positions = boundaries.take(selected).astype(np.intp)
        symbols[merge_positions], is_symbol_start[merge_positions] = new_symbols, False
        # The new symbol ends the previous pair and starts the next. If there is no such neighbour,
        # it is written to the replaced pair itself, which is then dropped.
        pairs.view(np.uint32)[
            2 * selected - overlaps_next.take(selected - 1)
        ] = new_symbols
        pairs.view(np.uint32)[
            2 * selected + 1 + overlaps_next.take(selected)
        ] = new_symbols
        overlaps_next[:-1] &= is_active[1:]
        overlaps_next[selected - 1] &= overlaps_next.take(selected)
        is_active[selected] = False
        remaining = np.flatnonzero(is_active)
        pairs, boundaries, overlaps_next = (
            array.take(remaining) for array in (pairs, boundaries, overlaps_next)
        )
    # A rule's symbol is greater than every symbol in its expansion.
    sequence = np.maximum.reduceat(symbols, np.flatnonzero(is_symbol_start))
    return Grammar(first_rule, left, right, lengths, sequence)


def _select_frequent_pairs(
    pair_ids: np.ndarray, overlaps_next: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of frequent pairs and the indices of those overlapping no more frequent one."""
    # Runs of one symbol are replaced left to right, so every second pair overlaps and is skipped.
    repeats = np.flatnonzero(overlaps_next[:-1] & (pair_ids[1:] == pair_ids[:-1])) + 1
    skipped = repeats[index_within_run(repeats - np.arange(len(repeats))) % 2 == 0]
    counts = np.bincount(pair_ids)
    np.subtract.at(counts, pair_ids[skipped], 1)
    # Break ties by hash, so that a single pass merges pairs throughout a repeated passage.
    tiebreakers = np.arange(len(counts), dtype=np.uint32) * np.uint32(
        HASH_MULTIPLIER >> np.uint64(32)
    )
    priority = (counts << 32 | tiebreakers).take(pair_ids)

    is_frequent = priority >= min_count << 32
    is_selected = is_frequent.copy()
    is_selected[1:] &= ~overlaps_next[:-1] | (priority[1:] >= priority[:-1])
    is_selected[:-1] &= ~overlaps_next[:-1] | (priority[:-1] >= priority[1:])
    is_selected[skipped] = False
    return is_frequent, np.flatnonzero(is_selected)


def _expansion_lengths(
    symbols: np.ndarray, first_rule: int, lengths: np.ndarray
) -> np.ndarray:
    length_lookup = np.append(np.uint32(1), lengths)
    return length_lookup.take(symbols - np.intp(first_rule - 1), mode="clip")
