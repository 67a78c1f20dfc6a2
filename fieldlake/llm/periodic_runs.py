"""Detects periodic repetition in text, such as output from looping generators or broken templates.

A *run* is a maximal span of words with smallest period q that meets a minimum length. Short periods
are found by comparing the text with itself at each lag. Longer periods are found per scale, from s
up to 2s, using minimizers (Roberts et al., 2004): within a run, the minimum hash in a window of 2s
n-grams recurs every q words, so two consecutive equal minimizers give both a position and the
period. Each such seed is then extended word by word.

No text is shuffled, and a text of n words is processed in O(n log n) time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fieldlake.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    lengths_to_offsets,
    find_segment_indices,
    mark_run_starts,
    to_struct_array,
    to_struct_list_array,
    rolling_hashes,
)
from fieldlake.llm.frames import carried, map_text
from fieldlake.llm.words import TokenizedTexts, is_white_space, to_space_delimited_bytes

MIN_RUN_WORDS = 6
MIN_REPEATS = 4
FIRST_SCALE = 8

_OUTPUT_COLUMNS = ("text", "n_words", "n_dropped", "runs")
_RESULT_TYPE = """struct<text: string, n_words: bigint, n_dropped: bigint,
    runs: array<struct<start: bigint, length: bigint, period: bigint>>>"""


def collapse_runs(
    documents: DataFrame,
    min_words: int = MIN_RUN_WORDS,
    min_repeats: int = MIN_REPEATS,
    keep_layout: bool = False,
) -> DataFrame:
    """List the ``runs`` in each ``text`` and collapse each run to its first period.

    A run has at least ``min_words`` words and ``min_repeats`` full periods. Words are split on
    ASCII whitespace and compared exactly. Runs are reported as ``start`` (zero-based), ``length``
    and ``period`` in words, sorted by start and then period; they may overlap and nest. The output
    ``text`` contains the remaining words joined by single spaces. ``n_words`` is the original word
    count, and ``n_dropped`` is the number of words removed.

    With ``keep_layout``, only the dropped words and their leading whitespace are removed. This
    preserves line breaks and indentation, and a text without runs is returned unchanged.

    Rows are processed independently, so duplicates and null ids are preserved, and empty input
    returns no rows. Null text is treated as empty. Each text is scanned in a single task, whatever
    its length. Other columns pass through unless their names collide with an output column.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(
            f"Minimizers are only sure to find runs of {MIN_REPEATS} periods or more."
        )
    collapse = partial(
        _collapse_texts,
        min_words=min_words,
        min_repeats=min_repeats,
        keep_layout=keep_layout,
    )
    result_col = map_text(collapse, _RESULT_TYPE).alias("found")
    other_cols = [
        name for name in documents.columns if name.lower() not in _OUTPUT_COLUMNS
    ]
    passthrough_cols = ["row.*"] if other_cols else []
    return documents.select(carried(documents, *_OUTPUT_COLUMNS), result_col).select(
        *passthrough_cols, "found.*"
    )


def find_runs(
    symbols: np.ndarray,
    bounds: np.ndarray,
    min_words: int = MIN_RUN_WORDS,
    min_repeats: int = MIN_REPEATS,
) -> np.ndarray:
    """Return the starts, ends and periods of the runs in sequences of symbols below 2^32.

    Sequences are concatenated, with offsets in ``bounds``. Runs are sorted by start, then period.
    """
    lengths = np.diff(bounds)
    # Store the sequence index in the high bits so symbols never match across sequences.
    symbols = symbols + (np.repeat(np.arange(len(lengths)), lengths) << 32)
    spans = [
        *_scan_short_periods(symbols),
        *_find_seeded_spans(symbols, lengths, min_repeats),
    ]
    starts, ends, periods = runs = np.concatenate(spans, axis=1)
    runs = runs[:, ends - starts >= np.maximum(min_words, min_repeats * periods)]
    # Deduplicate: a run is also detected at multiples of its period, with the same start and end.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, mark_run_starts(*runs[:2])]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the positions of the minimum hash in each sliding window, including ties."""
    minima = _sliding_window_reduce(np.minimum, hashes, width)
    return np.flatnonzero(
        _sliding_window_reduce(np.maximum, np.pad(minima, width - 1), width) == hashes
    )


def _collapse_texts(
    texts: pa.Array, min_words: int, min_repeats: int, keep_layout: bool
) -> pa.Array:
    words = TokenizedTexts.of(texts)
    word_bytes = to_binary_array(words.data, words.offsets)
    symbols = word_bytes.dictionary_encode().indices.to_numpy()
    starts, ends, periods = find_runs(
        symbols, words.text_bounds, min_words, min_repeats
    )

    bincount = partial(np.bincount, minlength=len(symbols) + 1)
    keep_mask = np.cumsum(bincount(starts + periods) - bincount(ends))[:-1] == 0
    return to_struct_array(
        text=(
            _drop_words_preserving_layout(texts, keep_mask)
            if keep_layout
            else _join_kept_words(words, keep_mask)
        ),
        n_words=np.diff(words.text_bounds),
        n_dropped=np.diff(lengths_to_offsets(~keep_mask)[words.text_bounds]),
        runs=to_struct_list_array(
            np.searchsorted(starts, words.text_bounds),
            start=starts
            - words.text_bounds[find_segment_indices(words.text_bounds, starts)],
            length=ends - starts,
            period=periods,
        ),
    )


def _join_kept_words(words: TokenizedTexts, keep_mask: np.ndarray) -> pa.Array:
    """Join the retained words of each text with single spaces."""
    sizes = np.diff(words.offsets)
    joined = to_binary_array(
        words.data[np.repeat(keep_mask, sizes)],
        lengths_to_offsets(sizes * keep_mask)[words.text_bounds],
    )
    return pc.ascii_rtrim(joined.cast(pa.string()), " ")


def _drop_words_preserving_layout(texts: pa.Array, keep_mask: np.ndarray) -> pa.Array:
    """Remove the words excluded by ``keep_mask``, along with their leading whitespace.

    A text's first word is always kept, which preserves the previous text's trailing whitespace.
    """
    data, bounds = to_space_delimited_bytes(texts)
    space_mask = is_white_space(data)
    word_ends = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
    byte_mask = np.repeat(
        np.append(keep_mask, True), np.diff(word_ends, prepend=0, append=len(data))
    )
    byte_mask[bounds[1:] - 1] = False
    sizes = np.add.reduceat(byte_mask, bounds[:-1], dtype=np.int64)
    return to_binary_array(data[byte_mask], lengths_to_offsets(sizes)).cast(pa.string())


def _scan_short_periods(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield all periodic spans for each period below ``FIRST_SCALE``."""
    for lag in range(1, FIRST_SCALE):
        matches = symbols[lag:] == symbols[:-lag]
        edges = np.flatnonzero(np.diff(matches, prepend=False, append=False))
        yield np.stack([edges[::2], edges[1::2] + lag, np.full(len(edges) // 2, lag)])


def _find_seeded_spans(
    symbols: np.ndarray, lengths: np.ndarray, min_repeats: int
) -> Iterator[np.ndarray]:
    """Yield the periodic spans seeded by equal minimizers at each scale.

    The n-grams are longer than any period at their scale, so within a run they only match at
    multiples of the period. The window has the same width, so it contains their minimum hash.
    """
    scale = FIRST_SCALE
    positions = np.arange(len(symbols))
    hashes = rolling_hashes(np.pad(symbols, (0, scale - 1), constant_values=-1), scale)
    while (is_long_enough := lengths >= min_repeats * scale).any():
        symbol_mask = np.repeat(is_long_enough, lengths)
        lengths = lengths[is_long_enough]
        positions = positions[symbol_mask]
        hashes = _double_hash_width(hashes[symbol_mask], scale)
        seeds, periods = _find_seeds(hashes, scale)
        seeds = positions[seeds]
        starts = seeds - _match_lengths(symbols, seeds - 1, periods, step=-1)
        ends = seeds + periods + _match_lengths(symbols, seeds, periods, step=1)
        yield np.stack([starts, ends, periods])
        scale *= 2


def _double_hash_width(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine hashes of ``width``-word n-grams into hashes of n-grams twice as long."""
    mixed = hashes * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed[:-width] += hashes[width:]
    return mixed * HASH_MULTIPLIER


def _find_seeds(hashes: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and spacing of each chain of equal, evenly spaced minimizers."""
    positions = find_minimizers(hashes, 2 * scale)
    distances = np.where(np.diff(hashes[positions]) == 0, np.diff(positions), 0)
    is_seed = (
        mark_run_starts(distances) & (distances >= scale) & (distances < 2 * scale)
    )
    return positions[:-1][is_seed], distances[is_seed]


def _match_lengths(
    symbols: np.ndarray, starts: np.ndarray, lags: np.ndarray, step: int
) -> np.ndarray:
    """Count consecutive symbols matching at the given lag, from each start in direction ``step``."""
    counts = np.zeros_like(starts)
    active = np.arange(len(starts))
    width = FIRST_SCALE
    while len(active):
        left_idx = starts[active, None] + step * (
            counts[active, None] + np.arange(width)
        )
        right_idx = left_idx + lags[active, None]
        matches = symbols.take(left_idx, mode="clip") == symbols.take(
            right_idx, mode="clip"
        )
        matches &= (left_idx >= 0) & (right_idx < len(symbols))
        all_match = matches.all(axis=1)
        counts[active] += np.where(all_match, width, matches.argmin(axis=1))
        active, width = active[all_match], 2 * width
    return counts


def _sliding_window_reduce(
    reducer: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, in time independent of the width."""
    num_windows = len(values) - width + 1
    blocks = np.pad(values, (0, -len(values) % width), "edge").reshape(-1, width)
    suffix_scan = reducer.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    prefix_scan = reducer.accumulate(blocks, axis=1).ravel()
    return reducer(suffix_scan[:num_windows], prefix_scan[width - 1 :][:num_windows])
