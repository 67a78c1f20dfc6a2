"""Detect documents that contain an exact or lightly edited copy of a benchmark item.

Every item-sized window of every text is a candidate. Windows that share a hash key with an item in
``cgk.PassageIndex`` go through a q-gram count filter and are then verified by exact edit distance,
so there are no false positives. Hash collisions are processed in bounded chunks, and none are
dropped. The benchmark is split into blocks of bounded size, with one corpus scan per block, so no
process ever holds more than one block's index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    hash_values,
    find_segment_indices,
    ranges,
    mark_run_starts,
    to_struct_list_array,
    rolling_hashes,
)
from fieldlake.llm.cgk import HashFilter, PassageIndex, infix_distance, infix_distances
from fieldlake.llm.frames import carried, map_text, valid_utf8_text
from fieldlake.llm.scripts import ScriptWords
from fieldlake.operators.skew import lookup_join
from fieldlake.sources.scratch import materialize

_MATCHES_TYPE = "array<struct<item_id: bigint, distance: bigint>>"
_GRAM_SIZES = (1, 2, 3)
# Items whose lengths differ by less than this factor share their hash tables.
_LENGTH_RATIO = 1.5


class BenchmarkIndex:
    """Search index over one block of benchmark items."""

    def __init__(
        self, items: pa.Table, max_edit_share: float, target_recall: float, seed: int
    ):
        tokenized = ScriptWords.of(items["text"].combine_chunks(), with_numbers=True)
        self._item_ids = items["item_id"].combine_chunks()
        self._words = tokenized.words
        self._bounds = tokenized.text_bounds
        self._lengths = np.diff(self._bounds)
        self._max_edits = np.floor(self._lengths * max_edit_share + 1e-9).astype(
            np.int64
        )
        hashes = hash_values(tokenized.words)
        self._grams = _grams(hashes)
        self._gram_filters = [HashFilter(grams) for grams in self._grams]

        rng = np.random.default_rng(seed)
        non_empty = np.flatnonzero(self._lengths)
        size_class = (np.log(self._lengths[non_empty]) / np.log(_LENGTH_RATIO)).astype(
            int
        )
        self._classes: list[tuple[np.ndarray, PassageIndex]] = []
        for members in (
            non_empty[size_class == class_id] for class_id in np.unique(size_class)
        ):
            passages = [
                hashes[self._bounds[item] : self._bounds[item + 1]] for item in members
            ]
            index = PassageIndex(passages, self._max_edits[members], target_recall, rng)
            self._classes.append((members, index))

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark items found in each text, with their edit distances."""
        tokenized = ScriptWords.of(texts, with_numbers=True)
        best_matches: dict[tuple[int, int], list[int]] = {}
        for text_idx, item, *match in self._copies(tokenized):
            best_matches[text_idx, item] = min(
                match, best_matches.get((text_idx, item), match)
            )
        verified = []
        for (text_idx, item), (_, low, high) in sorted(best_matches.items()):
            # Earlier stages compare word hashes. Compare the actual words to rule out collisions.
            passage = self._words[self._bounds[item] : self._bounds[item + 1]]
            distance = infix_distance(
                passage.to_pylist(), tokenized.words[low:high].to_pylist()
            )
            if distance <= self._max_edits[item]:
                verified.append((text_idx, item, distance))
        text_indices, items, distances = (
            np.array(verified, np.int64).reshape(-1, 3).T.copy()
        )
        return to_struct_list_array(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
            item_id=self._item_ids.take(items),
            distance=distances,
        )

    def _copies(self, tokenized: ScriptWords) -> Iterator[list[int]]:
        """Yield each match's text index, item index, edit distance and enclosing span offsets."""
        word_hashes = hash_values(tokenized.words)
        text_bounds = tokenized.text_bounds
        grams = _grams(word_hashes)
        cumulative_hits = [
            lengths_to_offsets(gram_filter.admits(hashes))
            for gram_filter, hashes in zip(self._gram_filters, grams)
        ]
        for members, index in self._classes:
            starts = index.possible_words(cumulative_hits)
            windows = (
                starts
                - (starts - text_bounds[find_segment_indices(text_bounds, starts)])
                % index.reach
            )
            for window, passage_indices in index.candidates(
                word_hashes, starts, windows
            ):
                text_idx = find_segment_indices(text_bounds, window)
                # A match overlaps the window but may extend past it on either side.
                low = np.maximum(window - index.reach, text_bounds[text_idx])
                high = np.minimum(window + 2 * index.reach, text_bounds[text_idx + 1])
                pairs = np.stack([text_idx, low, high, members[passage_indices]])
                for gram_size, hashes in zip(_GRAM_SIZES, grams):
                    pairs = pairs[:, self._shares_enough(gram_size, hashes, *pairs[1:])]
                text_idx, low, high, item = pairs
                passages = self._grams[0], self._bounds[item], self._bounds[item + 1]
                distance = infix_distances(passages, (grams[0], low, high))
                is_match = distance <= self._max_edits[item]
                yield from np.stack([text_idx, item, distance, low, high], axis=1)[
                    is_match
                ].tolist()

    def _shares_enough(
        self,
        gram_size: int,
        grams: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the spans that share enough q-grams with their item to be a match."""
        is_new_span = mark_run_starts(low, high)
        widths = (high - low)[is_new_span]
        span_ids = np.cumsum(is_new_span, dtype=np.uint64)
        span_keys = grams[ranges(low[is_new_span], widths)] + np.repeat(
            span_ids[is_new_span], widths
        )
        counts = np.maximum(self._lengths[items] - gram_size + 1, 0)
        item_grams = self._grams[gram_size - 1][ranges(self._bounds[items], counts)]
        probe_keys = item_grams + np.repeat(span_ids, counts)
        cumulative_hits = lengths_to_offsets(
            HashFilter(span_keys * HASH_MULTIPLIER).admits(probe_keys * HASH_MULTIPLIER)
        )
        return (
            np.diff(cumulative_hits[lengths_to_offsets(counts)])
            >= counts - gram_size * self._max_edits[items]
        )


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    target_recall: float = 0.98,
    block_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Add a ``matches`` column with the ``item_id`` and ``distance`` of each item in ``text``.

    Texts are compared as lowercased words and numbers, ignoring punctuation. An item of n words
    matches if at most ``max_edit_share * n`` word insertions, deletions or substitutions turn it
    into a span of the text. Exact copies are always found. Copies at the edit limit are found with
    a probability of about ``target_recall``, for any kind of edit. The benchmark is indexed and
    broadcast in blocks of ``block_bytes`` of text. Matches for all but the last block are
    materialized and joined back, which shuffles the corpus only if they are too large to broadcast.

    Matches are sorted. Texts and items that are null or have no words match nothing, duplicate
    items count once, and a null ``item_id`` is reported as null. All rows and columns are
    preserved, except that an existing ``matches`` column is replaced. Each text is searched in full
    by a single task, regardless of length. Empty input returns no rows, and an empty benchmark
    matches nothing.
    """
    if not 0 <= max_edit_share < 0.5 or not 0 < target_recall < 1:
        raise ValueError(
            "max_edit_share must be in [0, 0.5) and target_recall in (0, 1)."
        )
    sc = documents.sparkSession.sparkContext

    def broadcast_index(block: DataFrame) -> Broadcast:
        items = block.toArrow().sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        return sc.broadcast(BenchmarkIndex(items, max_edit_share, target_recall, seed))

    *previous_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    previous_matches = [
        _materialize_matches(documents, broadcast_index(block))
        for block in previous_blocks
    ]
    df = documents.select(carried(documents, "matches"), "text")
    matches = _find_benchmark_matches(broadcast_index(last_block))
    if previous_matches:
        df = _join_previous_matches(df, reduce(DataFrame.union, previous_matches))
        matches = F.concat(matches, F.coalesce("earlier", F.array()))
    return df.select("row.*", F.sort_array(matches).alias("matches"))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop rows for which ``mark_contamination`` finds a match, leaving the rest unchanged."""
    marked = mark_contamination(
        documents.select(carried(documents), "text"), benchmark, **options
    )
    return marked.filter(F.size("matches") == 0).select("row.*")


def _grams(word_hashes: np.ndarray) -> list[np.ndarray]:
    """Return the hash of the q-gram starting at each word, as one array per q-gram size."""
    return [
        rolling_hashes(np.pad(word_hashes, (0, size - 1)), size) for size in _GRAM_SIZES
    ]


def _find_benchmark_matches(index: Broadcast) -> Column:
    return map_text(lambda texts: index.value.matches(texts), _MATCHES_TYPE)


def _materialize_matches(documents: DataFrame, index: Broadcast) -> DataFrame:
    """Materialize ``digest`` and ``matches`` per distinct matched text, then destroy the index."""
    matches = documents.select(
        _text_digest(), _find_benchmark_matches(index).alias("matches")
    )
    materialized = materialize(matches.filter("size(matches) > 0").distinct())
    index.destroy()
    return materialized


def _join_previous_matches(df: DataFrame, previous_matches: DataFrame) -> DataFrame:
    merged = previous_matches.groupBy("digest").agg(
        F.flatten(F.collect_list("matches")).alias("earlier")
    )
    with_digest = df.select(
        "*", _text_digest(), F.spark_partition_id().alias("partition")
    )
    return lookup_join(
        with_digest, materialize(merged), ["digest"], ["partition"], "left"
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.col("text").cast("string"), 256)).alias("digest")


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = benchmark.select(
        F.col("item_id").cast("bigint"), valid_utf8_text()
    ).distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    return [items.filter(block_id == i) for i in range(num_blocks)]
