"""An index that finds text windows within a small edit distance of known passages.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current word, then stays or advances based on a random bit derived from the word and
the step. Walks over two sequences that differ by few edits quickly realign, so their embeddings
have a small Hamming distance. Sampling a few steps of the embedding therefore gives a
locality-sensitive hash (LSH) for edit distance (Zhang and Zhang, 2017).

After many deletions or many insertions, two walks drift too far apart to realign. To handle this,
a new short walk starts at every word of a passage or window. Words are represented as 64-bit
hashes.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np

from fieldlake.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    ranges,
    mark_run_starts,
    runs,
)

_WALK_STEPS = 10
_SAMPLED_STEPS = 6
_SAMPLES_PER_WALK = 2
# Minimum number of passage words a key must cover. Fewer would match too much unrelated text.
_WORDS_PER_KEY = 3
_WALK_BATCH_SIZE = 1 << 16
_WORD_BATCH_SIZE = 1 << 17
_TOP_BIT = np.uint64(63)

# Calibration trial kinds: the change in word count per edit (2 means a random mix), and whether
# the edits are evenly spaced, which leaves the shortest unedited spans.
_TRIAL_KINDS = np.array(list(product((-1, 0, 1, 2), (False, True))))
_TRIALS_PER_KIND = 300

# A word array, plus the start and end indices of spans within it.
WordSpans = tuple[np.ndarray, np.ndarray, np.ndarray]


class HashFilter:
    """A membership filter for 64-bit hashes. Allows false positives but no false negatives."""

    def __init__(self, members: np.ndarray):
        prefix_bits = max(len(members).bit_length() + 4, 16)
        self._shift = np.uint64(64 - prefix_bits)
        self._marks = np.zeros(1 << prefix_bits, bool)
        self._marks[members >> self._shift] = True

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be members."""
        return self._marks.take((hashes >> self._shift).view(np.int64))


class _CgkEmbedding(NamedTuple):
    """A CGK embedding's per-step seeds and the steps sampled by each of its hash tables."""

    coins: np.ndarray
    sampled_steps: np.ndarray

    @classmethod
    def draw(cls, num_steps: int, rng: np.random.Generator) -> _CgkEmbedding:
        """Generate a random embedding with ``num_steps`` steps."""
        seeds = rng.integers(1 << 64, size=num_steps, dtype=np.uint64) | np.uint64(1)
        samples = [
            rng.permutation(num_steps)[:_SAMPLED_STEPS]
            for _ in range(_SAMPLES_PER_WALK)
        ]
        return cls(seeds, np.sort(samples))

    def keys(
        self, words: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH key and the sampled word positions for each hash table and start."""
        sampled_pos = embed(words, starts, self.coins)[self.sampled_steps.T]
        keys = self.coins[0] + np.arange(_SAMPLES_PER_WALK, dtype=np.uint64)[:, None]
        for positions in sampled_pos:
            keys = (keys + words.take(positions, mode="clip")) * HASH_MULTIPLIER
        return keys, sampled_pos

    def entries(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return keys and passage ids for walks that stay in a passage and cover enough words."""
        passage_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        keys, sampled_pos = self.keys(words, np.arange(len(words)))
        num_words = 1 + (np.diff(sampled_pos, axis=0) > 0).sum(axis=0)
        min_words = np.minimum(np.diff(offsets), _WORDS_PER_KEY)[passage_ids]
        table, start = np.nonzero(
            (sampled_pos[-1] < offsets[passage_ids + 1]) & (num_words >= min_words)
        )
        return keys[table, start], passage_ids[start]


class PassageIndex:
    """An LSH index over passages of similar length.

    Embeddings are added until recall on a fresh sample of edited copies reaches ``target_recall``
    for every edit type: deletions only, insertions only, substitutions only and mixed. Each type is
    tested with random and evenly spaced edits, using the passage's maximum edit count. Recall is
    higher for copies with fewer edits, and exact copies are always found.
    """

    def __init__(
        self,
        passages: Sequence[np.ndarray],
        max_edits: np.ndarray,
        target_recall: float,
        rng: np.random.Generator,
    ):
        words = np.concatenate(passages)
        offsets = lengths_to_offsets([len(p) for p in passages])
        # Window size: the maximum number of words in an edited copy.
        self.reach = int((np.diff(offsets) + max_edits).max())
        self._shapes = np.unique(
            np.stack([np.diff(offsets), max_edits], axis=1), axis=0
        )
        self.walks, entries = _calibrate_embeddings(
            words, offsets, max_edits, target_recall, rng
        )

        keys, passage_ids = map(np.concatenate, zip(*entries))
        order = np.lexsort((passage_ids, keys))
        order = order[mark_run_starts(keys[order], passage_ids[order])]
        self._owners = passage_ids[order].astype(np.int32)
        self._buckets = runs(keys[order])
        self._keys = keys[order][self._buckets[:-1]]
        # Deduplicate buckets, since keys from a shared instruction all list the same passages.
        passage_hashes = rng.integers(1 << 64, size=len(passages), dtype=np.uint64)
        bucket_hashes = np.add.reduceat(
            passage_hashes[self._owners], self._buckets[:-1]
        )
        _, first_idx, inverse = np.unique(
            bucket_hashes, return_index=True, return_inverse=True
        )
        self._bucket_of_key = first_idx[inverse].astype(np.int32)

    def possible_words(self, qgram_counts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the word positions in windows that pass a lossless q-gram count filter.

        ``qgram_counts[q - 1][i]`` counts the q-grams before word ``i`` that occur in any passage.
        An edit changes at most q of a passage's q-grams, so a matching window contains the rest.
        """
        starts, num_words = None, len(qgram_counts[0]) - 1
        for q, counts in reversed(list(enumerate(qgram_counts, 1))):
            min_matches = (self._shapes[:, 0] - q + 1 - q * self._shapes[:, 1]).min()
            if starts is None:
                end_counts = np.pad(counts, (0, self.reach), "edge")[self.reach : -1]
                starts = np.flatnonzero(end_counts - counts[:-1] >= min_matches)
            else:
                end_counts = counts.take(starts + self.reach, mode="clip")
                starts = starts[end_counts - counts[starts] >= min_matches]
        return ranges(starts, np.minimum(np.diff(starts, append=num_words), self.reach))

    def candidates(
        self, words: np.ndarray, starts: np.ndarray, window_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (window, passage) pairs that share a key, in batches of bounded size.

        ``window_ids`` gives the window containing each start. A pair may appear in several batches.
        """
        for batch_start in range(0, len(starts), _WALK_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WALK_BATCH_SIZE)
            hits = [
                self._hits(emb, words, starts[batch], window_ids[batch])
                for emb in self.walks
            ]
            window, bucket = np.divmod(np.unique(np.concatenate(hits)), len(self._keys))
            sizes = self._buckets[bucket + 1] - self._buckets[bucket]
            for low, high in pairwise(
                runs(lengths_to_offsets(sizes)[:-1] * self.reach // _WORD_BATCH_SIZE)
            ):
                passage_ids = self._owners[
                    ranges(self._buckets[bucket[low:high]], sizes[low:high])
                ]
                pairs = np.repeat(window[low:high], sizes[low:high]) << 32 | passage_ids
                yield np.divmod(np.unique(pairs), 1 << 32)

    def _hits(
        self,
        embedding: _CgkEmbedding,
        words: np.ndarray,
        starts: np.ndarray,
        window_ids: np.ndarray,
    ):
        """Return one embedding's distinct (window, bucket) matches, each encoded as an integer."""
        keys, _ = embedding.keys(words, starts)
        key_idx = np.searchsorted(self._keys, keys)
        table, start = np.nonzero(self._keys.take(key_idx, mode="clip") == keys)
        buckets = self._bucket_of_key[key_idx[table, start]]
        return np.unique(window_ids[start] * len(self._keys) + buckets)


def embed(words: np.ndarray, starts: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Run a CGK walk from each start and return its position at every step (one row per step)."""
    positions = np.empty((len(seeds), len(starts)), np.int64)
    positions[0] = starts
    for step in range(1, len(seeds)):
        advance = words.take(positions[step - 1], mode="clip") * seeds[step] >> _TOP_BIT
        np.add(positions[step - 1], advance.view(np.int64), out=positions[step])
    return positions


def infix_distance(passage: Sequence[Hashable], text: Sequence[Hashable]) -> int:
    """Return the minimum edit distance from ``passage`` to any span of ``text`` (Myers, 1999)."""
    match_masks: dict[Hashable, int] = {}
    for position, word in enumerate(passage):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    row_mask = (1 << len(passage)) - 1
    last_row = len(passage) - 1
    vert_pos, vert_neg = row_mask, 0
    min_distance = distance = len(passage)
    for word in text:
        matches = match_masks.get(word, 0) | vert_neg
        diag_zero = ((matches & vert_pos) + vert_pos ^ vert_pos) | matches
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        min_distance = min(min_distance, distance)
        vert_neg = horiz_pos << 1 & diag_zero & row_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & row_mask
    return min_distance


def infix_distances(passages: WordSpans, texts: WordSpans) -> np.ndarray:
    """Compute ``infix_distance`` for many pairs using vectorized dynamic programming."""
    (passage_words, starts, ends), (text_words, text_starts, text_ends) = (
        passages,
        texts,
    )
    cols = np.arange((text_ends - text_starts).max(initial=0) + 1, dtype=np.int32)[
        :, None
    ]
    words = text_words.take(text_starts + cols[:-1], mode="clip")
    is_padding = text_starts + cols[:-1] >= text_ends
    row = np.zeros((len(cols), len(text_starts)), np.int32)
    distances = np.zeros_like(text_starts)
    for row_idx in range(1, (ends - starts).max(initial=0) + 1):
        mismatch = (
            words != passage_words.take(starts + row_idx - 1, mode="clip")
        ) | is_padding
        row[0], row[1:] = row_idx, np.minimum(row[:-1] + mismatch, row[1:] + 1)
        row = np.minimum.accumulate(row - cols) + cols
        is_last_row = ends - starts == row_idx
        distances[is_last_row] = row[:, is_last_row].min(axis=0)
    return distances


def _calibrate_embeddings(
    words: np.ndarray,
    offsets: np.ndarray,
    max_edits: np.ndarray,
    target_recall: float,
    rng: np.random.Generator,
) -> tuple[list[_CgkEmbedding], list[tuple[np.ndarray, np.ndarray]]]:
    """Add embeddings until every passage has a key and a fresh sample meets ``target_recall``."""
    embeddings = []
    entries = []
    tagged_keys = []
    lengths = np.diff(offsets)
    is_unindexed = np.ones(len(lengths), bool)

    def add_embedding() -> None:
        embeddings.append(
            _CgkEmbedding.draw(
                min(_WALK_STEPS, 2 * (lengths - max_edits).min() - 1), rng
            )
        )
        entries.append(embeddings[-1].entries(words, offsets))
        tagged_keys.append(np.sort(_tag_keys_with_passage(*entries[-1])))
        is_unindexed[entries[-1][1]] = False

    while is_unindexed.any():
        add_embedding()
    while True:
        initial_count, emb_idx = len(embeddings), 0
        sample_ids = rng.integers(
            len(lengths), size=len(_TRIAL_KINDS) * _TRIALS_PER_KIND
        )
        sample_words = words[ranges(offsets[sample_ids], lengths[sample_ids])]
        copies = _generate_edited_copies(
            sample_words, lengths[sample_ids], max_edits[sample_ids], rng
        )
        found = np.zeros(len(sample_ids), bool)
        while found.reshape(len(_TRIAL_KINDS), -1).mean(axis=1).min() < target_recall:
            if emb_idx == len(embeddings):
                add_embedding()
            keys, copy_ids = embeddings[emb_idx].entries(*copies)
            index_keys = tagged_keys[emb_idx]
            query_keys = _tag_keys_with_passage(keys, sample_ids[copy_ids])
            is_hit = index_keys.searchsorted(
                query_keys, "right"
            ) > index_keys.searchsorted(query_keys)
            found[copy_ids[is_hit]], emb_idx = True, emb_idx + 1
        if len(embeddings) == initial_count:
            return embeddings, entries


def _tag_keys_with_passage(keys: np.ndarray, passage_ids: np.ndarray) -> np.ndarray:
    return keys + passage_ids.astype(np.uint64)


def _generate_edited_copies(
    words: np.ndarray,
    lengths: np.ndarray,
    num_edits: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Edit an equal number of passages per trial kind and return the copies' words and offsets."""
    copy_ids = np.repeat(np.arange(len(lengths)), lengths)
    pos = ranges(0 * lengths, lengths)
    length_delta, evenly_spaced = _TRIAL_KINDS[copy_ids // _TRIALS_PER_KIND].T
    length_delta = np.where(
        length_delta == 2, rng.integers(-1, 2, len(words)), length_delta
    )
    shuffled_pos = pos[np.argsort(copy_ids + rng.random(len(words)))]
    spaced_pos = (
        pos * num_edits[copy_ids] + rng.integers(lengths)[copy_ids]
    ) % lengths[copy_ids]
    is_edited = np.where(evenly_spaced, spaced_pos, shuffled_pos) < num_edits[copy_ids]

    repeats = 1 + is_edited * length_delta
    copies = np.repeat(words, repeats)
    word_offsets = lengths_to_offsets(repeats)
    replace_idx = word_offsets[:-1][is_edited & (repeats > 0)]
    copies[replace_idx] = rng.integers(1 << 64, size=len(replace_idx), dtype=np.uint64)
    return copies, word_offsets[lengths_to_offsets(lengths)]
