"""Vectorized whitespace tokenization of a partition's texts, one batch at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    hash_values,
    runs,
)

BLOCK_BYTES = 2 << 20
SPACE = 0x20


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``target_bytes`` of ``text`` each, without splitting any text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            runs(lengths_to_offsets(sizes)[:-1] // target_bytes)
        ):
            yield batch.slice(start, end - start)
        # Workers are reused, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def to_space_delimited_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of the texts with a space after each, and each text's offsets."""
    return flatten_binary_array(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range from ``first`` to ``last``."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == SPACE) | in_range(data, "\t", "\r")


class TokenizedTexts(NamedTuple):
    """A batch of texts split on ASCII whitespace, with words indexed consecutively across texts.

    ``data`` holds the words in UTF-8, each followed by one space, and ``offsets`` their byte
    offsets. ``text_bounds`` holds the index of each text's first word, then the total word count.
    """

    data: np.ndarray
    offsets: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts into words. A null text has no words."""
        data, text_offsets = to_space_delimited_bytes(texts)
        is_space = is_white_space(data)
        is_word_end = is_space.copy()
        is_word_end[:1] = False
        is_word_end[1:] &= ~is_space[:-1]
        normalized = np.where(is_space, np.uint8(SPACE), data)[is_word_end | ~is_space]
        word_offsets = np.append(0, np.flatnonzero(normalized == SPACE) + 1)
        return cls(
            normalized,
            word_offsets,
            np.searchsorted(np.flatnonzero(is_word_end), text_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        return hash_values(to_binary_array(self.data, self.offsets))

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the space-joined words of each ``[start, end)`` range. Ranges must be non-empty."""
        slices = map(
            slice, memoryview(self.offsets[starts]), memoryview(self.offsets[ends] - 1)
        )
        return map(self.data.tobytes().__getitem__, slices)
