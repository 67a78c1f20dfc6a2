"""Tokenizes texts into lowercase words by Unicode script, ignoring punctuation and whitespace."""

from __future__ import annotations

import sys
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from fieldlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    index_within_run,
    mark_run_starts,
)

# Scripts written without spaces, in which every letter counts as a word.
_UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")
_SPACED_SCRIPTS = (
    *(
        "Latin",
        "Greek",
        "Cyrillic",
        "Armenian",
        "Georgian",
        "Hebrew",
        "Arabic",
        "Thaana",
    ),
    *(
        "Ethiopic",
        "Devanagari",
        "Bengali",
        "Gurmukhi",
        "Gujarati",
        "Oriya",
        "Tamil",
        "Telugu",
    ),
    *("Kannada", "Malayalam", "Sinhala", "Tibetan", "Mongolian", "Hangul"),
)
SCRIPTS = (
    "separator",
    "mark",
    "digit",
    "other letter",
    *_SPACED_SCRIPTS,
    *_UNSPACED_SCRIPTS,
)
SEPARATOR, MARK, DIGIT, OTHER_LETTER = range(4)


class ScriptWords(NamedTuple):
    """The words in a batch of texts, where a word is a run of same-script letters or of digits.

    ``words`` holds the words as UTF-32, and ``script`` holds each word's index into ``SCRIPTS``.
    ``start`` and ``end`` are character offsets within the source text. ``text_bounds`` holds the
    word offsets that delimit each text.
    """

    words: pa.Array
    script: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, with_numbers: bool) -> ScriptWords:
        """Tokenize texts. Combining marks stay with their base letter; null texts have no words."""
        lowercased = pc.utf8_lower(texts.fill_null("")).to_pylist()
        text_starts = lengths_to_offsets([len(text) + 1 for text in lowercased])
        code_points = np.frombuffer(
            " ".join(["", *lowercased]).encode("utf-32-le"), np.uint32
        )
        script_ids = _build_script_table().take(code_points)
        mark_idx = np.flatnonzero(script_ids == MARK)
        script_ids[mark_idx] = script_ids[
            mark_idx - index_within_run(mark_idx - np.arange(len(mark_idx))) - 1
        ]
        is_token_start = mark_run_starts(script_ids) | (
            script_ids >= len(SCRIPTS) - len(_UNSPACED_SCRIPTS)
        )
        is_token_start[mark_idx] = False

        bounds = np.append(np.flatnonzero(is_token_start), len(code_points))
        script_ids = script_ids[bounds[:-1]]
        word_idx = np.flatnonzero(
            script_ids >= (DIGIT if with_numbers else OTHER_LETTER)
        )
        start = bounds[word_idx]
        end = bounds[word_idx + 1]
        text_bounds = np.searchsorted(start, text_starts)
        text_offsets = np.repeat(text_starts[:-1] + 1, np.diff(text_bounds))
        words = to_binary_array(code_points, bounds).take(word_idx)
        return cls(
            words,
            script_ids[word_idx],
            start - text_offsets,
            end - text_offsets,
            text_bounds,
        )


@lru_cache(maxsize=1)
def _build_script_table() -> np.ndarray:
    """Map every code point to its index in ``SCRIPTS``, using the Unicode script ranges."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    patterns = [r"\p{M}+", r"\p{N}+", r"\p{L}+"]
    patterns += [
        rf"(?V1)[\p{{L}}&&\p{{Script={name}}}]+"
        for name in (*_SPACED_SCRIPTS, *_UNSPACED_SCRIPTS)
    ]
    table = np.full(len(code_points), SEPARATOR, np.uint8)
    for script_id, pattern in enumerate(patterns, MARK):
        for match in regex.finditer(pattern, characters):
            table[match.start() : match.end()] = script_id
    return table
