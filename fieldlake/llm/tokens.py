"""Encode text as token ids using a Hugging Face ``tokenizers`` file.

Token ids are packed into binary columns as little-endian uint32, so the JVM can slice, concatenate
and checksum them without processing individual ids.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from fieldlake.llm.arrays import to_binary_array, flatten_binary_array
from fieldlake.llm.frames import doc_id, valid_utf8_text
from fieldlake.llm.words import (
    in_range,
    is_white_space,
    to_space_delimited_bytes,
    split_text_batches,
)
from fieldlake.llm.workers import prepare_workers

ID_TYPE = np.dtype("<u4")
# Bytes of text encoded per batch. Each distinct word is looked up once per batch.
ENCODE_BLOCK_BYTES = 4 << 20

EncodeFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Pipeline of a case- and whitespace-insensitive tokenizer. It encodes a word to the same ids
# regardless of context.
_CASELESS_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# End of the Latin, Greek and Cyrillic code points. These "simple" letters normalize independently.
_SIMPLE_LETTERS_END = 0x530
# A UTF-8 sequence with a lead byte below this value never combines with the preceding character.
_FIRST_COMBINING_BYTE = 0xCC

_CACHE_BYTES = 48 << 20


def tokenize(documents: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Return ``doc_id`` and ``ids`` for every row: the untruncated token ids, then ``eos_id``.

    No other special tokens are added. Null text is treated as empty. Null and duplicate document
    ids are preserved, and other columns are ignored.
    """
    encode = broadcast_encoder(documents.sparkSession, tokenizer_path, eos_id)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, ENCODE_BLOCK_BYTES):
            token_ids = to_binary_array(*encode(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": token_ids})

    texts = documents.select(doc_id(), valid_utf8_text())
    return texts.mapInArrow(encode_batches, "doc_id bigint, ids binary")


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, eos_id: int
) -> EncodeFunction:
    """Return an executor-side function that encodes texts as flat token ids and offsets.

    The tokenizer definition is broadcast, so executors do not need access to the file.
    """
    prepare_workers(spark)
    definition = spark.sparkContext.broadcast(Path(tokenizer_path).read_text("utf-8"))

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        token_ids, offsets = _get_worker_encoder(definition.value).encode(texts)
        return np.insert(token_ids, offsets[1:], eos_id), offsets + np.arange(
            len(offsets)
        )

    return encode


class TextEncoder:
    """Tokenizer wrapper that caches token ids per word when doing so gives identical output."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        config = json.loads(definition)
        self._added_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]
        self._by_word = (
            (config["normalizer"] or {}).get("normalizers") == _CASELESS_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and not any(token["normalized"] for token in config["added_tokens"])
        )
        self._known = self._known_ids = pa.array([], pa.binary())
        self._spelling = dict(self._letter_spellings()) if self._by_word else {}
        # Lookup table of the byte pairs that end in a simple letter.
        self._ends_letter = np.zeros((256, 256), bool)
        for *lead_bytes, last_byte in (
            chr(code_point).encode() for code_point in self._spelling
        ):
            self._ends_letter[lead_bytes or slice(None), last_byte] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text in it."""
        data, offsets = to_space_delimited_bytes(texts)
        if self._by_word and not any(
            map(data.tobytes().__contains__, self._added_tokens)
        ):
            return self._encode_words(data, offsets)
        if self._by_word and len(texts) > 1:
            # Bisect to isolate the few texts containing added tokens, which need the full pipeline.
            left, left_offsets = self.encode(texts[: len(texts) // 2])
            right, right_offsets = self.encode(texts[len(texts) // 2 :])
            return np.append(left, right), np.append(
                left_offsets[:-1], right_offsets + len(left)
            )
        encoded = [self._encode_whole(text or "") for text in texts.to_pylist()]
        return flatten_binary_array(pa.array(encoded, pa.binary()), ID_TYPE)

    def _encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_upper = in_range(data, "A", "Z")
        is_upper[:-1] &= data[1:] < _FIRST_COMBINING_BYTE
        data = data | (is_upper.view(np.uint8) << 5)
        is_word_byte = ~is_white_space(data)
        is_word_start = is_word_byte.copy()
        is_word_start[1:] &= ~is_word_byte[:-1]
        # No token spans a letter and a following ASCII digit or punctuation mark.
        non_alpha_idx = np.flatnonzero(is_word_byte & (data < ord("A")))
        is_word_start[non_alpha_idx] |= self._ends_letter[
            data[non_alpha_idx - 2], data[non_alpha_idx - 1]
        ]
        word_bytes = data[is_word_byte]
        words = to_binary_array(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
        )

        dict_array = words.dictionary_encode()
        token_ids, word_offsets = flatten_binary_array(
            self._ids_of(dict_array.dictionary).take(dict_array.indices), ID_TYPE
        )
        return (
            token_ids,
            word_offsets[np.searchsorted(np.flatnonzero(is_word_start), offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words in the cache, encoding and caching any misses."""
        if self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._known = self._known_ids = pa.array([], pa.binary())
        word_idx = pc.index_in(self._known, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            word_idx.is_valid()
        ).to_numpy()
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(new_words))
        new_ids = self._encode_new(new_words.view(pa.string()))
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        self._known = pa.concat_arrays([self._known, new_words])
        return self._known_ids.take(cache_idx)

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode simple-letter words with the model directly, and others with the full pipeline."""
        is_simple = pc.match_substring_regex(
            words, f"^[{''.join(map(chr, self._spelling))}]+$"
        )
        pretokenized = (
            " ".join(words.filter(is_simple).to_numpy(False))
            .translate(self._spelling)
            .split()
        )
        token_ids, offsets = array("I"), [0]
        for tokens in map(self._model.tokenize, pretokenized):
            token_ids.fromlist([token.id for token in tokens])
            offsets.append(len(token_ids))
        fallback_ids = map(
            self._encode_whole, words.filter(pc.invert(is_simple)).to_numpy(False)
        )
        simple_ids = to_binary_array(np.array(token_ids, ID_TYPE), np.array(offsets))
        simple_first_order = np.argsort(~is_simple.to_numpy(False), stable=True)
        encoded = pa.concat_arrays([simple_ids, pa.array(fallback_ids, pa.binary())])
        return encoded.take(np.argsort(simple_first_order))

    def _encode_whole(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _letter_spellings(self) -> Iterator[tuple[int, str]]:
        """Yield each simple letter's code point and its normalized, pre-tokenized form."""
        for letter in filter(str.isalpha, map(chr, range(_SIMPLE_LETTERS_END))):
            normalized = self._tokenizer.normalizer.normalize_str(letter)
            if normalized.isalpha():
                yield ord(letter), self._tokenizer.pre_tokenizer.pre_tokenize_str(
                    normalized
                )[0][0]


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)
