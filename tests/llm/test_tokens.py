"""Tests for word splitting and tokenization against reference implementations."""

import os
import re
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fieldlake.llm.jobs import (
    END_OF_DOCUMENT_ID,
    TOKENIZER_FILE,
    resolve_tokenizer_path,
)
from fieldlake.llm.tokens import TextEncoder, tokenize
from fieldlake.llm.words import TokenizedTexts, split_text_batches
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    ids_to_bytes,
    reference_token_ids,
    make_edge_case_rows,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"aAzZsStJK'.,=<7 \n\x1f\x85\xa0éÉßİıΣςǅ×日😀\u0301\u030c\u0338\u212a"
]
TEXT_FRAGMENTS += ["'re", "<|endoftext|>"]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
    min_size=1,
)


@cache
def encoder_and_library(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(name, texts):
    encoder, hf_tokenizer = encoder_and_library(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        hf_tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_per_word_encoding_matches_hf_tokenizer(texts):
    assert_same_ids(TOKENIZER_FILE, texts)


def test_encoding_matches_hf_tokenizer_for_common_unicode_scripts():
    assert_same_ids(
        TOKENIZER_FILE, [f"{c} A{c}b {c}{c}, x{c}" for c in map(chr, range(0x2100))]
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoding_matches_hf_tokenizer_for_edge_cases(name):
    assert_same_ids(name, EDGE_CASE_TEXTS)


@settings(deadline=None)
@given(TEXTS)
def test_words_are_split_on_ascii_whitespace(texts):
    words = TokenizedTexts.of(pa.array(["sliced off", *texts], pa.string())[1:])
    positions = np.arange(words.text_bounds[-1])
    actual = [word.decode() for word in words.phrases(positions, positions + 1)]
    expected = [re.findall(r"[^\x20\x09-\x0d]+", text or "") for text in texts]
    assert [actual[start:end] for start, end in pairwise(words.text_bounds)] == expected


def test_block_size_is_bounded_without_splitting_texts():
    batch = pa.record_batch({"text": ["aaa", None, "bbb", "c" * 20, "d"]})
    blocks = [block["text"].to_pylist() for block in split_text_batches([batch], 5)]
    assert blocks == [["aaa", None, "bbb"], ["c" * 20], ["d"]]


def test_every_row_is_tokenized(spark):
    df = add_conflicting_columns(documents(spark, make_edge_case_rows()), "ids")
    actual = collect_rows(tokenize(df, resolve_tokenizer_path(), END_OF_DOCUMENT_ID))
    expected = [
        (doc_id, ids_to_bytes(reference_token_ids(text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    actual = (
        tokenize(invalid_df, resolve_tokenizer_path(), END_OF_DOCUMENT_ID).first().ids
    )
    assert actual == ids_to_bytes(reference_token_ids("a\ufffdb"))
