"""Test that packing preserves all tokens without overlap and matches a greedy reference."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fieldlake.llm.jobs import (
    END_OF_DOCUMENT_ID,
    packed_pieces,
    build_packing_manifest,
    resolve_tokenizer_path,
)
from fieldlake.llm.packing import (
    build_sequences,
    split_into_chunks,
    assign_chunks_to_sequences,
    plan_packs,
)
from fieldlake.llm.tokens import tokenize
from tests.llm.corpus import (
    documents,
    ids_to_bytes,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def reference_pack_sizes(lengths, capacity):
    pack_sizes = []
    for length in sorted(lengths, reverse=True):
        pack_sizes.sort()
        if pack_sizes and pack_sizes[0] + length <= capacity:
            pack_sizes[0] += length
        else:
            pack_sizes.append(length)
    return sorted(pack_sizes)


def get_contiguous_pack_sizes(chunks):
    pack_sizes = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.offset == pack_sizes[chunk.sequence_id]
        pack_sizes[chunk.sequence_id] += chunk.length
    assert list(pack_sizes) == list(range(len(pack_sizes)))
    return sorted(pack_sizes.values())


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40)))
def test_histogram_plan_matches_worst_fit_decreasing(histogram):
    patterns = plan_packs(histogram, 30)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: repeats * pattern.packs for length, repeats in pattern.parts}
        )
    pack_sizes = sorted(
        pattern.fill for pattern in patterns for _ in range(pattern.packs)
    )
    assert packed_counts == histogram
    assert pack_sizes == reference_pack_sizes(Counter(histogram).elements(), 30)
    assert len(patterns) <= 2 * len(histogram)


def test_plan_size_does_not_grow_with_chunk_count():
    patterns = plan_packs({3000: 10**12, 1000: 10**12, 8: 10**13}, 4096)
    assert len(patterns) <= 6
    assert sum(pattern.packs for pattern in patterns) == 10**12


@pytest.mark.parametrize("length", [None, 0, 31])
def test_rejects_invalid_chunk_lengths(length):
    with pytest.raises(ValueError, match="from 1 to 30"):
        plan_packs({length: 1}, 30)


def test_manifest_covers_each_token_once_for_edge_case_rows(spark):
    docs = add_conflicting_columns(
        documents(spark, make_edge_case_rows()), "length", "sequence_id"
    )
    chunks = build_packing_manifest(docs).collect()
    expected = Counter(
        (
            doc_id,
            start,
            len(chunk_tokens),
            zlib.crc32(ids_to_bytes(chunk_tokens)),
            len(ids),
        )
        for doc_id, ids in (
            (doc_id, reference_token_ids(text))
            for doc_id, text in make_edge_case_rows()
        )
        for start, chunk_tokens in (
            (i, ids[i : i + 4096]) for i in range(0, len(ids), 4096)
        )
    )
    assert Counter(chunk[:5] for chunk in chunks) == expected
    assert get_contiguous_pack_sizes(chunks) == reference_pack_sizes(
        [chunk.length for chunk in chunks], 4096
    )


def test_sequences_contain_assigned_chunks_with_skewed_lengths(spark):
    texts = [generate_text(n, n) for n in range(60)] + ["the same short text"] * 200
    tokenized = tokenize(
        documents(spark, enumerate(texts)), resolve_tokenizer_path(), END_OF_DOCUMENT_ID
    )
    chunks = split_into_chunks(tokenized, 50).selectExpr(
        "*", "'extra' AS rank", "-1 AS `offset`"
    )
    assignments = assign_chunks_to_sequences(chunks, 50, slices=7)
    sequences = {
        row.sequence_id: row
        for row in build_sequences(assignments, 50, pad_id=9).collect()
    }

    reconstructed = defaultdict(bytes)
    for chunk in assignments.orderBy("doc_id", "start").collect():
        sequence = sequences[chunk.sequence_id]
        assert chunk.offset in sequence.offsets and chunk.rank == "extra"
        reconstructed[chunk.doc_id] += sequence.ids[4 * chunk.offset :][
            : 4 * chunk.length
        ]
    assert list(reconstructed.values()) == [
        ids_to_bytes(reference_token_ids(text)) for text in texts
    ]
    for sequence in sequences.values():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 50 - sequence.n_tokens
        assert sequence.ids[4 * sequence.n_tokens :] == ids_to_bytes([9] * padding)


def test_empty_input_returns_empty_manifest(spark):
    assert build_packing_manifest(documents(spark, [])).collect() == []


def test_sample_corpus_padding_is_below_one_percent(spark, sample_dir):
    pack_sizes = get_contiguous_pack_sizes(packed_pieces(spark, sample_dir).collect())
    assert max(pack_sizes) <= 4096
    assert sum(pack_sizes) > 0.99 * 4096 * len(pack_sizes)
