"""Round-trip tests for grammar compression and token stores."""

import zlib
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from fieldlake.llm.grammar import compress
from fieldlake.llm.jobs import (
    END_OF_DOCUMENT_ID,
    token_store_checksums,
    resolve_tokenizer_path,
)
from fieldlake.llm.token_store import (
    read_documents,
    read_token_range,
    write_token_store,
)
from tests.helpers import configured, collect_rows
from tests.llm.corpus import (
    make_document_table,
    documents,
    ids_to_bytes,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    write_tables,
)

PHRASES = st.tuples(st.lists(st.integers(0, 4), max_size=6), st.integers(1, 12))
REPETITIVE_TOKEN_IDS = st.lists(PHRASES).map(
    lambda phrases: [i for ids, repeats in phrases for i in ids * repeats]
)
ROWS = [*make_edge_case_rows(), *((n, generate_text(n, n)) for n in range(-5, 120))]


@settings(deadline=None, max_examples=300)
@given(REPETITIVE_TOKEN_IDS, st.integers(2, 4), st.data())
def test_any_range_decodes_to_original_ids(ids, min_count, data):
    grammar = compress(np.array(ids, np.uint32), min_count)
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.decode(0, len(ids)).tolist() == ids
    assert grammar.decode(start, end).tolist() == ids[start:end]


@settings(deadline=None)
@given(REPETITIVE_TOKEN_IDS)
def test_compress_tracks_rule_lengths_and_replaces_all_frequent_pairs(ids):
    grammar = compress(np.array(ids, np.uint32))
    lengths = [1] * grammar.first_rule
    for left, right in zip(grammar.left, grammar.right):
        lengths.append(lengths[left] + lengths[right])
    assert grammar.lengths.tolist() == lengths[grammar.first_rule :]

    sequence = grammar.sequence.tolist()
    pair_counts = Counter(pair for pair in pairwise(sequence) if pair[0] != pair[1])
    for symbol, run in groupby(sequence):
        pair_counts[symbol, symbol] += len(list(run)) // 2
    assert max(pair_counts.values(), default=0) < 4


def test_repeated_passages_and_runs_compress_to_few_symbols():
    passage = np.random.default_rng(1).permutation(50_000)[:5_000]
    assert len(compress(np.tile(passage, 7)).sequence) <= 7
    assert len(compress(np.full(1_000_000, 70_000)).sequence) < 30


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "store")
    df = add_conflicting_columns(documents(spark, ROWS), "part")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_store(
            df, path, resolve_tokenizer_path(), END_OF_DOCUMENT_ID, shard_bytes=2_000
        )
    return path, read_documents(spark, path).orderBy("start").collect()


def test_store_returns_all_rows_ordered_by_doc_id(store):
    _, stored = store
    expected = Counter(
        (doc_id, ids_to_bytes(reference_token_ids(text))) for doc_id, text in ROWS
    )
    assert Counter((row.doc_id, row.ids) for row in stored) == expected
    assert (stored[0].doc_id, stored[0].start) == (None, 0)
    assert [row.doc_id for row in stored[1:]] == sorted(
        row.doc_id for row in stored[1:]
    )
    assert all(
        row.start + row.n_tokens == next_row.start for row, next_row in pairwise(stored)
    )


@pytest.mark.parametrize("wanted", [(17, 17), (-3, 60), (500, 600), (2_000, 2_000)])
def test_read_documents_filters_by_doc_id_range(spark, store, wanted):
    path, stored = store
    expected = [row for row in stored[1:] if wanted[0] <= row.doc_id <= wanted[1]]
    assert read_documents(spark, path, wanted).orderBy("start").collect() == expected


@pytest.mark.parametrize(
    ("start", "end"), [(0, 1), (777, 30_001), (50, 50), (10**9, 10**9 + 5)]
)
def test_read_token_range_returns_requested_slice(spark, store, start, end):
    path, stored = store
    actual = b"".join(
        ids for _, ids in collect_rows(read_token_range(spark, path, start, end))
    )
    assert actual == b"".join(row.ids for row in stored)[4 * start : 4 * end]


def test_write_fails_if_store_already_exists(spark, store):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_store(
            documents(spark, []), store[0], resolve_tokenizer_path(), END_OF_DOCUMENT_ID
        )


@pytest.mark.parametrize("rows", [[], [(7, "Second text."), (3, None)]])
def test_token_store_checksums_match_reference(spark, tmp_path, rows):
    input_dir = write_tables(tmp_path, documents=make_document_table(rows))
    expected, start = [], 0
    for doc_id, ids in sorted(
        (doc_id, reference_token_ids(text)) for doc_id, text in rows
    ):
        expected.append((doc_id, start, len(ids), zlib.crc32(ids_to_bytes(ids))))
        start += len(ids)
    assert collect_rows(token_store_checksums(spark, input_dir)) == expected
