"""Test that benchmark decontamination reports exact edit distances and meets its recall target."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fieldlake.llm.cgk import embed, infix_distance, infix_distances
from fieldlake.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    mark_contamination,
)
from fieldlake.llm.jobs import benchmark_contamination, read_corpus_table
from tests.helpers import configured, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

BENCHMARK_ITEMS = [
    generate_text(length, f"item {length}")
    for length in (10, 14, 15, 19, 25, 33, 40, 59, 90, 150)
]


def plain_distance(passage, text):
    row = [0] * (len(text) + 1)
    for i, passage_word in enumerate(passage, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (passage_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def edited(item, num_edits, rng):
    words = item.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], ["swapped"], ["added", words[pos]]])
    return " ".join(words)


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id bigint, text string")


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_distance_matches_dynamic_programming(passage, text):
    assert infix_distance(passage, text) == plain_distance(passage, text)


@given(st.lists(st.integers(0, 3), min_size=1, max_size=30), st.randoms())
def test_vectorized_distances_match_dynamic_programming(words, rng):
    spans = np.sort([rng.sample(range(len(words) + 1), 2) for _ in range(10)])
    passages, texts = (
        (np.array(words), *bounds.T) for bounds in (spans[:5], spans[5:])
    )
    slices = [words[start:end] for start, end in spans]
    assert infix_distances(passages, texts).tolist() == list(
        map(plain_distance, slices[:5], slices[5:])
    )


def test_cgk_embeddings_realign_after_insertion():
    rng = np.random.default_rng(0)
    words = rng.integers(2**64, size=300, dtype=np.uint64)
    shifted = np.insert(words, 5, 12345)
    hamming_distances = []
    for _ in range(41):
        step_seeds = rng.integers(2**64, size=400, dtype=np.uint64) | np.uint64(1)
        first, second = (
            seq[embed(seq, np.array([0]), step_seeds)] for seq in (words, shifted)
        )
        hamming_distances.append((first != second).sum())
    assert np.median(hamming_distances) < 20


def test_index_has_high_recall_and_exact_distances_at_max_edits():
    rng = random.Random(1)
    index = BenchmarkIndex(
        pa.table({"item_id": range(10), "text": BENCHMARK_ITEMS}), 0.2, 0.98, seed=0
    )
    item_ids = [n % 10 for n in range(600)]
    copies = [
        edited(BENCHMARK_ITEMS[i], len(BENCHMARK_ITEMS[i].split()) // 5, rng)
        for i in item_ids
    ]
    texts = [
        f"{generate_text(n % 7, n)} {copy} {generate_text(n % 5, -n)}"
        for n, copy in enumerate(copies)
    ]
    matches_per_text = index.matches(pa.array(texts)).to_pylist()
    assert sum(map(bool, matches_per_text)) >= 0.96 * len(texts)
    for item_id, text, matches in zip(item_ids, texts, matches_per_text):
        distance = plain_distance(BENCHMARK_ITEMS[item_id].split(), text.split())
        assert matches in ([], [{"item_id": item_id, "distance": distance}])


def changed(words, edit_type, evenly_spaced, rng):
    """Apply the maximum allowed number of ``edit_type`` edits and return the resulting text."""
    words, num_edits = list(words), len(words) // 5
    spaced_positions = range(rng.randrange(5), 5 * num_edits, 5)
    for pos in sorted(
        spaced_positions if evenly_spaced else rng.sample(range(len(words)), num_edits),
        reverse=True,
    ):
        replacements = {
            "deleted": [],
            "replaced": ["swapped"],
            "inserted": ["added", words[pos]],
        }
        words[pos : pos + 1] = replacements.get(
            edit_type, rng.choice(list(replacements.values()))
        )
    return " ".join(words)


def test_recall_against_brute_force_for_each_edit_type(spark):
    rng = random.Random(3)
    edit_types = ("deleted", "inserted", "replaced", "mixed")
    items = [
        generate_text(n, f"edited {n}").split()
        for n in (10, 11, 15, 20, 30, 45, 70, 100, 140, 200)
    ]
    cases = [
        (edit_type, evenly_spaced)
        for edit_type in edit_types
        for evenly_spaced in (False, True)
    ]
    copies = [
        changed(item, *case, rng) for case in cases for item in items for _ in range(12)
    ]
    texts = [
        f"{generate_text(n % 9, n)} {copy} {generate_text(n % 7, -n)}"
        for n, copy in enumerate(copies)
    ]
    expected = {
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := infix_distance(item, text.split())) <= len(item) // 5
    }
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    marked_df = mark_contamination(documents(spark, enumerate(texts)), benchmark_df)
    actual = set(collect_rows(marked_df.selectExpr("doc_id", "inline(matches)")))
    assert actual <= expected and len(expected) >= len(texts)
    for case_index, case in enumerate(cases):
        case_matches = {
            match
            for match in expected
            if match[0] * len(cases) // len(texts) == case_index
        }
        assert len(actual & case_matches) >= 0.95 * len(case_matches), case


def get_matches_and_peak_bytes(items, text):
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}), 0.2, 0.98, 0
    )
    tracemalloc.start()
    try:
        (matches,) = index.matches(pa.array([text])).to_pylist()
        return [match["item_id"] for match in matches], tracemalloc.get_traced_memory()[
            1
        ]
    finally:
        tracemalloc.stop()


def test_shared_instruction_prefix_avoids_per_item_python_calls(monkeypatch):
    instruction = generate_text(25, "instruction")
    calls = []
    items = [
        f"{instruction} {generate_text(15, f'question {n}')}" for n in range(8_000)
    ]

    def infix_distance_spy(passage, text):
        calls.append(passage)
        return infix_distance(passage, text)

    monkeypatch.setattr(
        "fieldlake.llm.decontamination.infix_distance", infix_distance_spy
    )
    distractors = " ".join(f"{instruction} {generate_text(125, n)}" for n in range(20))
    matched_ids, peak_bytes = get_matches_and_peak_bytes(
        items, f"{distractors} {items[77]}"
    )
    assert matched_ids == [77] and len(calls) == 1 and peak_bytes < 100 << 20


def test_searches_long_repetitive_text_in_bounded_memory():
    items = [
        " ".join(["0"] * (40 - n % 12) + generate_text(n % 12, n).split())
        for n in range(40)
    ]
    matched_ids, peak_bytes = get_matches_and_peak_bytes(items, "0 " * 100_000)
    assert (
        matched_ids == [n for n in range(40) if n % 12 <= 8] and peak_bytes < 100 << 20
    )


def test_marks_reformatted_copies_but_not_partial_or_reordered_text(spark):
    words = BENCHMARK_ITEMS[6].split()
    expected_by_text = {
        BENCHMARK_ITEMS[0]: [(0, 0)],
        f"{generate_text(20_000, 1)} {BENCHMARK_ITEMS[9]}": [(9, 0)],
        "“"
        + ",\n".join(words).upper()
        + f"” {BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[1]}": [(1, 0), (6, 0)],
        " ".join([*words[:20], "2024", *words[21:]]): [(6, 1)],
        "题目：天地玄黄，宇宙洪荒。": [(None, 0)],
        " ".join(words[:20]): [],
        " ".join(words[20:]): [],
        " ".join(words[20:] + words[:20]): [],
    }
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (1, BENCHMARK_ITEMS[1]),
        (20, None),
        (21, "?!"),
        (None, "天地玄黄宇宙洪荒"),
    ]
    docs_df = documents(spark, enumerate(expected_by_text), partitions=1)
    marked_df = mark_contamination(
        docs_df, add_conflicting_columns(benchmark(spark, items)), block_bytes=1_200
    )
    assert {
        row.text: list(map(tuple, row.matches)) for row in marked_df.collect()
    } == expected_by_text


def test_drop_contaminated_preserves_clean_edge_case_rows(spark):
    contaminated_rows = [
        (2_000, f"Quiz: {BENCHMARK_ITEMS[4]}"),
        (None, BENCHMARK_ITEMS[2]),
        (None, BENCHMARK_ITEMS[2]),
    ]
    docs_df, clean_df = (
        add_conflicting_columns(documents(spark, rows), "matches")
        for rows in (make_edge_case_rows() + contaminated_rows, make_edge_case_rows())
    )
    assert collect_rows(
        drop_contaminated(docs_df, benchmark(spark, enumerate(BENCHMARK_ITEMS)))
    ) == collect_rows(clean_df)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_multi_block_benchmark_matches_single_block_result(
    spark, everything_hot, broadcast_limit
):
    contaminated_rows = [(None, " ".join(BENCHMARK_ITEMS))] * 8 + [
        (2_000, f"Quiz: {BENCHMARK_ITEMS[4]}")
    ]
    docs_df = add_conflicting_columns(
        documents(spark, make_edge_case_rows() + contaminated_rows),
        "digest",
        "earlier",
        "partition",
    )
    benchmark_df = benchmark(spark, enumerate(BENCHMARK_ITEMS))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        multi_block_rows = collect_rows(
            mark_contamination(docs_df, benchmark_df, block_bytes=1_000)
        )
    assert multi_block_rows == collect_rows(mark_contamination(docs_df, benchmark_df))


def test_handles_single_word_items_and_empty_tables(spark):
    docs_df = documents(spark, [(1, "Yes."), (2, "no")])
    benchmark_df = benchmark(spark, [(1, "yes")])
    assert collect_rows(drop_contaminated(docs_df, benchmark_df), "doc_id") == [(2,)]
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 2
    assert mark_contamination(documents(spark, []), benchmark_df).collect() == []


@pytest.mark.parametrize("options", [{"max_edit_share": 0.5}, {"target_recall": 1}])
def test_rejects_out_of_range_options(spark, options):
    with pytest.raises(ValueError, match="must be in"):
        mark_contamination(documents(spark, []), benchmark(spark, []), **options)


def test_job_finds_all_exact_matches_in_sample_corpus(spark, sample_dir):
    docs = collect_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    items = collect_rows(
        read_corpus_table(spark, sample_dir, "benchmark"), "item_id", "text"
    )
    exact_matches = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, passage in items
        if passage in text
    }
    report = benchmark_contamination(spark, sample_dir).collect()
    assert len(report) == len(docs)
    assert exact_matches and exact_matches <= {
        (row.doc_id, item_id) for row in report for item_id in row.item_ids
    }
    assert all(row.contaminated == bool(row.item_ids) for row in report)
