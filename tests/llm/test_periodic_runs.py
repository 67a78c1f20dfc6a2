"""Test periodic run detection against a brute-force search over all periods and positions."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldlake.llm.arrays import lengths_to_offsets
from fieldlake.llm.periodic_runs import collapse_runs, find_runs, find_minimizers
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)


def reference_runs(words, min_words=6, min_repeats=4):
    """Find periodic runs by brute force and return (start, length, period) tuples."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        mismatches = np.flatnonzero(symbols[period:] != symbols[:-period])
        boundaries = np.array([-1, *mismatches, len(words) - period])
        lengths = np.diff(boundaries) - 1 + period
        for index in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            min_periods.setdefault(
                (int(boundaries[index]) + 1, int(lengths[index])), period
            )
    return sorted(
        ((*span, period) for span, period in min_periods.items()), key=lambda r: r[::2]
    )


def reference_collapse(words):
    """Return the runs and the words remaining after collapsing each run to its first period."""
    runs = reference_runs(words)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return runs, [word for i, word in enumerate(words) if i not in dropped]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_runs_in_batch(*sequences, **thresholds):
    """Search sequences in one batch and return the runs of each in ``reference_runs`` format."""
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    symbols = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int64
    )
    runs = find_runs(symbols, offsets, **thresholds).T.tolist()
    return [
        [
            (start - low, end - start, period)
            for start, end, period in runs
            if low <= start < high
        ]
        for low, high in zip(offsets.tolist(), offsets[1:].tolist())
    ]


def generate_nested_repeats(rng, depth):
    """Generate nested repeats with random truncation and trailing noise."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 6))
    pattern = generate_nested_repeats(rng, depth - 1) + generate_nested_repeats(
        rng, rng.randrange(depth)
    )
    return (pattern * 6)[
        : int(len(pattern) * rng.uniform(3.5, 5))
    ] + generate_nested_repeats(rng, 0)


@pytest.mark.parametrize("period", [*range(1, 70), 127, 128, 129, 255, 256, 1_000])
def test_detects_runs_at_minimum_length_but_not_below(period):
    length = max(6, 4 * period)
    run = (list(range(10, 10 + period)) * 6)[:length]
    assert find_runs_in_batch(run, run[:-1], [1, 2, *run, 3], [*run[1:], 4]) == [
        [(0, length, period)],
        [],
        [(2, length, period)],
        [],
    ]


@pytest.mark.parametrize("seed", range(30))
def test_nested_and_overlapping_runs(seed):
    rng = random.Random(seed)
    sequences = [generate_nested_repeats(rng, rng.randint(0, 3)) for _ in range(6)]
    assert find_runs_in_batch(*sequences) == [
        reference_runs(sequence) for sequence in sequences
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 1), max_size=80), max_size=4), st.integers(4, 6)
)
def test_binary_sequence_runs_match_brute_force(sequences, min_repeats):
    expected = [reference_runs(sequence, 5, min_repeats) for sequence in sequences]
    assert (
        find_runs_in_batch(*sequences, min_words=5, min_repeats=min_repeats) == expected
    )


def test_ignores_triple_repeats_in_fibonacci_word():
    previous, fibonacci_word = [0], [0, 1]
    while len(fibonacci_word) < 100_000:
        previous, fibonacci_word = fibonacci_word, fibonacci_word + previous
    assert find_runs_in_batch(fibonacci_word) == [[]]


def test_runs_do_not_cross_document_boundaries():
    assert find_runs_in_batch(*[list(range(40))] * 8) == [[]] * 8


@given(st.lists(st.integers(1, 9), min_size=4, max_size=40), st.integers(1, 4))
def test_minimizers_match_sliding_window_minima(values, width):
    windows = [range(start, start + width) for start in range(len(values) - width + 1)]
    expected = {
        i
        for window in windows
        for i in window
        if values[i] == min(values[j] for j in window)
    }
    assert set(find_minimizers(np.array(values, np.uint64), width)) == expected


def test_collapse_matches_brute_force_on_edge_cases_and_repetitive_text(spark):
    repetitive_rows = [
        (
            1,
            f"{generate_text(20, 1)} "
            + f"{generate_text(11, 2)}\n" * 5
            + generate_text(7, 3),
        ),
        (2, "ha " * 7 + "Ha ho " * 4 + "ho " * 6),
        (3, f"{generate_text(2_500, 4)} \t " * 4),
    ]
    rows = [
        row for row in make_edge_case_rows() if len(row[1] or "") < 100_000
    ] + repetitive_rows
    result = collapse_runs(
        add_conflicting_columns(documents(spark, rows), "runs", "N_WORDS")
    )
    assert result.columns[2:] == [
        *CONFLICTING_COLUMN_NAMES,
        "text",
        "n_words",
        "n_dropped",
        "runs",
    ]

    expected = []
    for doc_id, text in rows:
        runs, retained_words = reference_collapse(words := split_words(text))
        expected.append(
            (
                doc_id,
                " ".join(retained_words),
                len(words),
                len(words) - len(retained_words),
                runs,
            )
        )
    actual = [
        (r.doc_id, *r[-4:-1], [tuple(run) for run in r.runs]) for r in result.collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def reference_collapsed_text(text):
    """Remove the words after each run's first period, along with their leading whitespace."""
    runs = reference_runs(split_words(text))
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    tokens = re.findall(r"\s*\S+|\s+", text or "", re.ASCII)
    return "".join(token for i, token in enumerate(tokens) if i not in dropped)


def test_keep_layout_preserves_newlines_and_indentation(spark):
    clean = "\tdef f():\r\n\t\treturn 'é'\n\n"
    repetitive = "Menu\n" + "  - buy now\n" * 5 + "\nEnd "
    result = collapse_runs(
        documents(spark, [(1, clean), (2, repetitive)]), keep_layout=True
    )
    assert sorted(result.select("doc_id", "text").collect()) == [
        (1, clean),
        (2, "Menu\n  - buy now\n\nEnd "),
    ]


def test_keep_layout_matches_brute_force(spark):
    rng = random.Random(0)
    separators = [" ", "  ", "\n", "\r\n\t"]
    repetitive_texts = [
        "".join(
            f"wört{symbol}{rng.choice(separators)}"
            for symbol in generate_nested_repeats(rng, i % 3)
        )
        for i in range(40)
    ]
    rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 100_000]
    rows += enumerate(
        [*repetitive_texts, *map(str.strip, repetitive_texts), "", " \n", None]
    )
    result = collapse_runs(documents(spark, rows), keep_layout=True).select(
        "doc_id", "text"
    )
    expected = [(doc_id, reference_collapsed_text(text)) for doc_id, text in rows]
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(expected, key=repr)
    assert (
        collapse_runs(documents(spark, [(1, None)]), keep_layout=True).first().text
        == ""
    )


def test_searches_long_text_without_truncation(spark):
    pattern = generate_text(90_000, "unit")
    text = f"{generate_text(200_000, 'head')} END " + f"{pattern} " * 4
    (row,) = collapse_runs(documents(spark, [(1, text)]).select("text")).collect()
    assert (200_001, 360_000, 90_000) in map(tuple, row.runs)
    assert row.text.endswith(f"END {pattern}")


def test_collapse_handles_empty_input_and_does_not_shuffle(spark):
    assert collapse_runs(documents(spark, [])).isEmpty()
    docs = spark.range(3).selectExpr("string(id) AS text")
    assert "Exchange" not in get_physical_plan(collapse_runs(docs))


def test_rejects_min_repeats_below_four(spark):
    with pytest.raises(ValueError, match="4 periods"):
        collapse_runs(documents(spark, []), min_repeats=3)
