"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from fieldlake.llm.jobs import read_corpus_table, repeated_span_report
from fieldlake.llm.substrings import remove_repeated_spans, split_into_unitigs
from tests.helpers import configured, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


def reference_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        words, removed = re.findall(r"[^\x20\x09-\x0d]+", text or ""), set()
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed),
            tuple(sorted(removed)),
            deduped_text,
        )
    return Counter(results[row] for row in rows)


def dedup(df, window, **options):
    results = Counter()
    for row in remove_repeated_spans(df, window, **options).collect():
        positions = tuple(pos for span in row.removed for pos in range(*span))
        results[row.doc_id, row.n_words, row.n_removed, positions, row.text] += 1
    return results


def generate_overlapping_rows(seed):
    """Generate texts from a three-word vocabulary so the graph has many branches and cycles."""
    rng = random.Random(seed)
    ids = rng.sample(range(-50, 50), 40)
    return [
        (i, " ".join(rng.choices(["a", "B", "é"], k=rng.randint(0, 60)))) for i in ids
    ]


@pytest.mark.parametrize("window", [1, 3, 7])
def test_deduplicates_overlapping_texts_across_blocks(spark, window):
    rows = generate_overlapping_rows(window)
    assert dedup(documents(spark, rows), window, block_bytes=200) == reference_dedup(
        rows, window
    )


@pytest.mark.parametrize("bits", [1, 9])
def test_fingerprint_collisions_do_not_affect_results(spark, bits):
    rows = [
        *generate_overlapping_rows(bits),
        (60, generate_text(90, 1)),
        (61, generate_text(99, 1)),
        (62, generate_text(99, 2)),
    ]
    actual = dedup(documents(spark, rows), 6, fingerprint_bits=bits, block_bytes=500)
    assert actual == reference_dedup(rows, 6)


def test_handles_edge_cases_long_duplicates_and_frequent_passages(spark):
    shared_rows = [
        (
            n,
            f"{generate_text(n, n)}\n{generate_text(55, 'shared')}\t{generate_text(9, -n)}",
        )
        for n in range(80)
    ]
    rows = [
        *make_edge_case_rows(),
        *shared_rows,
        (5_000, generate_text(10_000, "long")),
        (-1, generate_text(19, "shared")),
    ]
    actual = dedup(
        add_conflicting_columns(documents(spark, rows), "spans", "edge"),
        20,
        block_bytes=9_000,
    )
    assert actual == reference_dedup(rows, 20)


def test_salting_shared_passage_does_not_affect_results(spark, everything_hot):
    shared_rows = [
        (n, f"{generate_text(n % 7, n)} {generate_text(20 + n % 9, 'shared')}")
        for n in range(100, 160)
    ]
    rows = [*generate_overlapping_rows(5), *shared_rows, *shared_rows[:3]]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert dedup(documents(spark, rows), 5, block_bytes=900) == reference_dedup(
            rows, 5
        )


def test_passage_occurrences_are_distributed_across_partitions(spark):
    walks = spark.range(3_000).selectExpr(
        "id AS doc", "0L AS start", "0L AS edge", "900L AS edges"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, settings):
        by_partition = (
            split_into_unitigs(walks)
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
        )
        row_counts = [count for _, count in by_partition.count().collect()]
    assert sum(row_counts) == 3_000 and max(row_counts) < 2_000


def test_walks_are_split_at_overlap_boundaries(spark):
    walks = [("a", 0, 100, 10), ("b", 5, 100, 10), ("c", 2, 104, 3), ("d", 0, 500, 4)]
    occurrences_df = split_into_unitigs(
        spark.createDataFrame(walks, ["doc", "start", "edge", "edges"])
    )
    unitigs = defaultdict(list)
    for doc, start, edge, edges in collect_rows(occurrences_df):
        unitigs[edge, edges].append((doc, start))
    assert unitigs == {
        (100, 4): [("a", 0), ("b", 5)],
        (104, 3): [("a", 4), ("b", 9), ("c", 2)],
        (107, 3): [("a", 7), ("b", 12)],
        (500, 4): [("d", 0)],
    }


def test_empty_input_returns_no_rows(spark):
    assert dedup(documents(spark, []), 20) == Counter()


def test_repeated_span_report_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = collect_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*row[:3], sha256(row[4].encode()).hexdigest())
        for row in reference_dedup(rows, 20)
    ]
    assert collect_rows(repeated_span_report(spark, sample_dir)) == expected
