"""Test SimHash fingerprints, BK-trees and near-duplicate grouping against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldlake.llm.bktree import BKTree
from fieldlake.llm.jobs import near_duplicate_components, read_corpus_table
from fieldlake.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    group_near_duplicates,
)
from fieldlake.operators.skew import HOT_KEY_ROWS_SETTING
from tests.helpers import configured, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)

VALUES = (
    st.integers(0, 2**64 - 1) | st.integers(0, 255) | st.integers(2**64 - 64, 2**64 - 1)
)


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(values, radius):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    components = reference_components(values, find_pairs_within_radius(values, 4))
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return Counter(
        (
            doc_id,
            value,
            min((i for i, v in rows_with_id if v in components[value]), default=None),
        )
        for doc_id, value in fingerprints
    )


def generate_near_duplicates(count, seed):
    rng = random.Random(seed)
    words = generate_text(400, seed).split()
    for _ in range(count):
        words[rng.randrange(len(words))] = "changed"
        yield " ".join(words)


@settings(deadline=None)
@given(
    st.lists(VALUES, min_size=1, max_size=200),
    st.lists(VALUES, min_size=1),
    st.integers(0, 64),
)
def test_bktree_radius_search_matches_brute_force(values, queries, radius):
    tree = BKTree.build(np.array(values, np.uint64))
    levels = tree.search(np.array(queries, np.uint64), radius)
    actual = [
        (q, int(tree.values[n]))
        for query_ids, node_ids in levels
        for q, n in zip(query_ids, node_ids)
    ]
    pairs = ((i, value) for i in range(len(queries)) for value in set(values))
    assert sorted(actual) == sorted(
        p for p in pairs if (queries[p[0]] ^ p[1]).bit_count() <= radius
    )


@pytest.mark.parametrize(
    ("radius", "limit", "join"), [(4, 10**9, "Broadcast"), (9, 0, "SortMerge")]
)
def test_edge_components_match_brute_force_with_oversized_shards(
    spark, radius, limit, join
):
    rng, values = random.Random(radius), set()
    for cluster_size in (1, 1, 2, 5, 30, 30, 250):
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 2))
            )
            values.add((centre ^ flip_mask) - 2**63)
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    edges = find_hamming_edges(
        fingerprints, radius, tree_size=8, max_broadcast_bytes=limit
    )
    assert join in get_physical_plan(edges)
    assert reference_components(values, edges.collect()) == reference_components(
        values, find_pairs_within_radius(values, radius)
    )


def test_grouping_handles_edge_cases_exact_duplicates_and_transitive_matches(spark):
    texts = [
        *generate_near_duplicates(60, 1),
        *[generate_text(50, 2)] * 80,
        generate_text(50, 2).upper(),
        *generate_near_duplicates(5, 3),
    ]
    rows = [*make_edge_case_rows(), *zip(range(500, 0, -1), texts)]
    docs = add_conflicting_columns(documents(spark, rows), "fingerprint")
    groups = group_near_duplicates(docs, tree_size=16)
    actual = Counter(
        (i, value % 2**64, component) for i, value, component in groups.collect()
    )
    assert actual == reference_groups(rows)


def test_salting_spreads_hot_fingerprint_across_partitions(spark):
    rows = list(
        enumerate([*generate_near_duplicates(40, 1), *[generate_text(30, 2)] * 400])
    )
    salting_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        HOT_KEY_ROWS_SETTING: "20",
    }
    with configured(spark, salting_conf):
        groups = group_near_duplicates(documents(spark, rows))
        actual = groups.selectExpr("*", "spark_partition_id() AS task").collect()
    assert Counter(
        (i, value % 2**64, component) for i, value, component, _ in actual
    ) == reference_groups(rows)
    assert max(Counter(row.task for row in actual).values()) < 300


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(80, seed) for seed in range(3))
    unique_rows = [(1, text_a), (1, text_b), (None, text_c), (8, None)]
    duplicate_rows = [(1, text_a), (2, text_a.upper()), (None, text_b), (9, " ")]
    result = drop_near_duplicates(
        add_conflicting_columns(
            documents(spark, unique_rows + duplicate_rows), "keeper"
        )
    )
    assert collect_rows(result) == collect_rows(
        add_conflicting_columns(documents(spark, unique_rows), "keeper")
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = sorted(
        (i, f"{value:016x}", component)
        for i, value, component in reference_groups(rows)
    )
    assert collect_rows(near_duplicate_components(spark, sample_dir)) == expected
