"""Test weighted SimHash against a Python reference and block-table search against brute force."""

import random
import re
from itertools import combinations
from statistics import mean

import pytest
import xxhash

from fieldlake.llm.fingerprints import (
    fingerprint_to_hex,
    count_near_duplicates,
    fingerprint_documents,
    hamming_similarity,
    find_near_duplicate_pairs,
    aggregate_simhash,
)
from tests.helpers import configured, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)


def to_signed_int64(bits):
    return int.from_bytes(bits.to_bytes(8), signed=True)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    words = (text or "").lower().encode().split()
    bit_sums = [0] * 64
    for start in range(max(len(words) - 2, 1)):
        shingle = (words[start : start + 3] + [b""] * 3)[:3]
        shingle_hash = 42
        for word in shingle:
            shingle_hash = xxhash.xxh64_intdigest(word, shingle_hash)
        weight = sum(map(len, shingle))
        for bit in range(64):
            bit_sums[bit] += weight if shingle_hash >> bit & 1 else -weight
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_sums[bit] > 0))


def generate_fingerprints(seed):
    """Generate boundary values, small random near-duplicate clusters and one dense cluster."""
    rng = random.Random(seed)

    def make_cluster(size, num_variable_bits, max_flips):
        centre = rng.getrandbits(64)
        variable_bits = rng.sample(range(64), num_variable_bits)
        flips = (
            rng.sample(variable_bits, rng.randint(0, max_flips)) for _ in range(size)
        )
        return [
            to_signed_int64(centre ^ sum(1 << bit for bit in positions))
            for positions in flips
        ]

    small_clusters = [
        value for _ in range(60) for value in make_cluster(rng.randint(1, 6), 64, 3)
    ]
    return [0, -1, -(2**63), *small_clusters, *make_cluster(300, 14, 6)]


def test_edge_case_fingerprints_match_reference(spark):
    rows = make_edge_case_rows()
    result_df = fingerprint_documents(
        add_conflicting_columns(documents(spark, rows), "words", "hash", "weight")
    )
    expected = {(doc_id, reference_fingerprint(text)) for doc_id, text in rows}
    assert sorted(collect_rows(result_df), key=repr) == sorted(expected, key=repr)
    assert [reference_fingerprint(text) for text in (None, "", " \n")] == [0, 0, 0]


def test_simhash_uses_weighted_majority_and_resolves_ties_to_zero(spark):
    terms = [
        (1, 0b0110, 5.0),
        (1, 0b1010, 2.0),
        (1, 0b1001, 2.0),
        (2, -1, 1.0),
        (2, 1, 1.0),
    ]
    result_df = aggregate_simhash(
        spark.createDataFrame(terms, "id int, hash bigint, weight double"), ["id"]
    )
    assert collect_rows(result_df) == [(1, 0b0110), (2, 1)]


def test_hamming_distance_increases_as_more_words_are_replaced(spark):
    prefix_lengths = (400, 390, 300, 0)
    rows = [
        (
            10 * n + level,
            " ".join(
                generate_text(400, n).split()[:length]
                + generate_text(400, -n).split()[length:]
            ),
        )
        for n in range(1, 21)
        for level, length in enumerate(prefix_lengths)
    ]
    fingerprints = dict(collect_rows(fingerprint_documents(documents(spark, rows))))
    minor_edit_dist, major_edit_dist, unrelated_dist = (
        mean(
            distance(fingerprints[10 * n], fingerprints[10 * n + level])
            for n in range(1, 21)
        )
        for level in (1, 2, 3)
    )
    assert minor_edit_dist < 7 < major_edit_dist < 20 and 28 < unrelated_dist < 36


def test_hamming_similarity_and_hex_encoding(spark):
    pair_df = spark.sql("SELECT -1L AS first, 255L AS second")
    result_df = pair_df.select(
        hamming_similarity("first", "second"),
        fingerprint_to_hex("first"),
        fingerprint_to_hex("second"),
    )
    assert collect_rows(result_df) == [(8 / 64, "f" * 16, "0" * 14 + "ff")]


@pytest.mark.parametrize(
    ("radius", "blocks", "max_bucket"),
    [(3, 6, 256), (3, 4, 16), (5, 7, 32), (1, 2, 2), (0, 1, 1)],
)
def test_near_duplicate_pairs_match_brute_force(spark, radius, blocks, max_bucket):
    values = generate_fingerprints(radius)
    df = spark.createDataFrame(
        [(value,) for value in [*values, None]], "fingerprint bigint"
    )
    all_pairs = (
        (*pair, distance(*pair)) for pair in combinations(sorted(set(values)), 2)
    )
    expected = [pair for pair in all_pairs if pair[2] <= radius]
    assert (
        collect_rows(find_near_duplicate_pairs(df, radius, blocks, max_bucket))
        == expected
    )


def test_counts_near_duplicates_per_document_with_skewed_fingerprints(
    spark, everything_hot
):
    values = generate_fingerprints("counts")
    rows = list(enumerate(values + values[-1:] * (len(values) // 2)))
    df = spark.createDataFrame([*rows, (-1, None)], "doc_id bigint, fingerprint bigint")
    expected = [(-1, None, None, None)]
    for doc_id, value in rows:
        neighbour_ids = [
            other_id for other_id, other in rows if distance(value, other) <= 3
        ]
        expected.append((doc_id, value, len(neighbour_ids) - 1, min(neighbour_ids)))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            collect_rows(
                count_near_duplicates(add_conflicting_columns(df, "size", "first"))
            )
            == expected
        )


def test_handles_empty_input_and_avoids_python_udfs_and_cross_joins(spark):
    fingerprints_df = fingerprint_documents(documents(spark, []))
    assert count_near_duplicates(fingerprints_df).isEmpty()
    docs_df = spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_physical_plan(find_near_duplicate_pairs(fingerprint_documents(docs_df)))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_rejects_max_bucket_too_small_for_radius(spark):
    with pytest.raises(ValueError, match="max_bucket"):
        find_near_duplicate_pairs(
            spark.sql("SELECT 1L AS fingerprint"), radius=5, max_bucket=16
        )
