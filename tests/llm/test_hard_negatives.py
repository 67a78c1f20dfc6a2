"""Test residue arithmetic against Python integers and negative mining against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException

from fieldlake.llm.hard_negatives import mine_hard_negatives
from fieldlake.llm.residues import PRIMES, ResidueMatrix, inner_products, select_primes
from tests.helpers import collect_rows
from tests.llm.corpus import add_conflicting_columns


def table(spark, rows):
    schema = "vec_id bigint, label int, embedding array<double>"
    return spark.createDataFrame(rows, schema).repartition(3)


def reference_triples(
    rows, anchors, positives=5, negatives=5, window_percent=(80, 100)
):
    def quantize_valid_rows(input_rows):
        return {
            (vec_id, label, tuple(math.floor(256 * x) for x in vector))
            for vec_id, label, vector in input_rows
            if None not in (vec_id, label, vector, *(vector or ()))
            and all(map(math.isfinite, vector))
        }

    corpus, (low, high), triples = quantize_valid_rows(rows), window_percent, []
    for anchor_id, anchor_label, anchor in quantize_valid_rows(anchors):
        scored = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, label, vector in corpus
            if vec_id != anchor_id
        )
        same_label = [
            (vec_id, -score) for score, vec_id, is_positive in scored if is_positive
        ]
        other_label = [
            (vec_id, -score) for score, vec_id, is_positive in scored if not is_positive
        ]
        for positive_id, pos_score in same_label[:positives]:
            hard_negatives = [
                row
                for row in other_label
                if low * pos_score <= 100 * row[1] <= high * pos_score
            ]
            for rank, (negative_id, neg_score) in enumerate(
                hard_negatives[:negatives], 1
            ):
                triples.append(
                    (anchor_id, positive_id, rank, negative_id, pos_score, neg_score)
                )
    return sorted(triples)


def generate_labelled_vectors(count, dimension, scale=1.0):
    rng = random.Random(count)
    return [
        (vec_id, rng.randrange(3), [rng.gauss(0, scale) for _ in range(dimension)])
        for vec_id in range(count)
    ]


@pytest.mark.parametrize(
    ("largest", "width"),
    [(0, 3), (1, 1), (150, 64), (125, 5_000), (10**5, 300), (2**29, 15)],
)
def test_inner_products_are_exact_at_boundary_values(largest, width):
    rng = np.random.default_rng(width)
    left, right = (
        rng.integers(-largest, largest + 1, (n_rows, width)) for n_rows in (7, 9)
    )
    left[0], right[0], right[1] = largest, largest, -largest
    expected = left.astype(object) @ right.astype(object).T
    assert (
        inner_products(ResidueMatrix(left), ResidueMatrix(right)).tolist()
        == expected.tolist()
    )


def test_selects_minimum_number_of_primes():
    assert [len(select_primes(bound)) for bound in (0, 125, 126, 30_245, 30_246)] == [
        1,
        1,
        2,
        2,
        3,
    ]
    assert select_primes(2**63 - 1) == PRIMES


@pytest.mark.parametrize("size", [0.3, 1e5])
def test_mining_matches_brute_force_across_multiple_tiles(spark, size):
    rows = generate_labelled_vectors(2_500, 8, size)
    anchors = rows[::10]
    result = mine_hard_negatives(table(spark, rows).coalesce(1), table(spark, anchors))
    assert collect_rows(result) == reference_triples(rows, anchors) != []


def test_mining_with_small_anchor_blocks_and_custom_settings(spark):
    rows = generate_labelled_vectors(200, 4)
    anchors = rows[::30]
    settings = dict(positives=2, negatives=3, window_percent=(50, 95))
    input_dfs = table(spark, rows), table(spark, anchors)
    result = mine_hard_negatives(*input_dfs, **settings, block_bytes=400)
    assert collect_rows(result) == reference_triples(rows, anchors, **settings) != []


def test_window_bounds_are_inclusive_and_ties_break_by_lowest_id(spark):
    scores = {1: 1, 2: 101, 3: 102, 4: 101, 5: 101, 6: 81, 7: 80}
    rows = [
        (vec_id, int(vec_id > 2), [score / 256]) for vec_id, score in scores.items()
    ]
    result = mine_hard_negatives(table(spark, rows), table(spark, rows[:1]))
    assert collect_rows(result, "rank", "negative_id", "negative_score") == [
        (1, 4, 101),
        (2, 5, 101),
        (3, 6, 81),
    ]


def test_ties_break_by_lowest_id_across_tiles_when_window_is_full(spark):
    rows = [(vec_id, int(vec_id > 1), [1.0]) for vec_id in range(5_000)]
    vectors = (
        table(spark, rows).coalesce(1).sortWithinPartitions("vec_id", ascending=False)
    )
    result = mine_hard_negatives(vectors, table(spark, rows[:1]))
    assert collect_rows(result, "rank", "negative_id") == [
        (rank, rank + 1) for rank in range(1, 6)
    ]


def test_mining_handles_edge_cases_and_heavily_duplicated_vector(spark):
    invalid = [[1.0, None], [math.nan, 1.0], [1.0, math.inf], [-math.inf], None]
    ragged = [[], [0.0, 0.0], [0.0, 0.0], [2.0], [1.0, 1.0, 9.0], [-0.001, -3.0]]
    rows = generate_labelled_vectors(60, 2) + [
        (100 + n, n % 3, [1.0, 1.0]) for n in range(35)
    ]
    rows += [(200 + n, n % 2, vector) for n, vector in enumerate(invalid + ragged)]
    rows += [
        (None, 1, [1.0, 1.0]),
        (300, None, [1.0, 1.0]),
        (301, 77, [1.0, 1.0]),
        *rows[:20],
    ]
    vectors = add_conflicting_columns(
        table(spark, rows), "vector", "score", "anchor_id", "low", "x"
    )
    assert collect_rows(mine_hard_negatives(vectors, vectors)) == reference_triples(
        rows, rows
    )


def test_empty_input_returns_no_rows(spark):
    vectors = table(spark, generate_labelled_vectors(5, 2))
    empty_df = table(spark, [])
    assert (
        mine_hard_negatives(vectors, empty_df).isEmpty()
        and mine_hard_negatives(empty_df, vectors).isEmpty()
    )


def test_raises_on_64_bit_score_overflow(spark):
    vectors = table(spark, [(1, 0, [1e12]), (2, 0, [1e12])])
    with pytest.raises(PythonException, match="64-bit"):
        mine_hard_negatives(vectors, vectors)
