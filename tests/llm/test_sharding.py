"""Test that sharding produces exact shard sizes and uniformly random row assignments."""

import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from fieldlake.llm.jobs import shard_assignment
from fieldlake.llm.sharding import (
    communication_matrix,
    hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.helpers import collect_rows
from tests.llm.corpus import (
    make_document_table,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    add_conflicting_columns,
    write_tables,
)


def expected_shard_positions(n_rows, n_shards):
    return sorted((i % n_shards, i // n_shards) for i in range(n_rows))


def test_matrix_distribution_matches_uniform_permutations():
    sources = [0, 0, 0, 1, 2, 2]
    shards = [0, 0, 1, 1, 2, 2]
    expected = Counter()
    for permutation in permutations(shards):
        counts = Counter(zip(sources, permutation))
        expected[
            tuple(counts[source, shard] for source in range(3) for shard in range(3))
        ] += 1
    rng = np.random.default_rng(0)
    matrices = (communication_matrix([3, 1, 2], 3, rng) for _ in range(7_200))
    observed = Counter(tuple(sum(matrix, [])) for matrix in matrices)
    assert observed.keys() == expected.keys()
    assert all(
        abs(observed[key] - 10 * n) < 4 * (10 * n) ** 0.5 for key, n in expected.items()
    )


def test_hypergeometric_mean_and_variance_for_large_populations():
    rng = np.random.default_rng(0)
    n_good, n_bad, n_draws = 10**4, 3 * 10**10, 10**10
    counts = np.array(
        [hypergeometric(n_good, n_bad, n_draws, rng) for _ in range(2_000)]
    )
    assert counts.mean() == pytest.approx(n_good / 3, abs=4)
    assert counts.var() == pytest.approx(n_good * 2 / 9, rel=0.1)

    matrix = np.array(communication_matrix([10**10, 0, 7, 3 * 10**10], 3, rng))
    assert matrix.sum(1).tolist() == [10**10, 0, 7, 3 * 10**10]
    assert np.ptp(matrix.sum(0)) == 1 and matrix.min() >= 0


@pytest.mark.parametrize("matrix_cells", [1 << 20, 18])
def test_shard_and_slot_are_independent_of_input_position(
    spark, monkeypatch, matrix_cells
):
    monkeypatch.setattr("fieldlake.llm.sharding.MAX_MATRIX_CELLS", matrix_cells)
    skewed_df = spark.range(0, 14_000, 1, 1).union(spark.range(14_000, 20_003, 1, 5))
    sharded_df = shuffle_into_shards(skewed_df, 8, seed=5)
    rows = collect_rows(sharded_df)
    assert [row[0] for row in rows] == list(range(20_003))
    assert sorted(row[1:] for row in rows) == expected_shard_positions(20_003, 8)
    assert "Python" not in get_physical_plan(sharded_df)

    cell_counts = Counter(
        (i * 5 // 20_003, shard, slot * 5 // 2_501) for i, shard, slot in rows
    )
    chi_square = sum((count - 100) ** 2 / 100 for count in cell_counts.values())
    assert len(cell_counts) == 200 and 100 < chi_square < 220
    assert collect_rows(shuffle_into_shards(skewed_df, 8, seed=5)) == rows
    assert collect_rows(shuffle_into_shards(skewed_df, 8, seed=6)) != rows


def test_large_shard_count_preserves_input_partitions(spark, monkeypatch):
    shapes = []

    def record_matrix_shape(*args):
        shapes.append(np.shape(matrix := communication_matrix(*args)))
        return matrix

    monkeypatch.setattr("fieldlake.llm.sharding.MAX_MATRIX_CELLS", 30_000)
    monkeypatch.setattr(
        "fieldlake.llm.sharding.communication_matrix", record_matrix_shape
    )
    sharded_df = shuffle_into_shards(spark.range(0, 25_003, 1, 40), 10_000)
    assert shapes == [(40, 750)]
    assert collect_rows(sharded_df, "shard", "slot") == expected_shard_positions(
        25_003, 10_000
    )


def test_write_shards_preserves_edge_case_rows_and_columns(spark, tmp_path):
    docs = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    write_shards(
        shuffle_into_shards(docs.selectExpr("*", "'old' AS slot"), 3), f"{tmp_path}/out"
    )
    written_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_rows(written_df.drop("shard", "slot")) == collect_rows(docs)
    assert collect_rows(written_df, "shard", "slot") == expected_shard_positions(
        len(make_edge_case_rows()), 3
    )


@pytest.mark.parametrize("texts", [[], [None, "", "größer"]])
def test_job_handles_fewer_rows_than_shards(spark, tmp_path, texts):
    input_dir = write_tables(tmp_path, documents=make_document_table(enumerate(texts)))
    result = shard_assignment(spark, input_dir)
    encoded = [(text or "").encode() for text in texts]
    expected = [
        (i, len(raw) + 1, zlib.crc32(raw), "rows", None)
        for i, raw in enumerate(encoded)
    ]
    assert collect_rows(result.drop("shard", "slot")) == expected
    assert collect_rows(result, "shard", "slot") == expected_shard_positions(
        len(texts), 8
    )
