"""Test HNSW search recall and exact ranking of the retrieved neighbours."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fieldlake.llm.hnsw import NO_NODE, Hnsw
from fieldlake.llm.jobs import nearest_embeddings, read_corpus_table
from fieldlake.llm.neighbours import (
    build_index,
    read_index,
    compute_recall,
    search_brute_force,
    search_index,
    write_index,
)
from fieldlake.sources.scratch import materialize
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import add_conflicting_columns


def vectors(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def reference_neighbours(rows, query_ids, k):
    unit_vectors = {i: np.array(vector) / math.hypot(*vector) for i, vector in rows}
    neighbours = []
    for query_id in query_ids:
        candidates = (
            i
            for i in unit_vectors
            if i != query_id and len(unit_vectors[i]) == len(unit_vectors[query_id])
        )
        top_k = sorted(
            (-math.fsum(unit_vectors[query_id] * unit_vectors[i]), i)
            for i in candidates
        )[:k]
        neighbours += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_k, 1)
        ]
    return neighbours


def test_hnsw_has_shrinking_layers_bounded_degree_and_unique_edges():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(900, 8))
    graph = Hnsw.build(points / np.linalg.norm(points, axis=1)[:, None], 6, 24, rng)
    assert graph.layer_sizes[0] == 900 and 100 < graph.layer_sizes[1] < 200
    assert len(graph.neighbours) == 900 * 13 + 6 * sum(graph.layer_sizes[1:])
    for node, links in enumerate(
        graph.neighbours[: 900 * 13].reshape(900, 13).tolist()
    ):
        neighbours = [link for link in links if link != NO_NODE]
        assert (
            neighbours
            and node not in neighbours
            and len(set(neighbours)) == len(neighbours)
        )


def test_recall_across_shards_with_dense_cluster(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6_000, 64))
    points[:1_000] = points[0]
    points[1_000:2_000] = points[0] + 0.05 * points[1_000:2_000]
    rows = list(zip(rng.permutation(6_000).tolist(), points.tolist()))
    df = vectors(spark, rows)
    index = materialize(build_index(df, shard_size=3_000))
    queries = df.filter("vec_id < 60")

    exact = search_brute_force(index, queries, 5)
    assert_same_rows(collect_rows(exact), reference_neighbours(rows, range(60), 5))
    assert index.count() == 2
    assert compute_recall(search_index(index, queries, 5), exact) >= 0.95


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        *((i, [1.0, 2.0]) for i in (9, 4, 7, 2, 8)),
        (10, [1e300, -1e300]),
        (11, [-3e-310, 0.0]),
        (20, [1.0, 0.0, 0.0]),
        (21, [1.0, 1.0, 0.0]),
        (30, [5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (None, [1.0, 2.0]),
        *enumerate(invalid_vectors, 100),
    ]
    df = add_conflicting_columns(vectors(spark, rows), "shard", "dimension", "score")
    result = search_index(
        materialize(build_index(df, shard_size=6)), df, 3, block_bytes=160
    )
    assert_same_rows(
        collect_rows(result), reference_neighbours(valid_rows, dict(valid_rows), 3)
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1.0])])
    result = search_index(build_index(empty_df), single_row_df, 5)
    assert (
        result.collect()
        == search_index(build_index(single_row_df), empty_df, 5).collect()
        == []
    )
    assert compute_recall(result, result) == 1


def test_writes_large_shards_to_separate_row_groups(spark, tmp_path):
    shards = pa.table(
        {"vectors": [np.random.default_rng(n).bytes(5 << 20) for n in range(3)]}
    )
    write_index(spark.createDataFrame(shards).coalesce(1), str(tmp_path / "index"))
    (file,) = tmp_path.glob("index/*.parquet")
    assert pq.ParquetFile(file).num_row_groups == 3


def test_empty_index_can_be_written_and_searched(spark, tmp_path):
    path = str(tmp_path / "index")
    write_index(build_index(vectors(spark, [])), path)
    assert (
        search_index(read_index(spark, path), vectors(spark, [(1, [1.0])]), 5).collect()
        == []
    )


def test_job_meets_recall_target_on_sample_embeddings(spark, sample_dir):
    rows = collect_rows(
        read_corpus_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    exact = reference_neighbours(rows, [i for i, _ in rows if i % 50 == 0], 5)
    actual = collect_rows(nearest_embeddings(spark, sample_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in exact}
    ) >= 0.95 * len(exact)
