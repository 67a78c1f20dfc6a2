"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

Input DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. A row is skipped if
its id is null, or if its vector is null, empty, all zeros or has a null or non-finite component.
Vectors of different dimensions are never compared, and duplicate rows count once.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlake.llm.arrays import lengths_to_offsets, index_within_run, ranges, records
from fieldlake.llm.frames import (
    MAX_BROADCAST_BYTES,
    SHARD_FILE_OPTIONS,
    get_shuffle_partitions,
)
from fieldlake.llm.hnsw import NO_NODE, Hnsw
from fieldlake.llm.query_blocks import map_query_blocks, broadcasting
from fieldlake.llm.workers import prepare_workers
from fieldlake.sources.scratch import materialize

_INDEX_SCHEMA = (
    "dimension int, shard int, degree int, layer_sizes array<bigint>, neighbours binary, "
    "vectors binary, member_counts binary, members binary"
)
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_QUERY_BATCH_SIZE = 1_024
_RERANK_BATCH_VALUES = 1 << 18

# Maps (shard row, normalized vectors, normalized queries) to each query's candidate nodes.
_CandidateSelector = Callable[[dict, np.ndarray, np.ndarray], np.ndarray]


def build_index(
    vectors: DataFrame,
    shard_size: int = 8192,
    degree: int = 16,
    beam_width: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Index all valid vectors, with one row of flat arrays per shard of about ``shard_size``.

    Identical vectors in a shard share a node, so duplicates cannot displace other neighbours.
    Each new node gets ``degree`` edges, selected from its ``beam_width`` nearest candidates.
    Persist the result with ``write_index`` before searching it.
    """

    def build_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        dimension, shard = (part.as_py() for part in key)
        rng = np.random.default_rng([seed, shard])
        points, node_ids = np.unique(
            _to_matrix(table["embedding"]), axis=0, return_inverse=True
        )
        order = rng.permutation(len(points))
        points = points[order]
        node_ids = np.argsort(order)[node_ids.ravel()]
        node_ids, members = np.unique([node_ids, table["vec_id"].to_numpy()], axis=1)
        graph = Hnsw.build(_l2_normalize(points), degree, beam_width, rng)
        return pa.table(
            {
                "dimension": pa.array([dimension], pa.int32()),
                "shard": pa.array([shard], pa.int32()),
                "degree": pa.array([degree], pa.int32()),
                "layer_sizes": [graph.layer_sizes],
                "neighbours": [graph.neighbours.tobytes()],
                "vectors": [points.tobytes()],
                "member_counts": [np.bincount(node_ids).tobytes()],
                "members": [members.tobytes()],
            }
        )

    prepare_workers(vectors.sparkSession)
    num_shards = max(1, math.ceil(vectors.count() / shard_size))
    sharded_df = _filter_valid_vectors(vectors).withColumn(
        "shard", F.expr(f"int(pmod(xxhash64(vec_id), {num_shards}))")
    )
    partitioned_df = sharded_df.repartitionById(
        get_shuffle_partitions(sharded_df), F.col("shard")
    )
    return partitioned_df.groupBy("dimension", "shard").applyInArrow(
        build_shard, _INDEX_SCHEMA
    )


def write_index(index: DataFrame, path: str) -> None:
    """Write an index to a new directory, laid out so writers and readers buffer few shards."""
    index.write.options(**SHARD_FILE_OPTIONS).parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by ``write_index``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(path)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = 128,
    block_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` hits across all shards as ``query_id, rank, vec_id, score``.

    Rows with the query's own id are excluded. ``score`` is the double-precision cosine similarity
    of the original vectors, with ties broken by ascending ``vec_id``. Each shard is searched with
    ``beam_width`` candidates, so the search is exact for shards with at most that many nodes. The
    result is empty if either input is empty. The index is never shuffled: it is scanned once per
    ``block_bytes`` of queries.
    """

    def search_graph(
        shard: dict, points: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        neighbours = np.frombuffer(shard["neighbours"], np.int32)
        graph = Hnsw(points, shard["layer_sizes"], shard["degree"], neighbours)
        return graph.search(query_vectors, max(beam_width, k + 1))

    return _search_shards(index, queries, k, search_graph, block_bytes)


def search_brute_force(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Like ``search_index``, but compare each query with every indexed vector."""

    def scan_shard(
        shard: dict, points: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        # Over-fetch to allow for the query's own node and rounding errors in the matrix product.
        num_candidates = min(2 * k + 2, len(points))
        return np.argpartition(query_vectors @ points.T, -num_candidates, axis=1)[
            :, -num_candidates:
        ]

    return _search_shards(index, queries, k, scan_shard, MAX_BROADCAST_BYTES)


def compute_recall(approximate_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are none."""
    hits_df = approximate_df.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    joined_df = exact_df.join(hits_df, ["query_id", "vec_id"], "left")
    return joined_df.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _search_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    select_candidates: _CandidateSelector,
    block_bytes: int,
) -> DataFrame:
    """Search the shards without shuffling them, broadcasting one block of queries at a time."""

    def search_partition(
        batches: Iterator[pa.RecordBatch], query_batches: Broadcast
    ) -> Iterator[pa.RecordBatch]:
        for shard in records(batches):
            points = _l2_normalize(
                np.frombuffer(shard["vectors"]).reshape(-1, shard["dimension"])
            )
            for query_ids, query_vectors in query_batches.value.get(
                shard["dimension"], ()
            ):
                nodes = select_candidates(shard, points, query_vectors)
                yield _select_top_k_members(
                    shard,
                    query_ids,
                    nodes,
                    _cosine_similarities(query_vectors, points, nodes),
                    k,
                )

    def search_block(block_df: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window)
        with broadcasting(
            index.sparkSession, _batch_queries_by_dimension(block_df.toArrow())
        ) as broadcast:
            hits_df = index.mapInArrow(
                partial(search_partition, query_batches=broadcast), _HIT_SCHEMA
            )
            ranked_df = hits_df.select(
                "query_id", rank.alias("rank"), "vec_id", "score"
            )
            return materialize(ranked_df.filter(F.col("rank") <= k))

    distinct_queries = _filter_valid_vectors(queries).distinct()
    return map_query_blocks(
        distinct_queries,
        "8 * (dimension + 1)",
        search_block,
        _RESULT_SCHEMA,
        block_bytes,
    )


def _batch_queries_by_dimension(
    queries: pa.Table,
) -> dict[int, list[tuple[np.ndarray, np.ndarray]]]:
    """Group queries by dimension into batches of ids and normalized vectors."""
    batches = defaultdict(list)
    for dimension in queries["dimension"].unique():
        group = queries.filter(pc.equal(queries["dimension"], dimension))
        for start in range(0, len(group), _QUERY_BATCH_SIZE):
            batch = group.slice(start, _QUERY_BATCH_SIZE)
            vectors = _l2_normalize(_to_matrix(batch["embedding"]))
            batches[dimension.as_py()].append((batch["vec_id"].to_numpy(), vectors))
    return batches


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector, and add ``dimension``."""
    return (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) embedding"
        )
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .filter("forall(embedding, x -> abs(x) < double('inf'))")
        .withColumn("dimension", F.size("embedding"))
    )


def _select_top_k_members(
    shard: dict, query_ids: np.ndarray, nodes: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Expand candidate nodes to their member vectors and return the top ``k`` for each query."""
    counts = np.frombuffer(shard["member_counts"], np.int64)
    query_idx, candidate_idx = np.nonzero(nodes != NO_NODE)
    node = nodes[query_idx, candidate_idx]
    score = scores[query_idx, candidate_idx]
    # A node's members tie and are sorted by id, so only the first k other than the query qualify.
    capped_counts = np.minimum(counts[node], k + 1)
    vec_id = np.frombuffer(shard["members"], np.int64)[
        ranges(lengths_to_offsets(counts)[node], capped_counts)
    ]
    query_id = np.repeat(query_ids[query_idx], capped_counts)
    score = np.repeat(score, capped_counts)
    order = np.lexsort((vec_id, -score, query_id))
    order = order[vec_id[order] != query_id[order]]
    top_k = order[index_within_run(query_id[order]) < k]
    return pa.record_batch(
        {"query_id": query_id, "vec_id": vec_id, "score": score}
    ).take(top_k)


def _cosine_similarities(
    query_vectors: np.ndarray, points: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Compute dot products row by row, so identical vectors score the same in every shard."""
    batch_size = max(1, _RERANK_BATCH_VALUES // (nodes.shape[1] * points.shape[1]))
    batches = (
        slice(start, start + batch_size)
        for start in range(0, len(query_vectors), batch_size)
    )
    return np.concatenate(
        [
            (points[nodes[batch]] * query_vectors[batch, None, :]).sum(2)
            for batch in batches
        ]
    )


def _to_matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    return embeddings.combine_chunks().flatten().to_numpy().reshape(len(embeddings), -1)


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    """L2-normalize rows, pre-scaling by a power of two so squares do not overflow or underflow."""
    _, exponent = np.frexp(np.abs(points).max(1, keepdims=True))
    scaled = np.ldexp(points, -exponent)
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))
