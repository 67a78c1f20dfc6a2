"""Mine training triples for embedding models: an anchor, a positive and its hard negatives.

A hard negative has a different label and scores almost as high as the positive, but not higher.
Higher-scoring candidates are often mislabelled and would harm training. Scores are exact integer
inner products of quantized vectors, so the triples are deterministic regardless of hardware and
partitioning.

The corpus is never shuffled. Each block of anchors is broadcast and scored against it in two tiled
passes: one to find the positives, and one to find negatives in each positive's score window. Each
task keeps and emits only the top-k rows per window, no matter how many rows it has scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.llm.arrays import index_within_run, ranges, mark_run_starts, runs
from fieldlake.llm.frames import MAX_BROADCAST_BYTES
from fieldlake.llm.query_blocks import map_query_blocks, broadcasting
from fieldlake.llm.residues import ResidueMatrix, inner_products
from fieldlake.sources.scratch import materialize

QUANTIZATION_SCALE = 256
NUM_POSITIVES = 5
NUM_NEGATIVES = 5
WINDOW_PERCENT = (80, 100)

TRIPLE_SCHEMA = """anchor_id bigint, positive_id bigint, rank int, negative_id bigint,
    positive_score bigint, negative_score bigint"""

_HIT_SCHEMA = "anchor_id bigint, positive_id bigint, vec_id bigint, score bigint"
_SCORE_LIMITS = np.iinfo(np.int64)
# Sized so that a tile's scores fit in the CPU cache.
_TILE_ANCHORS, _TILE_ROWS = 64, 2_048


class _ScoreWindows(NamedTuple):
    """Score ranges to search. ``anchor`` is a row index into the anchor tile."""

    anchor: np.ndarray
    anchor_id: np.ndarray
    positive_id: np.ndarray
    low: np.ndarray
    high: np.ndarray


class _AnchorTile(NamedTuple):
    """A batch of anchors with the same label, and their score windows."""

    label: int
    vectors: ResidueMatrix
    windows: _ScoreWindows


class _TopKAccumulator:
    """Tracks the top ``limit`` rows seen so far for each score window.

    Once a window is full, its lower bound is raised to the lowest retained score. This prunes more
    rows as the search progresses, and only rows within the window are sorted.
    """

    def __init__(self, windows: _ScoreWindows, limit: int):
        self._windows = windows
        self._limit = limit
        self._low = windows.low.copy()
        self._held = np.empty((3, 0), np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Update the top-k rows with the scores of the tile's anchors against the given ids."""
        window_scores = scores[self._windows.anchor]
        in_range = (window_scores >= self._low[:, None]) & (
            window_scores <= self._windows.high[:, None]
        )
        window, row = np.divmod(np.flatnonzero(in_range), len(ids))
        candidates = np.stack([window, window_scores[window, row], ids[row]])
        rows = np.hstack(
            [self._held, candidates[:, ids[row] != self._windows.anchor_id[window]]]
        )
        window, score, vec_id = rows
        rows = rows[:, np.lexsort((vec_id, -score, window))]
        rows = rows[:, mark_run_starts(*rows)]
        rank = index_within_run(rows[0])
        self._held = rows[:, rank < self._limit]
        full_windows, kth_score, _ = rows[:, rank == self._limit - 1]
        self._low[full_windows] = kth_score

    def hits(self) -> pa.RecordBatch:
        """Return the top-k rows, each with the anchor and positive ids of its window."""
        window, score, vec_id = self._held
        pair_ids = [self._windows.anchor_id[window], self._windows.positive_id[window]]
        names = ["anchor_id", "positive_id", "vec_id", "score"]
        return pa.record_batch([*pair_ids, vec_id, score], names)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = NUM_POSITIVES,
    negatives: int = NUM_NEGATIVES,
    window_percent: tuple[int, int] = WINDOW_PERCENT,
    scale: int = QUANTIZATION_SCALE,
    block_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the hardest negatives for each anchor and each of its top positives.

    Both tables have ``vec_id``, an integer ``label`` and an ``embedding``. Each component x is
    quantized to floor(``scale`` * x). An anchor's positives are the highest-scoring other rows with
    the same label. A negative's score lies within ``window_percent`` of the positive's, inclusive,
    so a positive that scores below zero has no negatives. ``rank`` starts at 1 and is ordered by
    descending score, then ascending id. The search is exact.

    Rows with a null id, label or embedding, or a null or non-finite component, are dropped. Shorter
    and empty vectors are zero-padded. Duplicate rows count once, and anchors are deduplicated by
    id, keeping the minimum by label and vector. Other columns are ignored, and empty input returns
    no rows. Raises an error if the vectors are large enough that a score could overflow 64 bits.
    """
    corpus = materialize(quantize(vectors, scale))
    distinct_anchors = (
        quantize(anchors, scale)
        .groupBy(F.col("vec_id").alias("anchor_id"))
        .agg(F.min(F.struct("label", "vector")).alias("least"))
        .select("anchor_id", "least.*")
    )

    def mine_triples(block: DataFrame) -> DataFrame:
        anchor_table = block.toArrow()
        unbounded_windows = block.select(
            "anchor_id", F.col("anchor_id").alias("positive_id")
        ).withColumns(
            {"low": F.lit(_SCORE_LIMITS.min), "high": F.lit(_SCORE_LIMITS.max)}
        )
        pairs = _find_top_k_per_window(
            corpus, anchor_table, unbounded_windows, positives, same_label=True
        ).selectExpr("anchor_id", "vec_id AS positive_id", "score AS positive_score")
        windows = _add_score_bounds(pairs, *window_percent)
        return (
            _find_top_k_per_window(
                corpus, anchor_table, windows, negatives, same_label=False
            )
            .join(pairs, ["anchor_id", "positive_id"])
            .selectExpr(
                *("anchor_id", "positive_id", "rank", "vec_id AS negative_id"),
                *("positive_score", "score AS negative_score"),
            )
        )

    anchor_bytes = f"8 * (size(vector) + {len(_ScoreWindows._fields) * positives})"
    return map_query_blocks(
        distinct_anchors, anchor_bytes, mine_triples, TRIPLE_SCHEMA, block_bytes
    )


def quantize(vectors: DataFrame, scale: int = QUANTIZATION_SCALE) -> DataFrame:
    """Drop invalid rows and return ``vec_id``, ``label`` and a quantized integer ``vector``."""
    all_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    return vectors.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {all_finite}"
    ).selectExpr(
        "bigint(vec_id) AS vec_id",
        "bigint(label) AS label",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
    )


def _add_score_bounds(
    pairs: DataFrame, low_percent: int, high_percent: int
) -> DataFrame:
    """Add ``low`` and ``high`` score bounds for negatives, using exact decimal arithmetic."""

    def build_bound_sql(round_func: str, percent: int) -> str:
        rounded = (
            f"{round_func}(CAST(positive_score AS decimal(19)) * {percent} * 0.01)"
        )
        return f"bigint(least(greatest({rounded}, {_SCORE_LIMITS.min}), {_SCORE_LIMITS.max}))"

    low = build_bound_sql("ceil", low_percent)
    high = build_bound_sql("floor", high_percent)
    windows = pairs.selectExpr(
        "anchor_id", "positive_id", f"{low} AS low", f"{high} AS high"
    )
    return windows.filter("low <= high")


def _find_top_k_per_window(
    corpus: DataFrame,
    anchors: pa.Table,
    windows: DataFrame,
    limit: int,
    same_label: bool,
) -> DataFrame:
    """Return the top ``limit`` corpus rows, ranked, for each score window of an anchor block."""
    rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
        F.desc("score"), "vec_id"
    )
    with broadcasting(
        corpus.sparkSession, _build_anchor_tiles(anchors, windows.toArrow())
    ) as tiles:
        search = partial(
            _search_partition, tiles=tiles, limit=limit, same_label=same_label
        )
        hits = corpus.mapInArrow(search, _HIT_SCHEMA)
        ranked = hits.withColumn("rank", F.dense_rank().over(rank_window))
        return materialize(ranked.filter(F.col("rank") <= limit).distinct())


def _build_anchor_tiles(anchors: pa.Table, windows: pa.Table) -> list[_AnchorTile]:
    anchors = anchors.filter(
        pc.is_in(anchors["anchor_id"], windows["anchor_id"])
    ).sort_by("label")
    anchor_indices = pc.index_in(windows["anchor_id"], anchors["anchor_id"])
    windows = windows.append_column("anchor", anchor_indices).sort_by("anchor")
    sorted_windows = _ScoreWindows(
        *(windows[name].to_numpy() for name in _ScoreWindows._fields)
    )
    labels, tiles = anchors["label"].to_numpy(), []
    for start, end in pairwise(runs(labels, index_within_run(labels) // _TILE_ANCHORS)):
        tile_slice = slice(*np.searchsorted(sorted_windows.anchor, (start, end)))
        tile_windows = _ScoreWindows(
            sorted_windows.anchor[tile_slice] - start,
            *(column[tile_slice] for column in sorted_windows[1:]),
        )
        vectors = _to_padded_matrix(anchors["vector"][start:end].combine_chunks())
        tiles.append(_AnchorTile(labels[start], ResidueMatrix(vectors), tile_windows))
    return tiles


def _search_partition(
    batches: Iterable[pa.RecordBatch], tiles: Broadcast, limit: int, same_label: bool
) -> Iterator[pa.RecordBatch]:
    tile_accumulators = [
        (tile, _TopKAccumulator(tile.windows, limit)) for tile in tiles.value
    ]
    for batch in batches:
        for start in range(0, batch.num_rows, _TILE_ROWS):
            _update_top_k(batch.slice(start, _TILE_ROWS), tile_accumulators, same_label)
    if tile_accumulators:
        yield pa.concat_batches(
            [accumulator.hits() for _, accumulator in tile_accumulators]
        )


def _update_top_k(
    batch: pa.RecordBatch,
    tile_accumulators: list[tuple[_AnchorTile, _TopKAccumulator]],
    same_label: bool,
) -> None:
    all_ids = batch["vec_id"].to_numpy()
    labels = batch["label"].to_numpy()
    vectors = ResidueMatrix(_to_padded_matrix(batch["vector"]))
    current_label = None
    for tile, accumulator in tile_accumulators:
        if tile.label != current_label:
            current_label = tile.label
            is_eligible = (labels == tile.label) == same_label
            ids = all_ids[is_eligible]
            candidates = vectors.select(is_eligible)
        if len(ids):
            accumulator.offer(inner_products(tile.vectors, candidates), ids)


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert integer lists to a zero-padded matrix with one row per list."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    matrix.flat[ranges(np.arange(len(sizes)) * matrix.shape[1], sizes)] = (
        vectors.flatten()
    )
    return matrix
