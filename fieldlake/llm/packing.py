"""Packs tokenized documents into training sequences with little padding.

Uses shortest-pack-first histogram packing (Krell et al., 2021). The plan is built from a histogram
of chunk lengths, whose size depends on the sequence length rather than the corpus size. Each chunk
is then assigned a slot in the plan by its rank among chunks of the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.llm.frames import carried
from fieldlake.llm.tokens import ID_TYPE
from fieldlake.sources.scratch import materialize

SEQUENCE_TOKENS = 4096

_SLOT_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in (
        "length",
        "first_rank",
        "end_rank",
        "first_sequence",
        "first_offset",
        "repeats",
    )
)


class PackingPattern(NamedTuple):
    """A layout of ``(length, repeats)`` parts shared by ``packs`` sequences of ``fill`` tokens."""

    fill: int
    parts: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, num_packs: int) -> PackingPattern:
        """Return the pattern for ``num_packs`` of these sequences with one chunk appended."""
        *leading_parts, (last_length, repeats) = self.parts
        parts = (
            (*leading_parts, (last_length, repeats + 1))
            if last_length == length
            else (*self.parts, (length, 1))
        )
        return PackingPattern(self.fill + length, parts, num_packs)


def split_into_chunks(
    tokenized_df: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split each row's ``ids`` into chunks of ``capacity`` tokens; the last chunk may be shorter.

    Returns ``doc_id, start, length, doc_tokens, ids``. Rows with null or empty ``ids`` are dropped.
    """
    bytes_per_token = ID_TYPE.itemsize
    sized_df = tokenized_df.selectExpr(
        "doc_id", "ids", f"octet_length(ids) div {bytes_per_token} AS doc_tokens"
    )
    starts = F.explode(F.expr(f"sequence(0, doc_tokens - 1, {capacity})"))
    return (
        sized_df.filter("doc_tokens > 0")
        .withColumn("start", starts)
        .selectExpr(
            "doc_id",
            "start",
            f"least(doc_tokens - start, {capacity}) AS length",
            "doc_tokens",
            f"substring(ids, int(start * {bytes_per_token} + 1), {capacity * bytes_per_token}) AS ids",
        )
    )


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign chunk lengths, longest first, to the shortest packs with enough remaining capacity.

    Identical packs are processed together, and each length adds at most two patterns.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].fill + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_assigned = min(shortest.packs, remaining)
            heapq.heappush(patterns, shortest.extended(length, num_assigned))
            if num_assigned < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - num_assigned)
                )
            remaining -= num_assigned
        while remaining:
            # No existing pack has room, so fill each new pack with chunks of this length.
            repeats = min(capacity // length, remaining)
            num_packs, remaining = divmod(remaining, repeats)
            heapq.heappush(
                patterns,
                PackingPattern(length * repeats, ((length, repeats),), num_packs),
            )
    return sorted(patterns, reverse=True)


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, slices: int = 1024
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``start`` and ``length``.

    Both are zero-based with no gaps. Chunks of each length are ranked in ``slices`` hash buckets,
    so a very common length does not cause task skew. Ties are broken by a hash of ``doc_id`` and
    ``start``; rows with null ids and duplicate rows each get their own slot. Other columns pass
    through, except existing ``sequence_id`` and ``offset`` columns. Empty input returns no rows.
    """
    chunks = materialize(
        chunks.select(
            carried(chunks, "sequence_id", "offset"),
            "doc_id",
            "start",
            "length",
            F.pmod(F.xxhash64("doc_id", "start"), F.lit(slices)).alias("slice"),
        )
    )
    histogram = dict(chunks.groupBy("length").count().take(capacity + 1))
    # At most 2 * capacity patterns, each with at most sqrt(2 * capacity) distinct lengths.
    slots = pa.Table.from_pylist(
        list(_allocate_slots(plan_packs(histogram, capacity))), _SLOT_SCHEMA
    )

    cumulative_window = Window.partitionBy("length").orderBy("slice")
    slice_window = Window.partitionBy("length", "slice").orderBy("doc_id", "start")
    slice_ranks = (
        chunks.groupBy("length", "slice")
        .count()
        .withColumn(
            "slice_rank", F.sum("count").over(cumulative_window) - F.col("count")
        )
    )
    return (
        chunks.join(slice_ranks, ["length", "slice"])
        .withColumn("rank", F.col("slice_rank") + F.row_number().over(slice_window) - 1)
        .join(F.broadcast(chunks.sparkSession.createDataFrame(slots)), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS `offset`",
        )
    )


def build_sequences(
    assigned_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate assigned chunks into training sequences: ``sequence_id, n_tokens, offsets, ids``.

    ``offsets`` holds each chunk's start position, for attention masks. ``ids`` is padded to
    ``capacity`` unless ``n_tokens`` is a power of two, in which case it can be batched as is.
    """
    bytes_per_token = ID_TYPE.itemsize
    n_tokens = F.col("n_tokens")
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    padding = F.lit(pad_id.to_bytes(bytes_per_token, "little"))
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        )
        .withColumn("offsets", F.col("pieces.offset"))
        .withColumn(
            "ids",
            F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)),
        )
        .withColumn(
            "ids",
            F.call_function(
                "rpad", F.col("ids"), padded_length * bytes_per_token, padding
            ),
        )
        .drop("pieces")
    )


def _allocate_slots(patterns: list[PackingPattern]) -> Iterator[dict[str, int]]:
    """Assign each pattern part a contiguous range of ranks among the chunks of its length."""
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.parts:
            rank = next_rank.get(length, 0)
            next_rank[length] = rank + repeats * pattern.packs
            slot = (length, rank, next_rank[length], sequence_id, offset, repeats)
            yield dict(zip(_SLOT_SCHEMA.names, slot))
            offset += length * repeats
        sequence_id += pattern.packs
