"""Shuffles rows uniformly at random into shards whose sizes differ by at most one.

Follows Gustedt (2008). A communication matrix holds the number of rows each input partition sends
to each shard; under a uniform permutation it is multivariate hypergeometric. Each partition
permutes its rows and assigns them to shards by these counts, the rows are exchanged once, and each
shard permutes the rows it receives. There is no global sort, and no Python runs on the executors.

If the matrix would be too large, each column represents a group of shards. A group distributes its
permuted rows to its shards round-robin, which preserves uniformity and exact shard sizes.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.llm.frames import carried, get_shuffle_partitions
from fieldlake.sources.scratch import scratch_dir

# The matrix is sampled on the driver and broadcast. Shards are grouped to limit it to this size.
MAX_MATRIX_CELLS = 1 << 20

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33
_NUMPY_POPULATION_LIMIT = 10**9


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add zero-based, contiguous ``shard`` and ``slot`` columns to a DataFrame of any schema.

    Shard sizes differ by at most one, and every permutation is equally likely. The result is
    deterministic for a given seed and input partitioning. Assignment ignores row contents, so
    nulls, long texts and duplicate rows get no special treatment. Existing ``shard`` and ``slot``
    columns are replaced. With fewer rows than shards, the last shards stay empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    row_id = F.monotonically_increasing_id().alias("origin")
    source_df = _checkpoint(df.select(carried(df, "shard", "slot"), row_id))
    source_df = source_df.withColumn("source", F.shiftright("origin", _ROW_BITS))

    partition_sizes = dict(sorted(source_df.groupBy("source").count().collect()))
    num_groups = min(
        num_shards, math.ceil(MAX_MATRIX_CELLS / max(len(partition_sizes), 1))
    )
    matrix = communication_matrix(
        list(partition_sizes.values()),
        num_shards,
        np.random.default_rng(seed),
        num_groups,
    )
    bounds = [
        {"source": s, "cuts": list(accumulate(row))}
        for s, row in zip(partition_sizes, matrix)
    ]
    bounds_col = F.from_json(
        F.lit(json.dumps(bounds)), "array<struct<source:long, cuts:array<long>>>"
    )
    assigned_df = (
        source_df.sortWithinPartitions(
            F.xxhash64(F.lit(seed), F.lit("source"), "origin")
        )
        .withColumn("rank", F.monotonically_increasing_id() % (1 << _ROW_BITS))
        .join(
            F.broadcast(df.sparkSession.range(1).select(F.inline(bounds_col))), "source"
        )
        .withColumn("target", F.expr("size(filter(cuts, cut -> cut <= rank))"))
        .withColumn("draw", F.xxhash64(F.lit(seed), F.lit("shard"), "origin"))
        .select("row", "target", "draw")
    )
    group_size_expr = f"({num_shards + num_groups - 1} - target) div {num_groups}"
    return _permute_within_targets(
        assigned_df, math.ceil(8 * get_shuffle_partitions(df) / num_groups)
    ).selectExpr(
        "row.*",
        f"int(target + turn % ({group_size_expr}) * {num_groups}) AS shard",
        f"turn div ({group_size_expr}) AS slot",
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Each file holds sorted runs of consecutive slots."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def communication_matrix(
    source_sizes: Sequence[int],
    num_shards: int,
    rng: np.random.Generator,
    num_groups: int | None = None,
) -> list[list[int]]:
    """Sample how many rows each source partition sends to each shard under a uniform permutation.

    If ``num_groups`` is set, shards with the same index modulo ``num_groups`` share a column.
    """
    total_rows, num_groups = sum(source_sizes), num_groups or num_shards
    shard_sizes = [
        total_rows // num_shards + (shard < total_rows % num_shards)
        for shard in range(num_shards)
    ]
    capacities = [sum(shard_sizes[group::num_groups]) for group in range(num_groups)]
    matrix = []
    for unassigned_rows in source_sizes:
        counts, remaining_capacity = [], sum(capacities)
        for capacity in capacities:
            remaining_capacity -= capacity
            counts.append(
                hypergeometric(capacity, remaining_capacity, unassigned_rows, rng)
            )
            unassigned_rows -= counts[-1]
        capacities = [
            capacity - assigned for capacity, assigned in zip(capacities, counts)
        ]
        matrix.append(counts)
    return matrix


def hypergeometric(
    num_good: int, num_bad: int, num_draws: int, rng: np.random.Generator
) -> int:
    """Sample the number of good items drawn without replacement from a population of any size."""
    if max(num_good, num_bad) < _NUMPY_POPULATION_LIMIT:
        return int(rng.hypergeometric(num_good, num_bad, num_draws)) if num_draws else 0
    # Truncate at ten standard deviations, where the tail probability is below double precision.
    mean = num_draws * num_good // (num_good + num_bad)
    half_width = 10 * math.isqrt(min(mean, num_draws - mean) + 1) + 40
    support = np.arange(
        max(0, num_draws - num_bad, mean - half_width),
        min(num_draws, num_good, mean + half_width) + 1,
    )
    k = support[:-1].astype(float)
    pmf_ratios = (
        (num_good - k) * (num_draws - k) / ((k + 1) * (num_bad - num_draws + k + 1))
    )
    log_weights = np.append(0, np.cumsum(np.log(pmf_ratios)))
    weights = np.exp(log_weights - log_weights.max())
    return int(rng.choice(support, p=weights / weights.sum()))


def _permute_within_targets(df: DataFrame, num_buckets: int) -> DataFrame:
    """Permute each target's rows, using random buckets so no task has to hold a whole target."""
    df = df.withColumn("lane", F.pmod("draw", F.lit(num_buckets)))
    cumulative_window = Window.partitionBy("target").orderBy("lane")
    bucket_offsets = (
        df.groupBy("target", "lane")
        .count()
        .withColumn(
            "first_slot", F.sum("count").over(cumulative_window) - F.col("count")
        )
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("target", "lane").orderBy("draw")) - 1
    )
    return (
        df.withColumn("place", index_in_bucket)
        .join(bucket_offsets, ["target", "lane"])
        .selectExpr("row", "target", "first_slot + place AS turn")
    )


def _checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so that per-partition row counts stay valid when a task is retried."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir(df.sparkSession, "checkpoints"))
    return df.checkpoint()
