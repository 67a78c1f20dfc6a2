"""Runs queries against a corpus in size-bounded blocks, without shuffling the corpus."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm.frames import MAX_BROADCAST_BYTES
from fieldlake.llm.workers import prepare_workers
from fieldlake.sources.scratch import materialize, scratch_dir


def map_query_blocks(
    queries: DataFrame,
    row_bytes_expr: str,
    process_block: Callable[[DataFrame], DataFrame],
    result_schema: str,
    max_block_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Apply ``process_block`` to each block of queries and return the union of the results.

    ``row_bytes_expr`` is a SQL expression for the size of a query. Each block is at most
    ``max_block_bytes`` or holds a single query, so ``process_block`` may collect and broadcast it.
    Each result is written to shared storage before the next block starts, so completed blocks
    survive executor loss.
    """
    spark = queries.sparkSession
    queries_df = materialize(queries)
    num_queries, max_row_bytes = queries_df.agg(
        F.count("*"), F.expr(f"max({row_bytes_expr})")
    ).first()
    rows_per_block = max(max_block_bytes // (max_row_bytes or 1), 1)
    staging_dir = scratch_dir(spark, "blocks")
    result_paths = []
    if num_queries:
        repartitioned_df = queries_df.repartition(
            math.ceil(num_queries / rows_per_block)
        )
        repartitioned_df.write.option("maxRecordsPerFile", rows_per_block).parquet(
            f"{staging_dir}/queries"
        )
        reader = spark.read.schema(queries_df.schema)
        for block_idx, block_file in enumerate(
            sorted(reader.parquet(f"{staging_dir}/queries").inputFiles())
        ):
            result_paths.append(f"{staging_dir}/answer-{block_idx}")
            block_path = f"{staging_dir}/queries/{block_file.rpartition('/')[2]}"
            process_block(reader.parquet(block_path)).write.parquet(result_paths[-1])
    return spark.read.schema(result_schema).parquet(*result_paths)


@contextmanager
def broadcasting(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size and destroy the broadcast variable on exit."""
    prepare_workers(spark)
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()
