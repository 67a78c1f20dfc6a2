"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.llm.words import BLOCK_BYTES, split_text_batches
from fieldlake.llm.workers import prepare_workers
from fieldlake.sources.scratch import materialize

MAX_BROADCAST_BYTES = 8 << 20
DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
# Write options for tables with one whole shard per row. By default, Parquet buffers at least 100
# rows. Small row groups keep memory usage low and let readers skip shards they do not need.
SHARD_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_session_conf_lock = Lock()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions, which the user tunes to the data size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def document_key() -> Column:
    """Return a key that identifies and orders documents even with null or duplicate ``doc_id``."""
    # Match the type of persisted keys. A cast inside a join would shuffle the texts again.
    return F.struct(doc_id(), F.xxhash64("text")).cast(DOCUMENT_KEY_TYPE).alias("doc")


def carried(df: DataFrame, *output_cols: str) -> Column:
    """Pack all columns except ``output_cols`` into a ``row`` struct to avoid name collisions."""
    passthrough_cols = [name for name in df.columns if name.lower() not in output_cols]
    return F.struct(
        *(F.col(f"`{name.replace('`', '``')}`") for name in passthrough_cols)
    ).alias("row")


def map_text(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to size-limited blocks of ``text``. The other columns stay in the JVM."""

    def apply(texts: pa.Array) -> pa.Array:
        blocks = split_text_batches([pa.record_batch({"text": texts})], block_bytes)
        return pa.concat_arrays([func(block["text"]) for block in blocks])

    prepare_workers(SparkSession.active())
    # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
    return F.arrow_udf(apply, result_type).asNondeterministic()(valid_utf8_text())


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but clean up the shuffle files immediately.

    The cleanup setting is session-wide, so calls hold a lock and restore the previous value.
    """
    conf = df.sparkSession.conf
    with _session_conf_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return materialize(df)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
