"""Store a corpus as grammar-compressed token ids with random-access reads.

A store is a directory with two Parquet tables:

- ``shards`` has one row per group of consecutive documents. It holds their ids and token counts,
  and the rules, expansion lengths and final sequence of a ``grammar.Grammar``. The four grammar
  arrays are uint32, stored as byte planes (least significant first) for better compression.
- ``parts`` holds the global token offset of each write partition. It is written last, so an
  incomplete store cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_binary_array,
    records,
)
from fieldlake.llm.frames import SHARD_FILE_OPTIONS, doc_id, valid_utf8_text
from fieldlake.llm.grammar import Grammar, compress
from fieldlake.llm.tokens import ENCODE_BLOCK_BYTES, ID_TYPE, broadcast_encoder
from fieldlake.llm.words import split_text_batches

_GRAMMAR_ARRAYS = ("left", "right", "lengths", "sequence")
_SHARD_SCHEMA = (
    "part bigint, start_in_part bigint, n_tokens bigint, min_doc_id bigint, max_doc_id bigint, "
    "doc_ids array<bigint>, doc_tokens array<bigint>, first_rule bigint, "
    "left binary, right binary, lengths binary, sequence binary"
)


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    shard_bytes: int = 2 << 20,
) -> None:
    """Tokenize documents and write them to a new store in ascending ``doc_id`` order.

    Each document ends with ``eos_id``. A shard covers about ``shard_bytes`` of text, or one larger
    document. Null text is treated as empty. Null ids sort first, and rows with duplicate ids are
    all stored, ordered by text hash. Other columns are ignored. Empty input gives an empty store.
    """
    spark = documents.sparkSession
    encode = broadcast_encoder(spark, tokenizer_path, eos_id)

    def compress_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in split_text_batches(batches, max(ENCODE_BLOCK_BYTES, shard_bytes)):
            encoded = batch.append_column(
                "ids", to_binary_array(*encode(batch["text"]))
            )
            for shard in split_text_batches([encoded], shard_bytes):
                token_ids, offsets = flatten_binary_array(shard["ids"], ID_TYPE)
                yield _encode_shard(shard["doc_id"], token_ids, offsets, tokens_written)
                tokens_written += len(token_ids)

    sort_keys = (F.col("doc_id"), F.xxhash64("text"))
    partitioned_docs = documents.select(doc_id(), "text").repartitionByRange(*sort_keys)
    sorted_docs = partitioned_docs.sortWithinPartitions(*sort_keys).select(
        "doc_id", valid_utf8_text()
    )
    writer = sorted_docs.mapInArrow(compress_shards, _SHARD_SCHEMA).write
    writer.options(**SHARD_FILE_OPTIONS).parquet(f"{path}/shards")

    part_sizes = (
        _read_shards(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes.select("part", part_start.alias("part_start"), "size").write.parquet(
        f"{path}/parts"
    )


def read_documents(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for all documents, or for an inclusive ``id_range``.

    ``start`` is the document's global token offset in the store.
    """
    shards = _read_shards(spark, path)
    if id_range:
        shards = shards.filter(
            f"max_doc_id >= {id_range[0]:d} AND min_doc_id <= {id_range[1]:d}"
        )

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in records(batches):
            doc_ids = shard["doc_ids"]
            low, high = 0, len(doc_ids)
            if id_range:
                low = sum(id_ is None or id_ < id_range[0] for id_ in doc_ids)
                high = max(
                    low, sum(id_ is None or id_ <= id_range[1] for id_ in doc_ids)
                )
            offsets = lengths_to_offsets(shard["doc_tokens"])[low : high + 1]
            token_ids = _decode_shard(shard, offsets[0], offsets[-1])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[low:high], pa.int64()),
                    "start": shard["part_start"]
                    + shard["start_in_part"]
                    + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(token_ids, offsets - offsets[0]),
                }
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return shards.join(_read_parts(spark, path), "part").mapInArrow(
        decode_shards, schema
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Return the token ids at offsets ``[start, end)``, as one ``start, ids`` row per shard."""
    overlap_predicate = f"part_start < {end:d} AND part_start + size > {start:d}"
    parts = _read_parts(spark, path).filter(overlap_predicate)
    first_part, last_part = parts.agg(F.min("part"), F.max("part")).first()
    shards = (
        _read_shards(spark, path)
        .filter(F.col("part").between(first_part, last_part))
        .join(parts, "part")
        .withColumn("start", F.col("part_start") + F.col("start_in_part"))
        .filter(f"greatest(start, {start:d}) < least(start + n_tokens, {end:d})")
    )

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in records(batches):
            low = max(start - shard["start"], 0)
            high = min(end - shard["start"], shard["n_tokens"])
            token_ids = _decode_shard(shard, low, high).tobytes()
            yield pa.record_batch({"start": [shard["start"] + low], "ids": [token_ids]})

    return shards.mapInArrow(decode_shards, "start bigint, ids binary")


def _encode_shard(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, start_in_part: int
) -> pa.RecordBatch:
    grammar = compress(token_ids)
    return pa.record_batch(
        {
            "part": [TaskContext.get().partitionId()],
            "start_in_part": [start_in_part],
            "n_tokens": [len(token_ids)],
            "min_doc_id": [pc.min(doc_ids)],
            "max_doc_id": [pc.max(doc_ids)],
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "doc_tokens": [np.diff(offsets)],
            "first_rule": [grammar.first_rule],
            **{
                name: [_to_byte_planes(getattr(grammar, name))]
                for name in _GRAMMAR_ARRAYS
            },
        }
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _read_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read the partition index. With one row per write task, it is always safe to broadcast."""
    return F.broadcast(spark.read.parquet(f"{path}/parts"))


def _decode_shard(shard: dict, start: int, end: int) -> np.ndarray:
    arrays = (_from_byte_planes(shard[name]) for name in _GRAMMAR_ARRAYS)
    return (
        Grammar(shard["first_rule"], *arrays)
        .decode(start, end)
        .astype(ID_TYPE, copy=False)
    )


def _to_byte_planes(values: np.ndarray) -> bytes:
    return (
        values.astype(ID_TYPE)
        .view(np.uint8)
        .reshape(-1, ID_TYPE.itemsize)
        .T.copy()
        .tobytes()
    )


def _from_byte_planes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(ID_TYPE.itemsize, -1)
    return np.stack(list(planes), axis=1).view(ID_TYPE).ravel()
