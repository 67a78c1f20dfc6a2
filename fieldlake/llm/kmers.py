"""Find the repeated edges of a corpus's De Bruijn graph and each document's walks along them.

Each k-mer (k consecutive words) is an edge from the node for its first k - 1 words to the node for
its last k - 1. A word's *address* has the partition id in its high bits and the word's index within
the partition in its low bits. An edge's id is the lowest address at which its fingerprint occurs,
so edges whose first occurrences are adjacent have consecutive ids.

There are as many k-mers as words, so they are shuffled as packed arrays rather than as rows. Each
text block sends one packet to each fingerprint bucket and receives one listing the k-mers it shares
with other blocks. K-mers are deduplicated within each block before the shuffle, so frequent
passages do not skew the buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    find_segment_indices,
    ranges,
    mark_run_starts,
    runs,
    rolling_hashes,
)
from fieldlake.llm.frames import DOCUMENT_KEY_TYPE, get_shuffle_partitions
from fieldlake.llm.words import TokenizedTexts, split_text_batches
from fieldlake.llm.workers import prepare_workers

_WORD_ADDRESS_BITS = 36
_BUCKET_TEXT_BYTES = 8 << 20

_WALK_SCHEMA = f"doc {DOCUMENT_KEY_TYPE}, start bigint, edge bigint, edges bigint"
# A packet maps positions in a block to values: fingerprints in requests and edge ids in replies.
# Each block also emits one metadata packet, which passes through unchanged and holds the document
# offsets and the k-mers repeated within the block. Its positions and values are delta-encoded,
# which compresses well across a repeated passage.
_PACKET_SCHEMA = (
    "bucket int, block bigint, places binary, values binary, "
    f"docs array<{DOCUMENT_KEY_TYPE}>, text_bounds array<bigint>"
)


def find_repeated_walks(
    texts: DataFrame, k: int, fingerprint_bits: int = 64, block_bytes: int = 4 << 20
) -> DataFrame:
    """Return walks covering every occurrence of a repeated edge in the ``doc, text`` input.

    Each ``doc, start, edge, edges`` row is a walk that begins at word ``start`` and follows
    ``edges`` edges with consecutive ids from ``edge``. Edges are matched by fingerprint only, so
    callers must check for hash collisions.
    """
    prepare_workers(texts.sparkSession)
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = get_shuffle_partitions(texts)
    num_buckets = num_partitions * max(
        1, math.ceil(text_bytes / _BUCKET_TEXT_BYTES / num_partitions)
    )

    def emit_kmer_packets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        address = TaskContext.get().partitionId() << _WORD_ADDRESS_BITS
        for block in split_text_batches(batches, block_bytes):
            words = TokenizedTexts.of(block["text"])
            positions = ranges(
                words.text_bounds[:-1], (np.diff(words.text_bounds) - k + 1).clip(0)
            )
            hashes = rolling_hashes(words.hashes(), k)[positions]
            hashes &= np.uint64((1 << 64) - (1 << 64 - fingerprint_bits))
            if len(positions):
                yield from _build_packets(
                    block["doc"], words, address, positions, hashes, num_buckets
                )
            address += int(words.text_bounds[-1])

    # Sort so that addresses are deterministic across task retries.
    return (
        texts.sortWithinPartitions("doc.doc_id", "doc.text_hash")
        .mapInArrow(emit_kmer_packets, _PACKET_SCHEMA)
        .repartitionById(num_partitions, F.col("bucket"))
        .groupBy("bucket")
        .applyInArrow(_assign_shared_edge_ids, _PACKET_SCHEMA)
        .groupBy("block")
        .applyInArrow(_trace_walks, _WALK_SCHEMA)
    )


def _build_packets(
    docs: pa.Array,
    words: TokenizedTexts,
    address: int,
    positions: np.ndarray,
    hashes: np.ndarray,
    num_buckets: int,
) -> Iterator[pa.RecordBatch]:
    distinct, first_positions, repeat_indices, source_positions = _group_by_key(
        hashes, positions
    )
    order = np.argsort(repeat_indices)
    metadata = pa.record_batch(
        {
            "bucket": pa.array([int(distinct.sum()) % num_buckets], pa.int32()),
            "block": [address],
            "places": [
                np.diff(positions[repeat_indices[order]], prepend=0)
                .astype(np.uint32)
                .tobytes()
            ],
            "values": [np.diff(source_positions[order], prepend=0).tobytes()],
            "docs": pa.ListArray.from_arrays([0, len(docs)], docs),
            "text_bounds": [words.text_bounds],
        }
    )
    yield metadata
    bucket = (
        (distinct >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
    ).view(np.int64)
    yield _encode_packets(
        bucket,
        np.full(len(bucket), address),
        first_positions,
        distinct,
        metadata.schema,
    )


def _assign_shared_edge_ids(packets: pa.Table) -> pa.Table:
    """Assign edge ids to k-mers that occur in multiple blocks, passing metadata packets through."""
    metadata = packets.filter(packets["docs"].is_valid())
    packets = packets.filter(packets["docs"].is_null())
    block, positions, hashes = _decode_packets(packets)
    _, _, shared, edge_ids = _group_by_key(hashes, block + positions)
    order = np.argsort(shared)
    shared, edge_ids = shared[order], edge_ids[order]
    replies = _encode_packets(
        np.zeros_like(shared),
        block[shared],
        positions[shared],
        edge_ids,
        packets.schema,
    )
    return pa.concat_tables([metadata, pa.table(replies)])


def _trace_walks(packets: pa.Table) -> pa.Table:
    """Merge a block's repeated k-mers into walks with consecutive positions and edge ids."""
    metadata = packets.filter(packets["docs"].is_valid())
    text_bounds = metadata["text_bounds"][0].values.to_numpy()
    _, shared_positions, shared_ids = _decode_packets(
        packets.filter(packets["docs"].is_null())
    )
    address, *deltas = _decode_packets(metadata)
    repeats, sources = map(np.cumsum, deltas)
    edge_ids = np.full(text_bounds[-1], -1)
    edge_ids[shared_positions] = shared_ids
    edge_ids[repeats] = np.where(
        edge_ids[sources] < 0, address + sources, edge_ids[sources]
    )

    positions = np.flatnonzero(edge_ids >= 0)
    doc_indices = find_segment_indices(text_bounds, positions)
    offsets = runs(
        doc_indices,
        positions - np.arange(len(positions)),
        edge_ids[positions] - positions,
    )
    walk_starts = positions[offsets[:-1]]
    doc_indices = doc_indices[offsets[:-1]]
    return pa.table(
        {
            "doc": metadata["docs"][0].values.take(doc_indices),
            "start": walk_starts - text_bounds[doc_indices],
            "edge": edge_ids[walk_starts],
            "edges": np.diff(offsets),
        }
    )


def _group_by_key(keys: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group entries by key and find the duplicates.

    Return the distinct keys, the minimum position of each, the indices of all entries whose key is
    repeated, and the minimum position of each such entry's key.
    """
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(mark_run_starts(keys))
    min_positions = np.minimum.reduceat(positions[order], starts)
    sizes = np.diff(starts, append=len(keys))
    is_repeated = sizes > 1
    repeat_indices = order[ranges(starts[is_repeated], sizes[is_repeated])]
    return (
        keys[starts],
        min_positions,
        repeat_indices,
        np.repeat(min_positions[is_repeated], sizes[is_repeated]),
    )


def _encode_packets(
    bucket: np.ndarray,
    block: np.ndarray,
    positions: np.ndarray,
    values: np.ndarray,
    schema: pa.Schema,
) -> pa.RecordBatch:
    offsets = runs(bucket, block)
    columns = [
        bucket[offsets[:-1]].astype(np.int32),
        block[offsets[:-1]],
        to_binary_array(positions.astype(np.uint32), offsets),
        to_binary_array(values, offsets),
        *(
            pa.nulls(len(offsets) - 1, schema.field(name).type)
            for name in ("docs", "text_bounds")
        ),
    ]
    return pa.record_batch(columns, schema=schema)


def _decode_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    positions, offsets = flatten_binary_array(
        packets["places"].combine_chunks(), np.uint32
    )
    values, _ = flatten_binary_array(packets["values"].combine_chunks(), np.int64)
    return np.repeat(packets["block"].to_numpy(), np.diff(offsets)), positions, values
