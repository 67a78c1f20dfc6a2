"""Deduplicates substrings across a corpus by compacting its De Bruijn graph.

1. ``kmers.find_repeated_walks`` finds the repeated edges and where each document traverses them.
2. Joins compact those edges into *unitigs*: paths that no document enters or leaves midway.
3. The words of each unitig occurrence are read from their document and compared by SHA-256, so a
   fingerprint collision never causes a removal. Only the earliest identical occurrence is kept.

A passage shared by a million documents therefore takes a million rows, regardless of its length,
and no document pairs are ever generated.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    find_segment_indices,
    runs,
    to_struct_list_array,
)
from fieldlake.llm.frames import document_key, materialize_and_release, valid_utf8_text
from fieldlake.llm.kmers import find_repeated_walks
from fieldlake.llm.words import TokenizedTexts, split_text_batches
from fieldlake.operators.skew import lookup_join

# Paths are compacted in ranges of this many edges, which bounds the size of each node group.
_EDGES_PER_RANGE = 4096
_DIGEST_BYTES = 16
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>, text string"
)


def remove_repeated_spans(
    documents: DataFrame, window_size: int = 20, **kmer_options
) -> DataFrame:
    """Remove every word covered by an n-gram of ``window_size`` words that also occurs earlier.

    An occurrence is earlier if, in the original input, it has a smaller ``doc_id`` or starts at a
    lower offset in the same document. Words are split on whitespace and compared exactly. For each
    row, returns ``doc_id, n_words, n_removed``, the ``removed`` word ranges, and ``text`` with the
    remaining words joined by single spaces.

    A null text has no words. Null IDs sort first, and different texts with the same ID are ordered
    by a hash. Duplicate rows count as one document: they get the same result and are not
    deduplicated against each other. Each text is read in full by one task, regardless of length.
    Other columns are ignored, and empty input produces empty output.
    """
    if window_size < 1:
        raise ValueError("window must be at least 1.")
    texts = documents.select(document_key(), valid_utf8_text())
    walks = materialize_and_release(
        find_repeated_walks(texts, window_size, **kmer_options)
    )
    occurrences = _verify_occurrences(split_into_unitigs(walks), texts, window_size)
    # Cancel each earliest occurrence with a -1 row, which avoids joining on a shared passage.
    first_occurrence = F.min(F.struct("doc", "start", "edges")).alias("first")
    earliest_df = (
        occurrences.groupBy("digest")
        .agg(first_occurrence)
        .selectExpr("first.*", "-1 AS cover")
    )
    coverage_df = occurrences.selectExpr(
        "doc", "start", "edges", "1 AS cover"
    ).unionByName(earliest_df)
    texts_with_spans = texts.join(
        _collect_spans(coverage_df, window_size, "cover"), "doc", "left"
    )
    return texts_with_spans.mapInArrow(_remove_covered_words, _RESULT_SCHEMA)


def split_into_unitigs(walks: DataFrame) -> DataFrame:
    """Split walks into whole unitigs, preserving the ``doc, start, edge, edges`` schema.

    Node ``n`` lies between edges ``n - 1`` and ``n``. The graph branches, or a text ends, exactly
    at the nodes where some walk enters or leaves, so a unitig runs from one such node to the next.
    Walks over a hot edge range are spread across many tasks to mitigate skew.
    """
    range_size = _EDGES_PER_RANGE
    paths = walks.selectExpr(
        "*",
        f"explode(sequence(edge div {range_size}, (edge + edges - 1) div {range_size})) AS stretch",
    ).selectExpr(
        "doc",
        "start - edge AS shift",
        "stretch",
        f"greatest(edge, stretch * {range_size}) AS entry",
        f"least(edge + edges, (stretch + 1) * {range_size}) AS exit",
    )
    junctions = materialize_and_release(
        paths.selectExpr("stretch", "explode(array(entry, exit)) AS node")
        .distinct()
        .groupBy("stretch")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    )
    unitigs_expr = "arrays_zip(slice(nodes, first, last - first), slice(nodes, first + 1, last - first))"
    return (
        lookup_join(
            paths, junctions, ["stretch"], ["doc", "shift"], weight="exit - entry"
        )
        .withColumn("first", F.expr("int(array_position(nodes, entry))"))
        .withColumn("last", F.expr("int(array_position(nodes, exit))"))
        .selectExpr("doc", "shift", f"inline({unitigs_expr}) AS (node, next_node)")
        .selectExpr(
            "doc", "node + shift AS start", "node AS edge", "next_node - node AS edges"
        )
    )


def _verify_occurrences(
    occurrences: DataFrame, texts: DataFrame, window_size: int
) -> DataFrame:
    """Add a ``digest`` of each occurrence's words, so identical windows share a digest.

    If a unitig's occurrences differ, fingerprints have collided, and it is compared edge by edge.
    """
    hashed_df = _with_digests(occurrences, texts, window_size)
    digest_counts = (
        hashed_df.select("edge", "digest").distinct().groupBy("edge").count()
    )
    collisions = materialize_and_release(
        digest_counts.filter("count > 1").select("edge")
    )
    if collisions.isEmpty():
        return hashed_df
    single_edges = (
        hashed_df.join(collisions, "edge", "left_semi")
        .withColumn("step", F.expr("explode(sequence(0, edges - 1))"))
        .selectExpr(
            "doc", "start + step AS start", "edge + step AS edge", "1L AS edges"
        )
    )
    verified_df = hashed_df.join(collisions, "edge", "left_anti")
    return verified_df.unionByName(_with_digests(single_edges, texts, window_size))


def _with_digests(
    occurrences: DataFrame, texts: DataFrame, window_size: int
) -> DataFrame:
    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = TokenizedTexts.of(batch["text"])
            phrases = words.phrases(*_span_bounds(batch["spans"], words))
            start, _, edge, edges = batch["spans"].flatten().flatten()
            doc = batch["doc"].take(pc.list_parent_indices(batch["spans"]))
            digests = [sha256(phrase).digest()[:_DIGEST_BYTES] for phrase in phrases]
            columns = [doc, start, edge, edges, pa.array(digests, pa.binary())]
            yield pa.record_batch(columns, ["doc", "start", "edge", "edges", "digest"])

    doc_type = dict(texts.dtypes)["doc"]
    schema = f"doc {doc_type}, start bigint, edge bigint, edges bigint, digest binary"
    texts_with_spans = texts.join(
        _collect_spans(occurrences, window_size, "edge", "edges"), "doc"
    )
    return materialize_and_release(texts_with_spans.mapInArrow(hash_spans, schema))


def _collect_spans(
    occurrences: DataFrame, window_size: int, *extra_cols: str
) -> DataFrame:
    """Collect each document's occurrences as word spans. There are at most two spans per word."""
    end = (F.col("start") + F.col("edges") + (window_size - 1)).alias("end")
    return occurrences.groupBy("doc").agg(
        F.collect_set(F.struct("start", end, *extra_cols)).alias("spans")
    )


def _span_bounds(
    spans: pa.Array, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    text_offsets = words.text_bounds[pc.list_parent_indices(spans).to_numpy()]
    flat_spans = spans.flatten()
    return (
        text_offsets + flat_spans.field("start").to_numpy(),
        text_offsets + flat_spans.field("end").to_numpy(),
    )


def _remove_covered_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Remove each word whose enclosing spans have a positive total ``cover``."""
    for batch in split_text_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        bounds = words.text_bounds
        span_weights = batch["spans"].flatten().field("cover").to_numpy()
        start_weights, end_weights = (
            np.bincount(positions, span_weights, minlength=bounds[-1] + 1)
            for positions in _span_bounds(batch["spans"], words)
        )
        is_removed = np.cumsum(start_weights - end_weights)[:-1] > 0
        word_bytes = np.diff(words.offsets)
        deduped_texts = to_binary_array(
            words.data[np.repeat(~is_removed, word_bytes)],
            lengths_to_offsets(word_bytes * ~is_removed)[bounds],
        )

        positions = np.flatnonzero(is_removed)
        text_idx = find_segment_indices(bounds, positions)
        run_bounds = runs(text_idx, positions - np.arange(len(positions)))
        start = (positions - bounds[text_idx])[run_bounds[:-1]]
        span_offsets = np.searchsorted(positions[run_bounds[:-1]], bounds)
        yield pa.record_batch(
            {
                "doc_id": batch["doc"].field("doc_id"),
                "n_words": np.diff(bounds),
                "n_removed": np.diff(np.searchsorted(positions, bounds)),
                "removed": to_struct_list_array(
                    span_offsets, start=start, end=start + np.diff(run_bounds)
                ),
                "text": pc.ascii_rtrim(deduped_texts.view(pa.string()), " "),
            }
        )
