"""Groups near-duplicate documents using SimHash (Charikar, 2002) and BK-tree search.

Fingerprints are deduplicated first, so exact duplicates add no search cost. Distinct fingerprints
are sharded by blocks of their bits so that any two within the Hamming radius share a shard. Each
shard is indexed by one BK-tree, or several if it is large, and its fingerprints query only those
trees. No pair within the radius is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.kernels import label_connected_components
from fieldlake.llm.arrays import lengths_to_offsets, ranges, records
from fieldlake.llm.bktree import BKTree
from fieldlake.llm.frames import (
    MAX_BROADCAST_BYTES,
    carried,
    document_key,
    map_text,
    get_shuffle_partitions,
)
from fieldlake.llm.words import TokenizedTexts
from fieldlake.llm.workers import prepare_workers
from fieldlake.operators.graph import connected_components
from fieldlake.operators.skew import lookup_join
from fieldlake.sources.scratch import materialize

_HASH_SEED = 42
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_NODE_BYTES = 16
# Each table stores another copy of every fingerprint; beyond this many, larger shards are cheaper.
_MAX_TABLES = 100


def simhash(shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of the ``text`` column.

    ASCII letters are lowercased and the text is split on whitespace. A bit is set if it is set in
    the XXH64 hash of more than half of the shingles, including duplicates. A text shorter than a
    shingle counts as one shingle, and a null or blank text has fingerprint 0.
    """
    return map_text(lambda texts: _compute_fingerprints(texts, shingle_words), "bigint")


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4, **search_options
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row.

    Fingerprints are connected if their Hamming distance is at most ``radius``. ``component_id`` is
    the smallest ``doc_id`` in the connected component, or null if all of its IDs are null. Texts
    without words are matched like any other, duplicate rows are preserved, and other columns are
    ignored. Each text is read in full by one task, regardless of length. Empty input produces
    empty output.
    """
    groups = _assign_groups(documents, shingle_words, radius, **search_options)
    return groups.selectExpr(
        "doc.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4, **search_options
) -> DataFrame:
    """Keep exactly one row per group, unchanged: the one with the smallest ``doc_id``."""
    groups = _assign_groups(documents, shingle_words, radius, **search_options)
    canonical_docs = groups.filter("doc = keeper").select("doc").distinct()
    keyed_df = documents.select(carried(documents), document_key())
    return keyed_df.join(canonical_docs, "doc").dropDuplicates(["doc"]).select("row.*")


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    tree_size: int = 512,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``node, other`` edges between distinct ``fingerprint`` values within ``radius`` bits.

    Each search emits only a spanning forest, which gives the same connected components as emitting
    every matching pair. Trees hold up to roughly ``tree_size`` nodes. They are broadcast if their
    total size is at most ``max_broadcast_bytes``; otherwise a sort-merge join is used.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63.")
    prepare_workers(fingerprints.sparkSession)
    num_fingerprints = fingerprints.count()
    num_shards = max(1, math.ceil(2 * num_fingerprints / tree_size))
    masks = _block_masks(radius, num_shards)
    shard_per_table = [
        F.pmod(F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), F.lit(num_shards))
        + table_idx * num_shards
        for table_idx, mask in enumerate(masks)
    ]
    sharded_df = fingerprints.select(
        "fingerprint", F.explode(F.array(shard_per_table)).alias("shard")
    )
    tree_counts = sharded_df.groupBy("shard").agg(
        F.ceil(F.count("*") / tree_size).alias("trees")
    )
    trees = materialize(
        lookup_join(sharded_df, materialize(tree_counts), ["shard"], ["fingerprint"])
        .groupBy("shard", F.expr("pmod(xxhash64(shard, fingerprint), trees) AS tree"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .mapInArrow(
            _build_trees, "shard bigint, tree bigint, nodes binary, edges binary"
        )
    )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = np.concatenate(
                [_find_spanning_edges(row, radius) for row in records([batch])], 1
            )
            yield pa.record_batch(list(edges.view(np.int64)), ["node", "other"])

    join_hint = (
        "broadcast"
        if num_fingerprints * len(masks) * _NODE_BYTES <= max_broadcast_bytes
        else "merge"
    )
    # Each tree's fingerprints query that tree and the shard's earlier trees, in separate tasks.
    return (
        trees.selectExpr(
            "shard", "nodes AS queries", "explode(sequence(0, tree)) AS tree"
        )
        .repartition(get_shuffle_partitions(trees), "shard", "tree")
        .join(trees.hint(join_hint), ["shard", "tree"])
        .mapInArrow(search_trees, "node bigint, other bigint")
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, radius: int, **search_options
) -> DataFrame:
    """Return ``doc, fingerprint, keeper``, where ``keeper`` is the group's smallest document key."""
    fingerprints = materialize(
        documents.select(document_key(), simhash(shingle_words).alias("fingerprint"))
    )
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(_min_document_key("doc").alias("doc"))
    )
    edges = find_hamming_edges(distinct_df, radius, **search_options).withColumn(
        "tenant_id", F.lit("")
    )
    components = connected_components(edges).selectExpr(
        "node AS fingerprint", "component"
    )
    component_docs = materialize(components.join(distinct_df, "fingerprint"))
    canonical_docs = materialize(
        component_docs.groupBy("component").agg(
            _min_document_key("doc").alias("keeper")
        )
    )
    canonical_lookup = lookup_join(
        component_docs.drop("doc"), canonical_docs, ["component"], ["fingerprint"]
    )
    labels = distinct_df.join(canonical_lookup, "fingerprint", "left")
    labels = materialize(
        labels.selectExpr("fingerprint", "coalesce(keeper, doc) AS keeper")
    )
    return lookup_join(fingerprints, labels, ["fingerprint"], ["doc"])


def _min_document_key(key_col: str) -> Column:
    """Return the smallest document key, ordering null ``doc_id`` values last."""
    return F.min(F.struct(F.isnull(f"{key_col}.doc_id"), key_col))[key_col]


def _block_masks(radius: int, num_shards: int) -> list[int]:
    """Return bit masks such that any two values within ``radius`` bits match under at least one.

    Of ``radius + n`` blocks, at least ``n`` match exactly. A larger ``n`` can address more shards.
    """
    num_matching = 1
    while (
        2 ** (64 * num_matching // (radius + num_matching)) < num_shards
        and math.comb(radius + num_matching + 1, radius) <= _MAX_TABLES
    ):
        num_matching += 1
    bounds = [
        64 * block // (radius + num_matching)
        for block in range(radius + num_matching + 1)
    ]
    blocks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    masks = [sum(subset) for subset in combinations(blocks, num_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [
            BKTree.build(members.values.to_numpy().view(np.uint64))
            for members in batch["members"]
        ]
        yield pa.record_batch(
            {
                "shard": batch["shard"],
                "tree": batch["tree"],
                "nodes": [tree.values.tobytes() for tree in trees],
                "edges": [tree.edges.tobytes() for tree in trees],
            }
        )


def _find_spanning_edges(row: dict, radius: int) -> np.ndarray:
    queries, *tree_arrays = (
        np.frombuffer(row[k], np.uint64) for k in ("queries", "nodes", "edges")
    )
    tree = BKTree(*tree_arrays)
    query_idx, node_idx = map(np.concatenate, zip(*tree.search(queries, radius)))
    values, inverse = np.unique(np.append(queries, tree.values), return_inverse=True)
    roots = values[
        label_connected_components(
            len(values), inverse[query_idx], inverse[len(queries) + node_idx]
        )
    ]
    return np.stack([values, roots])[:, values != roots]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    word_counts = np.diff(words.text_bounds)
    shingle_widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_widths + 1, 0)
    starts = ranges(words.text_bounds[:-1], shingle_counts)
    shingles = words.phrases(starts, starts + np.repeat(shingle_widths, shingle_counts))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = _count_set_bits(
        np.fromiter(hashes, np.uint64, len(starts)), lengths_to_offsets(shingle_counts)
    )
    majority_bits = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority_bits.view("<i8").ravel())


def _count_set_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count how often each of the 64 bits is set in each segment of ``hashes``.

    Each addition updates eight one-byte counters packed into a uint64. Hashes are summed in chunks
    of at most 255 so that the counters cannot overflow.
    """
    chunk_bounds = np.union1d(bounds, np.arange(0, len(hashes), 255))
    counts = np.zeros((len(chunk_bounds), 8, 8), np.int64)
    for bit in range(8):
        sums = np.add.reduceat(
            hashes >> np.uint64(bit) & _LOW_BIT_OF_EACH_BYTE, chunk_bounds[:-1]
        )
        counts[1:, :, bit] = sums.view(np.uint8).reshape(-1, 8)
    return np.diff(
        counts.reshape(-1, 64).cumsum(0)[np.searchsorted(chunk_bounds, bounds)], axis=0
    )
