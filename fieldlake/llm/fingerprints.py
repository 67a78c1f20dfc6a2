"""64-bit SimHash document fingerprints and exact near-duplicate search by Hamming distance.

Each term adds its weight to the sum for every bit that is set in its hash, and subtracts it for the
others (Charikar, 2002). The search uses permuted block tables (Manku, Jain and Das Sarma, 2007).
Two fingerprints that differ in r bits differ in at most r blocks, so they share a bucket in the
table that puts the matching blocks first. A table is represented by the ``mask`` of its leading
bits, and a bucket by their value, the ``prefix``.

This module uses only DataFrame and SQL functions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.columns import ColumnOrName, as_column
from fieldlake.llm.frames import valid_utf8_text
from fieldlake.operators.skew import lookup_join
from fieldlake.sources.scratch import materialize

BITS = 64
TERM_WORDS = 3
RADIUS = 3
BLOCKS = 6
MAX_BUCKET_SIZE = 256

_BUCKET_KEYS = ["mask", "prefix"]


def fingerprint_documents(
    documents: DataFrame, term_words: int = TERM_WORDS
) -> DataFrame:
    """Return the ``doc_id`` and ``fingerprint`` of each document.

    Terms are shingles of ``term_words`` lowercased words, or the whole text if it is shorter. Each
    occurrence is weighted by the byte length of its words. This favours rare words over frequent
    ones without corpus statistics, so a text has the same fingerprint in any corpus.

    A null, empty or blank text has fingerprint 0. Texts are never truncated, and only 64 sums per
    text are shuffled. Duplicate rows are collapsed into one. A null or duplicate id gets one row
    per distinct text. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), valid_utf8_text()
    )
    terms = extract_weighted_terms(texts, ["doc_id", "text_hash"], term_words)
    return aggregate_simhash(terms, ["doc_id", "text_hash"]).drop("text_hash")


def extract_weighted_terms(
    texts: DataFrame, keys: Sequence[str], term_words: int
) -> DataFrame:
    """Return one row per term occurrence in ``text``, with its ``hash`` and ``weight``."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), "")
    num_terms = f"greatest(size(words) - {term_words - 1}, 1)"
    slices = ", ".join(
        f"slice(padded, {offset + 1}, {num_terms})" for offset in range(term_words)
    )
    word_cols = [f"word_{offset}" for offset in range(term_words)]
    return (
        texts.select(*keys, words.alias("words"))
        .withColumn("padded", F.expr(f"concat(words, array_repeat('', {term_words}))"))
        .selectExpr(*keys, f"inline(arrays_zip({slices})) AS ({', '.join(word_cols)})")
        .select(
            *keys,
            F.xxhash64(*word_cols).alias("hash"),
            sum(map(F.octet_length, word_cols)).cast("bigint").alias("weight"),
        )
    )


def aggregate_simhash(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``hash`` and ``weight`` into one SimHash ``fingerprint`` per key.

    Works with any features and weights, such as TF-IDF. A bit whose signed weights sum to 0 is 0.
    """
    signed_weight = "weight * ((shiftright(hash, {}) & 1) * 2 - 1)"
    bit_exprs = (
        f"if(sum({signed_weight.format(bit)}) > 0, shiftleft(1L, {bit}), 0L)"
        for bit in range(BITS)
    )
    return terms.groupBy(*keys).agg(F.expr(" | ".join(bit_exprs)).alias("fingerprint"))


def hamming_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(as_column(left).bitwiseXOR(as_column(right)))


def hamming_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching bits in two fingerprints, about 0.5 for unrelated texts."""
    return 1 - hamming_distance(left, right) / BITS


def fingerprint_to_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    num_blocks: int = BLOCKS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return all pairs of distinct fingerprints that differ in at most ``radius`` bits.

    Each pair appears once, as ``fingerprint``, a greater ``other`` and their ``distance``. Nulls
    are dropped and the input is deduplicated, so a million duplicates cost no more than one.

    A higher ``num_blocks`` gives more tables with smaller buckets. Buckets with more than
    ``max_bucket`` fingerprints are recursively split into new tables over their varying bits, until
    none exceeds the limit. These two settings affect performance only, never the result.
    """
    _validate_settings(radius, num_blocks, max_bucket)
    distinct = fingerprints.select("fingerprint").dropna().distinct()
    entries = _assign_buckets(distinct, F.expr(_table_masks_sql(radius, num_blocks)))
    pair_dfs = []
    while True:
        oversized_buckets = materialize(_find_oversized_buckets(entries, max_bucket))
        if oversized_buckets.isEmpty():
            break
        joined = lookup_join(
            entries, oversized_buckets, _BUCKET_KEYS, ["fingerprint"], "left"
        )
        pair_dfs.append(
            _find_pairs_within_buckets(joined.filter("varying IS NULL"), radius)
        )
        rebucketed = _assign_buckets(
            joined.filter("varying IS NOT NULL"), _refine_masks(radius)
        )
        entries = materialize(rebucketed.distinct())
    pairs = reduce(
        DataFrame.unionByName, pair_dfs, _find_pairs_within_buckets(entries, radius)
    )
    return pairs.distinct().withColumn(
        "distance", hamming_distance("fingerprint", "other")
    )


def search_near_duplicates(
    queries: DataFrame,
    corpus: DataFrame,
    radius: int = RADIUS,
    num_blocks: int = BLOCKS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Find all corpus fingerprints within ``radius`` bits of each query ``fingerprint``.

    Each match appears once, as the query's ``fingerprint``, the corpus fingerprint ``other`` and
    their ``distance``, which is 0 for an exact match. Duplicates count once, nulls and other
    columns are ignored, and either table may be empty.

    The corpus is scanned once, and only fingerprints that share a bucket with a query are compared.
    If Spark can broadcast the query buckets, the rest are filtered out without a shuffle.
    """
    _validate_settings(radius, num_blocks, max_bucket)
    masks = F.expr(_table_masks_sql(radius, num_blocks))
    distinct_queries = materialize(queries.select("fingerprint").dropna().distinct())
    query_buckets = materialize(
        _assign_buckets(distinct_queries, masks).select(*_BUCKET_KEYS).distinct()
    )
    bucket_matches = _assign_buckets(corpus, masks).join(
        query_buckets, _BUCKET_KEYS, "left_semi"
    )
    candidates = materialize(bucket_matches.select("fingerprint").distinct())
    edges = find_near_duplicate_pairs(
        distinct_queries.union(candidates), radius, num_blocks, max_bucket
    ).selectExpr(
        "stack(2, fingerprint, other, other, fingerprint) AS (fingerprint, other)"
    )
    return (
        edges.union(distinct_queries.selectExpr("fingerprint", "fingerprint AS other"))
        .join(distinct_queries, "fingerprint", "left_semi")
        .join(candidates.toDF("other"), "other", "left_semi")
        .select(
            "fingerprint",
            "other",
            hamming_distance("fingerprint", "other").alias("distance"),
        )
    )


def count_near_duplicates(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Count the documents within ``radius`` bits for each ``doc_id`` and ``fingerprint``.

    ``n_near`` is the number of other rows within the radius, including exact duplicates, and
    ``first_near_id`` is the minimum id among those rows and the row itself. Both are null for a
    null fingerprint. The input is read more than once, so pass a materialized table.
    """
    df = fingerprints.select("doc_id", "fingerprint")
    groups = materialize(
        df.groupBy("fingerprint").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("first")
        )
    )
    edges = materialize(
        find_near_duplicate_pairs(groups, radius, max(BLOCKS, radius + 2))
    ).selectExpr(
        "stack(2, fingerprint, other, other, fingerprint) AS (origin, fingerprint)"
    )
    # The radius bounds the number of edges per fingerprint, so this join has no hot key.
    neighbours = edges.join(groups, "fingerprint").select("origin", "size", "first")
    totals = materialize(
        groups.union(neighbours)
        .groupBy("fingerprint")
        .agg(F.expr("sum(size) - 1 AS n_near"), F.min("first").alias("first_near_id"))
    )
    joined = lookup_join(df, totals, ["fingerprint"], ["doc_id"], "left")
    return joined.select("doc_id", "fingerprint", "n_near", "first_near_id")


def _validate_settings(radius: int, num_blocks: int, max_bucket: int) -> None:
    if not 0 <= radius < num_blocks <= BITS or max_bucket < 2**radius:
        raise ValueError(
            f"Need radius < blocks <= {BITS} and max_bucket >= 2 ** radius."
        )


def _table_masks_sql(radius: int, num_blocks: int) -> str:
    """Build a SQL array with one mask per combination of ``num_blocks - radius`` blocks."""
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    table_masks = (
        sum(subset).to_bytes(BITS // 8)
        for subset in combinations(block_masks, num_blocks - radius)
    )
    return f"array({', '.join(f'{int.from_bytes(mask, signed=True)}L' for mask in table_masks)})"


def _refine_masks(radius: int) -> Column:
    """Split the ``varying`` bits round-robin into radius + 1 masks, each with all constant bits."""
    positions = f"filter(sequence(0, {BITS - 1}), bit -> bit_get(varying, bit) = 1)"
    block_bits = f"filter({positions}, (bit, turn) -> turn % {radius + 1} = block)"
    mask = (
        f"aggregate({block_bits}, ~varying, (fixed, bit) -> fixed | shiftleft(1L, bit))"
    )
    return F.expr(f"transform(sequence(0, {radius}), block -> {mask})")


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    """Assign each fingerprint to one bucket per mask."""
    return fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).withColumn("prefix", F.expr("fingerprint & mask"))


def _find_oversized_buckets(entries: DataFrame, max_bucket: int) -> DataFrame:
    varying_bits = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
    bucket_stats = entries.groupBy(*_BUCKET_KEYS).agg(
        F.count("*").alias("size"), varying_bits
    )
    return bucket_stats.filter(F.col("size") > max_bucket).drop("size")


def _find_pairs_within_buckets(entries: DataFrame, radius: int) -> DataFrame:
    predicate = f"other > fingerprint AND bit_count(other ^ fingerprint) <= {radius}"
    return (
        entries.groupBy(*_BUCKET_KEYS)
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
        .selectExpr("explode(members) AS fingerprint", "members")
        .selectExpr(
            "fingerprint", f"explode(filter(members, other -> {predicate})) AS other"
        )
    )
