"""Match URLs against allow and block rules using only built-in Spark functions.

A URL's candidate keys (``forms``) are the host suffixes and path prefixes a rule could match. A
blocked Bloom filter (Putze, Sanders and Singler, 2007) over the rule keys discards nearly all of
them at scan time. An exact hash join of the rest with the rules removes the false positives, so
the rule set can be far larger than executor memory.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.frames import MAX_BROADCAST_BYTES, carried
from fieldlake.operators.skew import salted_join
from fieldlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_RULE_KEYS = ["rule_host", "rule_path"]
_URL_PATTERN = "://([^/?#]*)([^?#]*)"
# A block is one cache line of eight 64-bit words, and a key sets one bit in each.
_BLOCK_WORDS = 8
_BLOCK_BYTES = 64
_ROW_OVERHEAD_BYTES = 64


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    bits_per_rule: float = 16,
    max_filter_bytes: int = 16 << 20,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url`` column.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's. The longest match takes precedence, with ties broken by the
    longer host, then ``block``. With no match, ``rule`` is null and the verdict is ``default``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    Both are empty if the URL is null or has no ``://``. Rules missing a host or verdict are
    ignored, and a null rule path is treated as empty. All input rows and columns are preserved,
    except columns that share a name with an output. URLs are never truncated. Empty input returns
    no rows, and an empty rule set gives every page the default.

    Pages with no Bloom filter hits bypass the join. The rest are scanned a second time and joined
    to their verdicts. The verdicts and the rules are each broadcast if they fit in
    ``max_broadcast_bytes``. The filter is capped at ``max_filter_bytes``; a rule set too large for
    that only sends more false positives to the join.
    """
    canonical_rules = materialize(_canonical_rules(rules))
    rule_stats = canonical_rules.selectExpr(
        "count(*) AS rules",
        "collect_set(size(split(rule_host, '[.]'))) AS host_labels",
        "collect_set(length(rule_path)) AS path_lengths",
    ).first()
    filter_bytes = min(rule_stats.rules * bits_per_rule / 8, max_filter_bytes)
    bloom = bloom_filter(
        canonical_rules, max(1, math.ceil(filter_bytes / _BLOCK_BYTES))
    )

    host, path = (
        F.coalesce(F.regexp_extract("url", _URL_PATTERN, n), F.lit("")) for n in (1, 2)
    )
    passthrough = carried(pages, "host", "path", "rule", "verdict")
    candidate_keys = _candidate_rule_keys(
        rule_stats.host_labels, rule_stats.path_lengths
    )
    parsed = pages.select(
        passthrough, _lower_ascii(host).alias("host"), path.alias("path")
    )
    probed = probe_bloom_filter(parsed.withColumn("forms", candidate_keys), bloom)
    candidates = probed.filter("size(hits) > 0")
    misses = probed.filter("size(hits) = 0")

    best_rules = _select_best_rules(
        candidates,
        canonical_rules,
        _fits_in_bytes(canonical_rules, max_broadcast_bytes),
    )
    if _fits_in_bytes(best_rules, max_broadcast_bytes):
        joined = candidates.join(F.broadcast(best_rules), "hits", "left")
    else:
        with_partition_id = candidates.withColumn("task", F.spark_partition_id())
        joined = salted_join(
            with_partition_id, best_rules, ["hits"], ["task"], "left", strategy="merge"
        )
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    all_pages = joined.unionByName(misses, allowMissingColumns=True)
    return all_pages.select("row.*", "host", "path", "rule", verdict)


def bloom_filter(keys: DataFrame, num_blocks: int) -> DataFrame:
    """Build a Bloom filter over ``rule_host, rule_path`` as one row with an array of blocks."""
    key_hash = F.xxhash64(F.struct(*_RULE_KEYS))
    spark = keys.sparkSession
    bit_masks = (_bit_mask_sql("bits", i) for i in range(_BLOCK_WORDS))
    words = F.array(
        *(F.expr(f"coalesce(bit_or({mask}), 0)") for mask in bit_masks)
    ).alias("words")
    return materialize(
        keys.select(
            key_hash.alias("bits"),
            F.pmod(F.xxhash64(key_hash), F.lit(num_blocks)).alias("block"),
        )
        .unionByName(spark.range(num_blocks).toDF("block"), allowMissingColumns=True)
        .groupBy("block")
        .agg(words)
        .agg(
            F.sort_array(F.collect_list(F.struct("block", "words")))["words"].alias(
                "bloom"
            )
        )
    )


def probe_bloom_filter(df: DataFrame, bloom: DataFrame) -> DataFrame:
    """Replace each row's ``forms`` with ``hits``: the candidate keys that pass the Bloom filter."""
    hash_sql = "xxhash64(form)"
    block_sql = f"bloom[int(pmod(xxhash64({hash_sql}), size(bloom)))]"
    bit_checks = (
        f"({block_sql}[{i}] & {_bit_mask_sql(hash_sql, i)}) != 0"
        for i in range(_BLOCK_WORDS)
    )
    hits = F.expr(f"filter(forms, form -> {' AND '.join(bit_checks)})")
    return (
        df.withColumn("bloom", bloom.scalar())
        .withColumn("hits", hits)
        .drop("bloom", "forms")
    )


def _bit_mask_sql(hash_sql: str, word_idx: int) -> str:
    return f"shiftleft(1L, int(shiftright({hash_sql}, {6 * word_idx}) & 63))"


def _select_best_rules(
    candidates: DataFrame, rules: DataFrame, broadcast_rules: bool
) -> DataFrame:
    """Return the highest-precedence rule for each distinct ``hits`` array with an exact match."""
    rule = F.concat(*_RULE_KEYS).alias("rule")
    precedence = F.struct(F.length(rule), F.length("rule_host"), rule, "verdict")
    return materialize(
        candidates.select("hits")
        .distinct()
        .select("hits", F.inline("hits"))
        .join(
            rules.hint("broadcast" if broadcast_rules else "shuffle_hash"), _RULE_KEYS
        )
        .groupBy("hits")
        .agg(F.max(precedence).alias("winner"))
        .select("hits", "winner.rule", "winner.verdict")
    )


def _fits_in_bytes(df: DataFrame, max_bytes: int) -> bool:
    """Check size by measuring the rows, since URLs compress too well to rely on file sizes."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _canonical_rules(rules: DataFrame) -> DataFrame:
    return (
        rules.filter("host != '' AND verdict IS NOT NULL")
        .groupBy(
            _lower_ascii(F.col("host")).alias("rule_host"),
            F.coalesce("path", F.lit("")).alias("rule_path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )


def _candidate_rule_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build ``host`` suffix and ``path`` prefix pairs, only for lengths that occur in the rules."""
    counts_sql, lengths_sql = (
        ", ".join(map(str, sorted(sizes))) for sizes in (label_counts, path_lengths)
    )
    key_sql = "struct(substring_index(host, '.', -kept) AS rule_host, left(path, cut) AS rule_path)"
    host_keys_sql = f"transform(array({lengths_sql})::array<int>, cut -> {key_sql})"
    return F.expr(
        f"flatten(transform(array({counts_sql})::array<int>, kept -> {host_keys_sql}))"
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
