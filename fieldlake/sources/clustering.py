"""Table clustering that lets Spark and Parquet skip most data that is irrelevant to a batch.

Each row of a clustered table has a 64-bit *locator*, computed from columns that are immutable for
its key. Files are sorted by locator and written with small pages. A lookup computes the same
locators for its batch and prunes the scan in three steps:

1. Partition pruning: read only the partitions that the batch's rows would be written to.
2. Page skipping: push down a bounded number of locator ranges for Parquet's page index.
3. Bloom filtering: for unordered keys, also push down the locators for Parquet's Bloom filters.

Pruning allows false positives but never drops a matching row, so lookups end with an exact join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.columns import order_string_keys_last

LOCATOR_COLUMN = "_locator"
PAGE_ROWS = 128
# Predicates with more ranges are slow to plan, so the closest ranges are merged instead.
MAX_RANGES = 256
# Maximum number of probes (locators or locator groups) that a lookup collects to the driver.
MAX_PROBES = 20_000
IDS_PER_PARTITION_SETTING = "spark.fieldlake.idsPerPartition"
IDS_PER_PARTITION = 1 << 16
# Id ranges wrap around modulo this value, which caps the partition count when ids are sparse.
ID_PARTITIONS = 1_021

_COUNTER_BITS = 40
# A gap of up to 16 ids is too small to skip a page, so ids that close together can share a probe.
_NEIGHBOUR_BITS = 4
# Low bits ignored when grouping locators into probes. The last step gives up to 256 per partition.
_COARSER_PROBES = (12, _COUNTER_BITS, 56)

KeyFilter = Callable[[DataFrame], DataFrame]
Partition = date | int


class ScanBounds(NamedTuple):
    """The row filter and partitions that cover a batch's keys, as arguments for ``Table.read``."""

    only: KeyFilter | None
    within: set[Partition] | None


class Clustering(NamedTuple):
    """SQL expressions for a row's ``locator`` and, unless partitioned by date, its ``partition``."""

    locator: str
    partition: str
    bloom_filter: bool = False

    def sized_for(self, spark: SparkSession) -> Clustering:
        """Return a copy with the id range width or bucket count set from the session config."""
        ids_per_partition = int(
            spark.conf.get(IDS_PER_PARTITION_SETTING, str(IDS_PER_PARTITION))
        )
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return self._replace(
            partition=self.partition.format(ids=ids_per_partition, buckets=num_buckets)
        )

    def file_options(self) -> dict[str, object]:
        """Return the Parquet write options for the table."""
        options = {"parquet.page.row.count.limit": PAGE_ROWS}
        if self.bloom_filter:
            options[f"parquet.bloom.filter.enabled#{LOCATOR_COLUMN}"] = True
            options[f"parquet.bloom.filter.fpp#{LOCATOR_COLUMN}"] = 0.1 / MAX_PROBES
            options["parquet.bloom.filter.adaptive.enabled"] = True
            # Keep row groups small so default-sized Bloom filters reach this false positive rate.
            options["parquet.block.row.count.limit"] = 100_000
        return options

    def nearby(self, batch_df: DataFrame, partition_expr: Column) -> ScanBounds:
        """Compute scan bounds for the keys in ``batch_df``. Large batches are read up to 4 times."""
        locators_df = batch_df.select(
            F.expr(self.locator).alias(LOCATOR_COLUMN),
            partition_expr.alias("partition"),
        )
        for low_bits in (0 if self.bloom_filter else _NEIGHBOUR_BITS, *_COARSER_PROBES):
            # Min and max aggregates need no sort, unlike collecting a set of partitions per probe.
            ranges_df = (
                locators_df.groupBy(
                    F.shiftright(LOCATOR_COLUMN, low_bits).alias("probe"), "partition"
                )
                .agg(F.min(LOCATOR_COLUMN), F.max(LOCATOR_COLUMN))
                .drop("probe")
            )
            is_coarsest = low_bits == _COARSER_PROBES[-1]
            probes = (
                ranges_df.collect() if is_coarsest else ranges_df.take(MAX_PROBES + 1)
            )
            if len(probes) <= MAX_PROBES:
                break
        ranges = _merge_overlapping_ranges(
            sorted((low, high) for _, low, high in probes)
        )
        predicate = _build_range_predicate(ranges)
        if ranges and not low_bits:
            predicate += f" AND {LOCATOR_COLUMN} IN ({', '.join(f'{low}L' for low, _ in ranges)})"
        return ScanBounds(
            lambda table_df: table_df.filter(predicate),
            {partition for partition, _, _ in probes},
        )


def cluster_by_counter(counter: str, *group_columns: str) -> Clustering:
    """Cluster by an integer that increases within each group, such as an id within a tenant.

    A batch then touches a few short ranges per group. Partitions are ranges of the counter, so old
    partitions are not read or compacted again.
    """
    counter_expr = f"coalesce(bigint({counter}), 0)"
    group_prefix_expr = (
        f"shiftleft(xxhash64({', '.join(group_columns)}), {_COUNTER_BITS})"
    )
    return Clustering(
        locator=f"{group_prefix_expr} | ({counter_expr} & {(1 << _COUNTER_BITS) - 1})",
        partition=f"int(pmod({counter_expr} div {{ids}}, {ID_PARTITIONS}))",
    )


def cluster_by_hash(*columns: str) -> Clustering:
    """Cluster by the hash of a key whose sort order is unrelated to its access pattern.

    Each bucket is a contiguous hash range, so lookup keys in other buckets match none of its pages.
    """
    hash_expr = f"xxhash64({', '.join(columns)})"
    return Clustering(
        hash_expr, f"int(({hash_expr} >>> 32) * {{buckets}} >> 32)", bloom_filter=True
    )


def build_key_filter(
    batch_df: DataFrame, key_columns: Sequence[str], prefilter: KeyFilter | None = None
) -> KeyFilter:
    """Build a semi-join filter on a batch's keys. For a small batch, the table is not shuffled."""

    def filter_by_keys(table_df: DataFrame) -> DataFrame:
        candidates_df = prefilter(table_df) if prefilter else table_df
        return candidates_df.join(
            batch_df, order_string_keys_last(table_df, key_columns), "left_semi"
        ).select(*table_df.columns)

    return filter_by_keys


def _merge_overlapping_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping ranges. The input must be sorted."""
    merged = []
    for low, high in ranges:
        if merged and low <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], high)
        else:
            merged.append((low, high))
    return merged


def _build_range_predicate(ranges: list[tuple[int, int]]) -> str:
    """Build a SQL predicate that spans sorted, disjoint ranges, excluding only the widest gaps."""
    if not ranges:
        return "false"
    gaps = [
        (prev_range[1], next_range[0])
        for prev_range, next_range in zip(ranges, ranges[1:])
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    # A gap of a few ids is too small to skip a page.
    excluded_gaps = sorted(
        gap for gap in widest_gaps if gap[1] - gap[0] > PAGE_ROWS // 8
    )
    return f"{LOCATOR_COLUMN} >= {ranges[0][0]}L AND {LOCATOR_COLUMN} <= {ranges[-1][1]}L{_build_gap_exclusion_predicate(excluded_gaps)}"


def _build_gap_exclusion_predicate(gaps: list[tuple[int, int]]) -> str:
    """Build SQL that excludes sorted gaps using binary search to minimize comparisons per row."""
    if not gaps:
        return ""
    middle = len(gaps) // 2
    lower_predicate = f"{LOCATOR_COLUMN} <= {gaps[middle][0]}L{_build_gap_exclusion_predicate(gaps[:middle])}"
    upper_predicate = f"{LOCATOR_COLUMN} >= {gaps[middle][1]}L{_build_gap_exclusion_predicate(gaps[middle + 1 :])}"
    return f" AND ({lower_predicate} OR {upper_predicate})"
