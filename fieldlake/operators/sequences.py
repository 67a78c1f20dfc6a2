"""Exact per-key window calculations that scale to heavily skewed keys.

A standard window sorts each key in a single task. ``with_window_measures`` does this only for
non-hot keys. Hot keys are range-partitioned into slices that are windowed separately; one summary
row per slice then propagates aggregates and lag/lead values across slice boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fieldlake.functions.columns import ColumnOrName
from fieldlake.operators.skew import get_hot_key_threshold, find_hot_keys
from fieldlake.sources.scratch import materialize

_ROW_BEFORE = -1
_THIS_ROW = Window.currentRow
_LAST_ROW = Window.unboundedFollowing


class WindowMeasure(NamedTuple):
    """Expressions that compute a window value within a slice and merge it across slices."""

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Sum a non-null value over the current row and all preceding rows."""
    return _build_framed_measure(
        F.sum,
        value,
        _THIS_ROW,
        _ROW_BEFORE,
        lambda local, offset: local + F.zeroifnull(offset),
    )


def row_number() -> WindowMeasure:
    """Number the rows within each key, starting at 1."""
    return running_sum(F.lit(1))


def total(value: ColumnOrName) -> WindowMeasure:
    """Sum a non-null value over all rows of the key."""
    return _build_framed_measure(
        F.sum,
        value,
        _LAST_ROW,
        _LAST_ROW,
        lambda local, overall: F.coalesce(overall, local),
    )


def running_max(value: ColumnOrName) -> WindowMeasure:
    """Compute the running non-null maximum. On a timestamp-first struct, this is an as-of join."""
    return _build_framed_measure(F.max, value, _THIS_ROW, _ROW_BEFORE, F.greatest)


def max_before(value: ColumnOrName) -> WindowMeasure:
    """Compute the maximum non-null value over the preceding rows."""
    return _build_framed_measure(F.max, value, _ROW_BEFORE, _ROW_BEFORE, F.greatest)


def overall_max(value: ColumnOrName) -> WindowMeasure:
    """Compute the maximum non-null value over all rows of the key."""
    return _build_framed_measure(F.max, value, _LAST_ROW, _LAST_ROW, F.greatest)


def lag_struct(*columns: str) -> WindowMeasure:
    """Get the previous row's ``columns`` as a struct, or null for the key's first row."""
    value = F.struct(*columns)
    return WindowMeasure(
        inside=lambda window: F.lag(value).over(window),
        summary=lambda order: F.max_by(value, order),
        carried=lambda summary, slice_window: F.lag(summary).over(slice_window),
        combine=F.coalesce,
    )


def lead_struct(*columns: str) -> WindowMeasure:
    """Get the next row's ``columns`` as a struct, or null for the key's last row."""
    value = F.struct(*columns)
    return WindowMeasure(
        inside=lambda window: F.lead(value).over(window),
        summary=lambda order: F.min_by(value, order),
        carried=lambda summary, slice_window: F.lead(summary).over(slice_window),
        combine=F.coalesce,
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    drop_repeats: bool = False,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed per key in ascending ``order``.

    Rows with a null key are dropped. ``drop_repeats`` removes duplicate rows first, which needs no
    extra shuffle for non-hot keys.

    Hot keys are detected eagerly and ``df`` is read up to three times, so pass a table scan or a
    materialized DataFrame.
    """
    df = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    hot_key_counts = dict(find_hot_keys(df, keys).collect())
    hot_key_predicate = (
        f"xxhash64({', '.join(keys)}) IN ({', '.join(map(str, hot_key_counts))})"
    )
    is_hot = F.expr(hot_key_predicate if hot_key_counts else "false")

    def maybe_deduplicate(subset: DataFrame) -> DataFrame:
        return subset.distinct() if drop_repeats else subset

    non_hot_result = _apply_measures(
        maybe_deduplicate(df.filter(~is_hot).repartition(*keys)), keys, order, measures
    )
    if not hot_key_counts:
        return non_hot_result
    max_slices = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = min(
        math.ceil(sum(hot_key_counts.values()) / get_hot_key_threshold(df)), max_slices
    )
    # Spark samples to pick range boundaries. Materialize so they stay fixed if an executor is lost.
    sliced = materialize(
        maybe_deduplicate(df.filter(is_hot))
        .repartitionByRange(num_slices, *keys, *order)
        .withColumn("_slice", F.spark_partition_id())
    )
    return non_hot_result.unionByName(
        _apply_measures_across_slices(sliced, keys, order, measures)
    )


def clamped_running_sum(
    df: DataFrame, keys: Sequence[str], block_rows: int = 64
) -> DataFrame:
    """Add ``sum_before``: the clamped running sum before each row, per key, ordered by ``place``.

    The sum starts at 0. Each row adds its ``step`` and clamps the result between ``low`` and
    ``high``. Consecutive rows compose into one operation of the same form, so rows are aggregated
    into blocks and the block summaries are processed recursively. No task holds more than one block
    of a key at a time. ``place`` values must be distinct integers; denser values need fewer levels
    of recursion.
    """
    df = materialize(df)
    min_position, max_position = df.agg(F.min("place"), F.max("place")).first()
    value_columns = [name for name in df.columns if name not in (*keys, "place")]
    block = F.expr(f"(place - {min_position or 0}L) div {block_rows} AS block")
    members = F.sort_array(F.collect_list(F.struct("place", *value_columns))).alias(
        "members"
    )
    blocks = df.groupBy(*keys, block).agg(members)
    clamp_template = "least(greatest({} + member.step, member.low), member.high)"
    if min_position is None or max_position - min_position < block_rows:
        blocks = blocks.withColumn("sum_before", F.lit(0).cast("bigint"))
    else:
        blocks = materialize(blocks)
        fold_template = f"aggregate(slice(members, 2, {block_rows}), {{}}, (at, member) -> {clamp_template})"
        summaries = blocks.selectExpr(
            *keys,
            "block AS place",
            "aggregate(members, 0L, (total, member) -> total + member.step) AS step",
            *(
                f"{fold_template.format(f'members[0].{bound}', 'at')} AS {bound}"
                for bound in ("low", "high")
            ),
        )
        initial_sums = clamped_running_sum(summaries, keys, block_rows)
        initial_sums = initial_sums.selectExpr(*keys, "place AS block", "sum_before")
        blocks = blocks.join(initial_sums, [*keys, "block"])
    prefix_sums_sql = f"""aggregate(members, array(sum_before), (sums, member) ->
        array_append(sums, {clamp_template.format("element_at(sums, -1)")}))"""
    return (
        blocks.selectExpr(*keys, f"{prefix_sums_sql} AS sums", "members")
        .selectExpr(*keys, "inline(arrays_zip(members, sums))")
        .filter("members IS NOT NULL")
        .selectExpr(*keys, "members.*", "sums AS sum_before")
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, ranked in ``list_rank``.

    Spark applies a limit of up to ``spark.sql.optimizer.windowGroupLimitThreshold`` before the
    shuffle, so each task shuffles only its top rows for a hot key.
    """
    rank = F.row_number().over(_window_by_keys(keys).orderBy(*order))
    return df.withColumn("list_rank", rank).filter(F.col("list_rank") <= limit)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. On wide rows this is twice as fast as ``dropDuplicates``."""
    return top_per_key(df, keys, keys[-1:], 1).drop("list_rank")


def _window_by_keys(keys: Sequence[str]) -> WindowSpec:
    """Partition by ``keys``, tenant last: a high-cardinality leading column sorts faster."""
    return Window.partitionBy(*sorted(keys, key=lambda name: name == "tenant_id"))


def _apply_measures(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window = _window_by_keys(keys).orderBy(*order)
    return df.withColumns({name: m.inside(window) for name, m in measures.items()})


def _apply_measures_across_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    slice_key = [*keys, "_slice"]
    slice_window = _window_by_keys(keys).orderBy("_slice")
    cross_slice_values = (
        sliced.groupBy(*slice_key)
        .agg(*(m.summary(F.struct(*order)).alias(name) for name, m in measures.items()))
        .withColumns(
            {f"_{name}": m.carried(name, slice_window) for name, m in measures.items()}
        )
        .drop(*measures)
    )
    return (
        _apply_measures(sliced, slice_key, order, measures)
        .join(cross_slice_values, slice_key)
        .withColumns(
            {n: m.combine(F.col(n), F.col(f"_{n}")) for n, m in measures.items()}
        )
        .drop("_slice", *(f"_{name}" for name in measures))
    )


def _build_framed_measure(
    aggregate: Callable[[ColumnOrName], Column],
    value: ColumnOrName,
    row_frame_end: int,
    slice_frame_end: int,
    combine: Callable[[Column, Column], Column],
) -> WindowMeasure:
    frame_start = Window.unboundedPreceding
    return WindowMeasure(
        inside=lambda window: aggregate(value).over(
            window.rowsBetween(frame_start, row_frame_end)
        ),
        summary=lambda _: aggregate(value),
        carried=lambda name, slice_window: aggregate(name).over(
            slice_window.rowsBetween(frame_start, slice_frame_end)
        ),
        combine=combine,
    )
