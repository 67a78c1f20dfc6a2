"""Replay the stock change feed to find stockout periods per warehouse and catalog product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.operators.feed import filter_model_edits
from fieldlake.operators.sequences import (
    lag_struct,
    running_max,
    running_sum,
    with_window_measures,
)
from fieldlake.operators.stock import STOCK_MODEL, stock_changes
from fieldlake.sources.scratch import materialize

LEVEL_KEY = ["tenant_id", "warehouse_id", "template_id"]

_STATE_COLUMNS = ("op", "location_id", "product_id", "quantity")


def stock_movements(changes: DataFrame) -> DataFrame:
    """Convert each stock change to signed deltas that retract the old state and add the new one.

    The old state comes from the record's previous change, so the ``old_`` columns are not used.
    """
    record_key = ["tenant_id", "record_id"]
    previous_state = lag_struct(*_STATE_COLUMNS)
    edits = filter_model_edits(changes, STOCK_MODEL).select(
        *record_key, "seq", "commit_ts", *_STATE_COLUMNS
    )
    unpivot_states_sql = """stack(2,
        op, location_id, product_id, quantity,
        before.op, before.location_id, before.product_id, -before.quantity
    ) AS (op, location_id, product_id, quantity)"""
    return (
        with_window_measures(
            edits, record_key, ["seq"], drop_repeats=True, before=previous_state
        )
        .selectExpr("tenant_id", "seq", "commit_ts", unpivot_states_sql)
        .filter("op != 'unlink' AND quantity != 0")
        .drop("op")
    )


def stock_levels(
    changes: DataFrame, locations: DataFrame, variants: DataFrame
) -> DataFrame:
    """Return each change's delta (``step``) and resulting ``level`` per warehouse and product."""
    deltas = materialize(
        stock_changes(materialize(stock_movements(changes)), locations, variants)
        .groupBy(*LEVEL_KEY, "seq", "commit_ts")
        .agg(F.sum("quantity").alias("step"))
        .filter("step != 0")
    )
    return with_window_measures(deltas, LEVEL_KEY, ["seq"], level=running_sum("step"))


def stockout_periods(levels: DataFrame) -> DataFrame:
    """Return one row per drop from positive stock to zero or less, with its restock, if any."""
    stockout_changes = materialize(levels.filter("level <= step OR level <= 0"))
    latest_stockout_start = running_max(
        F.expr("if(level > step, struct(seq, commit_ts), NULL)")
    )
    start_columns = F.expr("fall.seq AS start_seq"), F.expr(
        "fall.commit_ts AS started_at"
    )
    return (
        with_window_measures(
            stockout_changes, LEVEL_KEY, ["seq"], fall=latest_stockout_start
        )
        .filter("fall IS NOT NULL")
        .groupBy(*LEVEL_KEY, *start_columns)
        .agg(
            F.expr("max(if(level > 0, seq, NULL)) AS end_seq"),
            F.expr("max(if(level > 0, commit_ts, NULL)) AS ended_at"),
            F.expr("CAST(min(level) AS decimal(28, 3)) AS lowest_on_hand"),
        )
    )
