"""Detect missing punches by choosing the pairing that best matches the typical shift length.

Pairing a punch with the next saves the cost of two unpaired punches, minus the shift's deviation
from the typical length. A punch's *gain* from being available to pair with the next is that saving
minus the next punch's gain, floored at zero. With alternating signs, this recurrence becomes a
clamped running sum in reverse time order, which can be parallelized across tasks regardless of
how many punches one employee has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.functions.columns import first_matching_label
from fieldlake.functions.times import SECONDS_PER_HOUR, seconds_between
from fieldlake.operators.attendance import EMPLOYEE_KEY
from fieldlake.operators.sequences import (
    clamped_running_sum,
    lead_struct,
    max_before,
    row_number,
    with_window_measures,
)
from fieldlake.sources.scratch import materialize

TYPICAL_SHIFT_S = 8 * SECONDS_PER_HOUR


def repair_flips(punches: DataFrame, shift_s: int = TYPICAL_SHIFT_S) -> DataFrame:
    """Find the minimum-cost split of each employee's punches into adjacent pairs and singletons.

    A pair costs its deviation from ``shift_s``, and an unpaired punch costs ``shift_s``. On ties
    the earlier punch is paired. ``repair`` is ``kept`` if the result matches strict in/out
    alternation, otherwise ``flipped`` or ``lone``. A flipped pair records the last unpaired punch
    before it as ``cause_punch_id``.
    """
    punch_number = F.col("number")
    # In a run of punches that prefer to pair with the next, every second one already closes a pair.
    opening_punches = with_window_measures(
        materialize(_with_pairing_decision(punches, shift_s)),
        EMPLOYEE_KEY,
        ["number"],
        last_refusal=max_before(F.when(~F.col("pairs"), punch_number)),
    ).filter("(number - coalesce(last_refusal, 0)) % 2 = 1")
    last_unpaired = max_before(F.when(~F.col("pairs"), F.struct("number", "punch_id")))
    repair_conditions = {
        "kept": "number % 2 = 1 AND (pairs OR closing IS NULL)",
        "flipped": "pairs",
    }
    return (
        with_window_measures(
            materialize(opening_punches),
            EMPLOYEE_KEY,
            ["number"],
            last_lone=last_unpaired,
        )
        .withColumn("repair", first_matching_label(repair_conditions, "lone"))
        .selectExpr(
            "tenant_id",
            "punch_id",
            "employee_id",
            "ts AS punched_at",
            "if(pairs, closing.punch_id, NULL) AS closing_punch_id",
            "if(pairs, closing.ts, NULL) AS closed_at",
            "repair",
            "if(repair = 'flipped', last_lone.punch_id, NULL) AS cause_punch_id",
        )
    )


def _with_pairing_decision(punches: DataFrame, shift_s: int) -> DataFrame:
    """Add row numbers and ``pairs``: whether a punch, if not yet paired, pairs with the next."""
    ordered = with_window_measures(
        punches.select(*EMPLOYEE_KEY, "punch_id", "ts"),
        EMPLOYEE_KEY,
        ["ts", "punch_id"],
        drop_repeats=True,
        number=row_number(),
        closing=lead_struct("ts", "punch_id"),
    )
    max_saving = 2 * shift_s
    saving = max_saving - F.abs(seconds_between("ts", "closing.ts") - shift_s)
    sign = F.expr("if(number % 2 = 0, 1L, -1L)")
    steps = ordered.withColumns({"saving": saving, "sign": sign}).selectExpr(
        "*",
        "-number AS place",
        "sign * coalesce(saving, 0) AS step",
        f"least(sign * {max_saving}, 0) AS low",
        f"greatest(sign * {max_saving}, 0) AS high",
    )
    return clamped_running_sum(steps, EMPLOYEE_KEY).selectExpr(
        *ordered.columns, "coalesce(saving >= abs(sum_before), false) AS pairs"
    )
