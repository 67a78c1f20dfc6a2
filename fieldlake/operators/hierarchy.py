"""Aggregate measures over reporting hierarchies of any depth, including those with cycles.

A transitive closure would be quadratic on a long reporting chain, so this uses pointer doubling.
Each employee keeps one row with an ancestor pointer whose distance doubles every iteration, and
propagates its partial totals to that ancestor. A chain of depth d takes about log2(d) iterations.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.operators.attendance import EMPLOYEE_KEY
from fieldlake.operators.sequences import (
    max_before,
    overall_max,
    with_window_measures,
    total,
)
from fieldlake.sources.scratch import materialize


def team_totals(members: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute ``team_size``, ``depth`` and the sums of ``measures`` for each employee's team.

    ``members`` has one row per employee with ``parent_id`` and the measures as non-null counts.
    A team consists of the employee and all of their direct and indirect reports.
    """
    sum_columns = ["team_size", *measures]
    managers = members.selectExpr(
        "tenant_id", "employee_id AS parent_id", "employee_id AS pointer"
    )
    initial_state = materialize(
        members.join(managers, ["tenant_id", "parent_id"], "left").selectExpr(
            *EMPLOYEE_KEY,
            "pointer",
            "1L AS team_size",
            *measures,
            "0L AS depth",
            "employee_id AS lowest_id",
            "0L AS steps_to_lowest",
        )
    )
    columns = [*EMPLOYEE_KEY, "depth", *sum_columns]
    finished, active, hops = [], initial_state, 1
    while True:
        state = materialize(_pointer_doubling_step(active, hops, sum_columns))
        finished.append(
            state.filter("pointer IS NULL AND NOT received").select(*columns)
        )
        active = state.filter("pointer IS NOT NULL OR received")
        progress = active.selectExpr(
            "count(DISTINCT tenant_id, pointer) AS pointed_at",
            "count_if(received) AS received",
            "count_if(received AND lowest_changed) AS unsettled",
        ).first()
        # Once doubling no longer shrinks the set of pointer targets, those targets form the cycles.
        only_cycles = (
            progress.pointed_at == progress.received and not progress.unsettled
        )
        if not progress.pointed_at or only_cycles:
            break
        hops *= 2

    in_cycle = F.col("received") if progress.pointed_at else F.lit(False)
    teams = reduce(
        DataFrame.unionByName, finished, active.filter(~in_cycle).select(*columns)
    )
    if progress.pointed_at:
        cycles = _cycle_totals(
            initial_state,
            active.filter(in_cycle),
            active.filter(~in_cycle),
            sum_columns,
        )
        teams = teams.unionByName(cycles.select(*columns))
    return teams.selectExpr(
        *EMPLOYEE_KEY, "team_size", "int(depth) AS depth", *measures
    )


def _pointer_doubling_step(
    state: DataFrame, hops: int, sum_columns: Sequence[str]
) -> DataFrame:
    """Extend each employee's totals, pointer and lowest ancestor id to cover twice ``hops``."""
    ancestors = state.selectExpr(
        "tenant_id",
        "employee_id AS pointer",
        "pointer AS next_pointer",
        "lowest_id AS next_lowest_id",
        f"steps_to_lowest + {hops} AS next_steps",
    )
    advanced = state.join(ancestors, ["tenant_id", "pointer"], "left").selectExpr(
        *EMPLOYEE_KEY,
        *sum_columns,
        "depth",
        "false AS received",
        "next_pointer AS pointer",
        "least(lowest_id, next_lowest_id) AS lowest_id",
        "if(next_lowest_id < lowest_id, next_steps, steps_to_lowest) AS steps_to_lowest",
        "next_lowest_id < lowest_id AS lowest_changed",
    )
    propagated = state.filter("pointer IS NOT NULL").selectExpr(
        "tenant_id",
        "pointer AS employee_id",
        *sum_columns,
        f"depth + {hops} AS depth",
        "true AS received",
    )
    max_columns = [
        name for name in advanced.columns if name not in (*EMPLOYEE_KEY, *sum_columns)
    ]
    # Sums propagated around a cycle may overflow; they are recomputed afterwards.
    return (
        advanced.unionByName(propagated, allowMissingColumns=True)
        .groupBy(*EMPLOYEE_KEY)
        .agg(
            *(F.expr(f"try_sum({name}) AS {name}") for name in sum_columns),
            *(F.expr(f"max({name}) AS {name}") for name in max_columns),
        )
    )


def _cycle_totals(
    initial_state: DataFrame,
    cycle_nodes: DataFrame,
    descendants: DataFrame,
    sum_columns: Sequence[str],
) -> DataFrame:
    """Compute totals for cycle members, who share one team. Only depth varies with position."""
    branches = descendants.drop("pointer").join(
        initial_state.select(*EMPLOYEE_KEY, "pointer"), EMPLOYEE_KEY
    )
    subtree_totals = materialize(
        branches.selectExpr(
            "tenant_id", "pointer AS employee_id", *sum_columns, "depth + 1 AS depth"
        )
        .unionByName(initial_state.select(*EMPLOYEE_KEY, *sum_columns, "depth"))
        .groupBy(*EMPLOYEE_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            F.max("depth").alias("depth"),
        )
        .join(
            cycle_nodes.select(*EMPLOYEE_KEY, "lowest_id", "steps_to_lowest"),
            EMPLOYEE_KEY,
        )
        .withColumn("farthest", F.expr("depth + steps_to_lowest"))
    )
    cycle_measures = with_window_measures(
        subtree_totals,
        ["tenant_id", "lowest_id"],
        ["steps_to_lowest"],
        loop_length=total(F.lit(1)),
        farthest_of_all=overall_max("farthest"),
        farthest_ahead=max_before("farthest"),
        **{f"loop_{name}": total(name) for name in sum_columns},
    )
    # Paths that enter the cycle ahead of an employee must wrap around through the lowest id.
    return cycle_measures.selectExpr(
        *EMPLOYEE_KEY,
        "greatest(farthest_of_all, farthest_ahead + loop_length) - steps_to_lowest AS depth",
        *(f"loop_{name} AS {name}" for name in sum_columns),
    )
