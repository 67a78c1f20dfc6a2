"""A week-ahead forecast of each tenant's daily transactions.

The forecast is the product of the tenant's recent weekly level, the global growth factor and the
weekday's share of weekly volume. A small tenant's shares are shrunk towards the global prior.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.times import timestamp_literal, utc_date
from fieldlake.sources.scratch import materialize

_DAYS_PER_WEEK = 7
_RECENT_WEEKS = 4
# Strength of the global weekday prior, as a pseudo-count of transactions.
_GLOBAL_PRIOR_WEIGHT = 200


def forecast_volume(
    changes: DataFrame, start_date: date, max_growth: float = 1.25
) -> DataFrame:
    """Return ``forecast``, four-week ``baseline`` and ``actual`` for the week from ``start_date``.

    The forecast uses only data before ``start_date``. Growth is clipped to the range
    ``[1 / max_growth, max_growth]``, so that a one-off bulk import is not extrapolated.
    """
    history = materialize(_weekday_history(changes, start_date))
    global_shares, growth = _estimate_global_prior(history)
    growth = min(max(growth, 1 / max_growth), max_growth)
    tenant_window = Window.partitionBy("tenant_id")
    observed = F.col("recent") + F.col("earlier")
    prior = F.lit(global_shares)[F.col("weekday")] * _GLOBAL_PRIOR_WEIGHT
    weekday_share = (observed + prior) / (
        F.sum(observed).over(tenant_window) + _GLOBAL_PRIOR_WEIGHT
    )
    weeks = F.expr(
        f"least(greatest(days_known / {_DAYS_PER_WEEK}, 1), {_RECENT_WEEKS})"
    )
    return history.select(
        "tenant_id",
        F.date_add(F.lit(start_date), "weekday").alias("forecast_date"),
        "actual",
        (F.col("recent") / _RECENT_WEEKS).alias("baseline"),
        (F.sum("recent").over(tenant_window) / weeks * growth * weekday_share).alias(
            "forecast"
        ),
    )


def _weekday_history(changes: DataFrame, start_date: date) -> DataFrame:
    """Return ``recent``, ``earlier`` and ``actual`` transaction counts per tenant and weekday."""
    end_ts = datetime.combine(start_date + timedelta(days=_DAYS_PER_WEEK), time(), UTC)
    period_days = _DAYS_PER_WEEK * _RECENT_WEEKS
    periods = {
        "actual": (0, _DAYS_PER_WEEK - 1),
        "recent": (-period_days, -1),
        "earlier": (-2 * period_days, -period_days - 1),
    }
    totals = [
        F.expr(
            f"sum(if(same_weekday AND day BETWEEN {first} AND {last}, volume, 0)) AS {name}"
        )
        for name, (first, last) in periods.items()
    ]
    return (
        changes.filter(
            F.col("committed") & (F.col("commit_ts") < timestamp_literal(end_ts))
        )
        .groupBy(
            "tenant_id",
            F.date_diff(utc_date("commit_ts"), F.lit(start_date)).alias("day"),
        )
        .agg(F.expr("count(DISTINCT txn_id) AS volume"))
        .withColumn("weekday", F.expr(f"explode(sequence(0, {_DAYS_PER_WEEK - 1}))"))
        .withColumn("same_weekday", F.expr(f"pmod(day, {_DAYS_PER_WEEK}) = weekday"))
        .groupBy("tenant_id", "weekday")
        .agg(F.expr("-min(day) AS days_known"), *totals)
        .filter("days_known > 0")
    )


def _estimate_global_prior(history: DataFrame) -> tuple[list[float], float]:
    """Estimate the seven weekday shares and the week-ahead growth factor across all tenants."""
    has_full_history = f"days_known >= {2 * _DAYS_PER_WEEK * _RECENT_WEEKS}"
    pooled = history.selectExpr(
        f"sum(if({has_full_history}, recent, 0))",
        f"sum(if({has_full_history}, earlier, 0))",
        *(
            f"sum(if(weekday = {day}, recent + earlier, 0))"
            for day in range(_DAYS_PER_WEEK)
        ),
    ).first()
    recent, earlier, *weekday_counts = ((value or 0) + 1 for value in pooled)
    # Forecast horizon in periods, measured from the midpoint of the recent period.
    periods_ahead = (_RECENT_WEEKS + 1) / 2 / _RECENT_WEEKS
    period_growth = (recent + _GLOBAL_PRIOR_WEIGHT) / (earlier + _GLOBAL_PRIOR_WEIGHT)
    return [
        n / sum(weekday_counts) for n in weekday_counts
    ], period_growth**periods_ahead
