"""UTC and local date and time helpers that do not depend on the session time zone."""

from __future__ import annotations

import zoneinfo
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlake.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def timestamp_literal(ts: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    return F.lit(ts if ts.tzinfo else ts.replace(tzinfo=UTC))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, after truncating both timestamps to whole Unix seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def utc_hour(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_hours = F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR)
    return F.timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(ts: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(ts), "month")


def format_utc_timestamp(ts: ColumnOrName) -> Column:
    """Format a timestamp in UTC with six fractional digits: ``2025-03-04 05:06:07.000000``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    whole_seconds = F.timestamp_add("SECOND", F.unix_seconds(ts), epoch)
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND))
    return F.concat(
        whole_seconds.cast("string"), F.lit("."), F.lpad(micros.cast("string"), 6, "0")
    )


def zone_or_utc(tz: ColumnOrName) -> Column:
    """Return the time zone name if it exactly matches an IANA zone Spark supports, else UTC."""
    # Java supports Asia/Taipei but not its ROC alias.
    tz = F.when(as_column(tz) == "ROC", "Asia/Taipei").otherwise(as_column(tz))
    is_iana_zone = F.array_contains(F.split(F.lit(_iana_zone_names()), " "), tz)
    is_supported = F.try_make_timestamp(*[F.lit(1)] * 6, tz).isNotNull()
    return F.when(is_iana_zone & is_supported, tz).otherwise("UTC")


def local_date(ts: ColumnOrName, tz: ColumnOrName) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return utc_date(F.from_utc_timestamp(ts, as_column(tz)))


def local_day_start(date: ColumnOrName, tz: ColumnOrName) -> Column:
    """Return the timestamp at which a date starts in the given time zone, accounting for DST."""
    utc_midnight = F.timestamp_seconds(
        F.unix_date(date).cast("bigint") * SECONDS_PER_DAY
    )
    return F.to_utc_timestamp(utc_midnight, as_column(tz))


@cache
def _iana_zone_names() -> str:
    return " ".join(sorted(zoneinfo.available_timezones()))
