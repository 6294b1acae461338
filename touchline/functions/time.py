"""Calendar helpers on epoch-millisecond columns that ignore the session time zone.

Hit times are epoch milliseconds. Turning them into a day or an hour with
``to_date`` or ``date_trunc`` would silently follow
``spark.sql.session.timeZone``; these helpers use integer arithmetic instead,
so a report gives the same UTC days on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
US_PER_HOUR = 3_600_000_000


def utc_day(ms: Column) -> Column:
    """UTC calendar day (``date``) of an epoch-millisecond column."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour(ms: Column) -> Column:
    """Start of the UTC hour (``timestamp``) of an epoch-millisecond column."""
    return F.timestamp_millis(F.floor(ms / F.lit(MS_PER_HOUR)) * F.lit(MS_PER_HOUR))


def utc_month(ms: Column) -> Column:
    """``yyyy-MM`` text of the UTC month of an epoch-millisecond column."""
    day = utc_day(ms)
    return F.concat(F.year(day).cast("string"), F.lit("-"), F.lpad(F.month(day).cast("string"), 2, "0"))


def hour_of_timestamp(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp column."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(F.floor(us / F.lit(US_PER_HOUR)) * F.lit(US_PER_HOUR))


def delay_ms(loaded_at: Column, ms: Column) -> Column:
    """Milliseconds from event time to load time, truncated toward zero."""
    return F.unix_millis(loaded_at) - ms


def later_than(loaded_at: Column, ms: Column, limit_ms: int) -> Column:
    """Whether ``loaded_at`` is strictly more than ``limit_ms`` after the event time."""
    return F.unix_micros(loaded_at) > (ms + F.lit(limit_ms)) * F.lit(1000)
