"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone.

``date_trunc`` and ``timestampdiff`` use the session time zone, so they shift timestamps that fall
in a daylight saving gap.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(ts: Column) -> Column:
    """Truncate ``ts`` to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def month_start(ts: Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(ts.cast("date"), "month")


def time_bucket(ts: Column, duration: timedelta) -> Column:
    """Return the start, in epoch microseconds, of the ``duration``-wide bucket holding ``ts``."""
    seconds = (ts - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast("decimal(18, 6)")
    micros = (seconds * 1_000_000).cast("bigint")
    return micros - F.pmod(micros, F.lit(duration // timedelta(microseconds=1)))


def elapsed_millis(start: Column, end: Column) -> Column:
    """Return the elapsed whole milliseconds; null if either input is null or ``end < start``."""
    seconds = (end - start).cast("decimal(18, 6)")
    return F.when(end >= start, (seconds * 1000).cast("bigint"))
