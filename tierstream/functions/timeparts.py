"""UTC calendar parts computed with exact arithmetic, independent of the session time zone.

Broker timestamps are instants (``timestamp``); event times are epoch seconds
(``double``). ``hour(timestamp_seconds(x))`` would follow the session time zone,
so both are reduced to whole days and hours with integer (or exact ``pmod``)
arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000
# Seconds from the epoch that a date (days as an int) and an instant (microseconds as a long) can hold.
_DATE_SECONDS = 2.0**31 * 86_400
_INSTANT_SECONDS = 2.0**63 / 1e6


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_multiple(x: Column, step) -> Column:
    """Largest multiple of ``step`` not above ``x`` (exact for doubles and integers)."""
    return x - F.pmod(x, F.lit(step))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    us = F.unix_micros(_col(ts))
    return F.date_from_unix_date((_floor_multiple(us, _US_PER_DAY) / F.lit(_US_PER_DAY)).cast("int"))


def utc_hour_start(ts) -> Column:
    """The instant truncated to the start of its UTC hour."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(_floor_multiple(us, _US_PER_HOUR))


def epoch_seconds(ts) -> Column:
    """An instant as epoch seconds (double, microsecond precision)."""
    return F.unix_micros(_col(ts)).cast("double") / F.lit(1e6)


def _within(t: Column, seconds: float) -> Column:
    return F.abs(t) < F.lit(seconds - 86_400 * 366)


def epoch_utc_date(seconds) -> Column:
    """UTC date of an event time given in epoch seconds."""
    t = _col(seconds).cast("double")
    days = _floor_multiple(t, 86400.0) / F.lit(86400.0)
    return F.when(_within(t, _DATE_SECONDS), F.date_from_unix_date(days.cast("int")))


def epoch_utc_hour(seconds) -> Column:
    """UTC hour of day (0-23) of an event time given in epoch seconds."""
    t = _col(seconds).cast("double")
    in_day = F.pmod(t, F.lit(86400.0))
    return F.when(F.abs(t) < F.lit(float("inf")), (_floor_multiple(in_day, 3600.0) / F.lit(3600.0)).cast("int"))


def epoch_utc_day(seconds) -> Column:
    """UTC day of month of an event time given in epoch seconds."""
    return F.dayofmonth(epoch_utc_date(seconds))


def epoch_utc_month(seconds) -> Column:
    """UTC month of an event time given in epoch seconds."""
    return F.month(epoch_utc_date(seconds))


def epoch_instant(seconds) -> Column:
    """An event time given in epoch seconds as an instant; NULL if no instant can hold it."""
    t = _col(seconds).cast("double")
    return F.when(_within(t, _INSTANT_SECONDS), F.timestamp_micros((t * F.lit(1e6)).cast("bigint")))


def epoch_window_start(seconds, width_seconds: float) -> Column:
    """Start (as an instant) of the tumbling window ``[s, s + width)`` holding the event time."""
    t = _col(seconds).cast("double")
    start = _floor_multiple(t, float(width_seconds))
    return F.when(_within(t, _INSTANT_SECONDS), F.timestamp_micros((start * F.lit(1e6)).cast("bigint")))
