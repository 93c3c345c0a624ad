"""Time arithmetic on UTC instants that does not depend on the session zone.

All bucketing works on microseconds since the epoch, so an hour or a day is
the same UTC interval whatever `spark.sql.session.timeZone` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(text: str) -> Column:
    """A UTC date and time such as 2026-03-02 00:00:00 as an instant."""
    return F.to_timestamp(F.lit(f"{text}Z"))


def micros(ts) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(_col(ts))


def floor_to(ts, width_us: int) -> Column:
    """Start of the UTC bucket of `width_us` microseconds that holds `ts`."""
    us = micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))


def ceil_to(ts, width_us: int) -> Column:
    """Smallest bucket boundary at or after `ts`."""
    us = micros(ts)
    rem = F.pmod(us, F.lit(width_us))
    return F.timestamp_micros(F.when(rem == 0, us).otherwise(us - rem + width_us))


def bucket_number(ts, width_us: int) -> Column:
    """Index of the UTC bucket holding `ts` (floor division of microseconds)."""
    return micros_bucket(micros(ts), width_us)


def micros_bucket(us: Column, width_us: int) -> Column:
    """Floor division of microseconds, exact for any instant."""
    return ((us - F.pmod(us, F.lit(width_us))) / F.lit(width_us)).cast("long")


def utc_day(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(bucket_number(ts, MICROS_PER_DAY).cast("int"))


def seconds_between(start, end) -> Column:
    """Seconds from `start` to `end`, exact to the microsecond."""
    return (micros(end) - micros(start)) / F.lit(float(MICROS_PER_SECOND))
