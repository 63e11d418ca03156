"""Time bucketing by integer arithmetic on epoch microseconds.

These do not depend on the session time zone: every bucket is aligned to the
UTC epoch, so a day is a UTC calendar day whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_micros(micros: Column, step: int) -> Column:
    """Largest multiple of ``step`` not above ``micros`` (floor, also for negatives)."""
    return micros - F.pmod(micros, F.lit(step))


def floor_ts(ts: Column | str, step_micros: int) -> Column:
    """Start of the epoch-aligned bucket of width ``step_micros`` holding ``ts``."""
    return F.timestamp_micros(floor_micros(F.unix_micros(_col(ts)), step_micros))


def minute_start(ts: Column | str) -> Column:
    return floor_ts(ts, MICROS_PER_MINUTE)


def hour_start(ts: Column | str) -> Column:
    return floor_ts(ts, MICROS_PER_HOUR)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    m = F.unix_micros(_col(ts))
    return F.date_from_unix_date((floor_micros(m, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int"))


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date (1970-01-01 was a Thursday)."""
    d = F.unix_date(_col(day))
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))
