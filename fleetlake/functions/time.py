"""Time arithmetic on epoch-millisecond reading timestamps.

Every expression here is exact integer arithmetic or an instant-based Spark
function, so no result depends on the session time zone.  A reading's
``timestamp`` is epoch milliseconds; its whole second is the integer quotient
by 1000 (truncating toward zero), and its calendar day is the UTC date of that
second.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
SECONDS_PER_DAY = 86_400
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# The span of instants Spark timestamps and dates represent: 0001-01-01
# 00:00:00 UTC to 9999-12-31 23:59:59 UTC, in epoch seconds.  Values outside
# it give NULL instead of an overflow error that would fail the whole job.
MIN_EPOCH_SECOND = -62_135_596_800
MAX_EPOCH_SECOND = 253_402_300_799


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(c: str | Column, divisor: int) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", _col(c), F.lit(divisor))


def floor_div(c: str | Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity."""
    c = _col(c)
    return int_div(c - F.pmod(c, F.lit(divisor)), divisor)


def epoch_seconds(ms: str | Column) -> Column:
    """Whole epoch seconds of a millisecond timestamp: ``ms div 1000``."""
    return int_div(ms, MS_PER_SECOND)


def _representable(sec: Column) -> Column:
    return sec.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND)


def instant_of_seconds(sec: str | Column) -> Column:
    """Timestamp of an epoch-second value (NULL outside the representable span)."""
    sec = _col(sec)
    return F.when(_representable(sec), F.timestamp_seconds(sec))


def instant_of_ms(ms: str | Column) -> Column:
    """Timestamp of an epoch-millisecond value (NULL outside the representable span)."""
    ms = _col(ms)
    return F.when(_representable(floor_div(ms, MS_PER_SECOND)), F.timestamp_millis(ms))


def event_time(ms: str | Column) -> Column:
    """The instant of the whole second (milliseconds dropped), as a timestamp."""
    return instant_of_seconds(epoch_seconds(ms))


def utc_day_of_seconds(sec: str | Column) -> Column:
    """UTC calendar date of an epoch-second value (NULL outside the
    representable span)."""
    sec = _col(sec)
    return F.when(_representable(sec), F.date_from_unix_date(floor_div(sec, SECONDS_PER_DAY).cast("int")))


def utc_day(ms: str | Column) -> Column:
    """UTC calendar date of ``ms div 1000`` seconds; NULL for NULL input."""
    return utc_day_of_seconds(epoch_seconds(ms))


def event_day(ms: str | Column) -> Column:
    """The ``days`` partition value of a reading (same as :func:`utc_day`)."""
    return utc_day(ms)


def calendar_parts(ms: str | Column) -> tuple[Column, Column, Column]:
    """Year, month and day-of-month integers of :func:`utc_day`."""
    day = utc_day(ms)
    return (F.year(day).cast("int"), F.month(day).cast("int"),
            F.dayofmonth(day).cast("int"))


def floor_to(ms: str | Column, step_ms: int) -> Column:
    """Millisecond timestamp rounded down to a multiple of ``step_ms``."""
    ms = _col(ms)
    return ms - F.pmod(ms, F.lit(step_ms))


def hour_start(ms: str | Column) -> Column:
    """Start of the UTC hour holding a millisecond timestamp, as a timestamp."""
    return instant_of_ms(floor_to(ms, MS_PER_HOUR))


def day_start_ms(day: str | Column) -> Column:
    """Epoch milliseconds of 00:00 UTC on a date."""
    return F.unix_date(_col(day)).cast("long") * F.lit(MS_PER_DAY)


def instant_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp (instant) column."""
    return F.unix_millis(_col(ts))
