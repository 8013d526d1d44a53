"""Time expressions over epoch seconds.

Days are computed with integer arithmetic on the epoch value, so they are UTC
calendar days whatever ``spark.sql.session.timeZone`` says, and they stay
inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# First and last second of the years 1 to 9999.
_DATED_SECONDS = (-62135596800, 253402300799)
_EPOCH = dt.date(1970, 1, 1)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _dated(seconds: str | Column) -> Column:
    """The value itself, or NULL outside the years 1 to 9999.

    A listen can claim any time, for example in microseconds; such a time has
    no date instead of stopping the job.
    """
    s = _col(seconds)
    return F.when(s.between(*_DATED_SECONDS), s)


def epoch_day(seconds: str | Column) -> Column:
    """Whole days since 1970-01-01 of an epoch-seconds value, rounding down."""
    s = _dated(seconds)
    # s - pmod(s, 86400) is an exact multiple of a day, so the division is exact.
    return ((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("int")


def listen_date(seconds: str | Column = "listened_at") -> Column:
    """UTC calendar date of an epoch-seconds value; NULL stays NULL."""
    return F.date_from_unix_date(epoch_day(seconds))


def listen_timestamp(seconds: str | Column = "listened_at") -> Column:
    """The instant ``seconds`` after 1970-01-01 00:00:00 UTC."""
    return F.timestamp_seconds(_dated(seconds))


def to_day(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def day_bounds(day: str | dt.date) -> tuple[int, int]:
    """Half-open epoch-second range [start, end) of one UTC day.

    Filtering on this range instead of on a computed date lets Parquet
    receive both bounds as pushed filters.
    """
    start = (to_day(day) - _EPOCH).days * SECONDS_PER_DAY
    return start, start + SECONDS_PER_DAY


def on_day(day: str | dt.date, seconds: str | Column = "listened_at") -> Column:
    """Predicate: the epoch-seconds value falls on ``day`` (UTC); NULL never does."""
    start, end = day_bounds(day)
    s = _col(seconds)
    return (s >= F.lit(start)) & (s < F.lit(end))


def whole_seconds_between(later: Column, earlier_seconds: Column) -> Column:
    """Whole seconds from an epoch-seconds value to a timestamp, fraction dropped.

    Truncates toward zero, so a negative gap of -0.5 s gives 0.
    """
    seconds = F.try_subtract(F.unix_seconds(later), earlier_seconds)
    return F.when((seconds < 0) & has_fraction(later), seconds + F.lit(1)).otherwise(seconds)


def has_fraction(timestamp: Column) -> Column:
    """Whether a timestamp lies between two whole seconds."""
    return F.pmod(F.unix_micros(timestamp), F.lit(1_000_000)) > 0
