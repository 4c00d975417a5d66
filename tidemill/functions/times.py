"""Time windows, date parsing and age calculations. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1
MINUTE = 60
HOUR = 3600
DAY = 86400

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def floor_time(time: Column | str, seconds: int) -> Column:
    """Round ``time`` down to the start of its epoch-aligned tumbling window of length ``seconds``."""
    if seconds < 1:
        raise ValueError(
            f"a stretch of time must last at least a second, not {seconds}"
        )
    epoch_seconds = F.unix_seconds(time)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to ``time``, unaffected by daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("bigint") * 1_000_000
    )


def batch_start(seconds: int) -> Column:
    """Return the start of the batch window containing ``arrived_at``."""
    return floor_time("arrived_at", seconds).alias("batch_start")


def hour_start() -> Column:
    """Truncate ``arrived_at`` to the hour."""
    return floor_time("arrived_at", HOUR).alias("hour_start")


def utc_date(time: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / DAY).cast("int"))


def leading_date(text: Column) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date; null if invalid."""
    return F.when(text.rlike(f"^{_DATE}"), F.substring(text, 1, 10).try_cast("date"))


def event_time(text: Column) -> Column:
    """Parse a UTC timestamp in the exact format ``yyyy-MM-dd HH:mm:ss.S``; null if invalid."""
    matches_format = text.rlike(f"^{_DATE} " + r"[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]\z")
    return F.when(matches_format, F.concat(text, F.lit("Z")).try_cast("timestamp"))


def approximate_age(birth_date: Column, as_of_date: Column) -> Column:
    """Estimate age as elapsed days divided by 365. Leap days make it a year too high shortly before a birthday."""
    return (F.datediff(as_of_date, birth_date) / 365).cast("int")


def calendar_age(birth_date: Column, as_of_date: Column) -> Column:
    """Return the full calendar years from ``birth_date`` to ``as_of_date``, truncated toward zero."""

    def to_yyyymmdd(date: Column) -> Column:
        return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)

    return ((to_yyyymmdd(as_of_date) - to_yyyymmdd(birth_date)) / 10000).cast("int")
