"""UTC date and timestamp arithmetic, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from termtrail.functions.numbers import floor_divide

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed ``duration``. Adding an interval would be affected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration // MICROSECOND)


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    return floor_divide(F.unix_micros(timestamp), period // MICROSECOND)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(period_number(timestamp, HOUR) * 3600)


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday that starts its week."""
    return F.date_sub(day, F.weekday(day))


def is_on_time(event_time_col: str, max_delay: timedelta) -> Column:
    """Check that the event time is not null and ``received_at`` is at most ``max_delay`` after it.

    Unlike a watermark, this depends only on the row itself, so neither micro-batch boundaries nor
    one producer's clock skew can change which other rows are accepted.
    """
    return F.coalesce(
        F.col("received_at") <= shift_timestamp(event_time_col, max_delay), F.lit(False)
    )
