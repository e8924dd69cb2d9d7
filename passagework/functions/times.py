"""UTC calendar arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the `interval`-sized bucket containing `timestamp`, from the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    interval_micros = F.lit(to_microseconds(interval))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, interval_micros), interval_micros
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds from `start` to `end`, negative if `end` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
