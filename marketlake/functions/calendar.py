"""UTC date helpers that are independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    month,
    trunc,
    unix_micros,
    unix_seconds,
    year,
)

_SECONDS_PER_DAY = 86_400


def as_utc(timestamp: dt.datetime) -> dt.datetime:
    """Convert a datetime to UTC, treating naive datetimes as already in UTC."""
    return (
        timestamp.astimezone(dt.UTC)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=dt.UTC)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional days between two timestamps, at 86,400 seconds per day."""
    return (unix_micros(end) - unix_micros(start)) / (_SECONDS_PER_DAY * 1e6)


def month_number(date: Column | str) -> Column:
    """Return the number of months since year 0, for month differences and ranges."""
    return year(date) * 12 + month(date) - 1
