"""Calendar expressions: day keys, month labels and weekday names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The warehouse calendar covers the order system's years by default.
CALENDAR_START = dt.date(2019, 1, 1)
CALENDAR_END = dt.date(2022, 12, 31)


def day_of(ts: Column | str) -> Column:
    """The calendar day of a zone-free timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def month_label(d: Column | str) -> Column:
    """Month label such as '2021 07'."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, "yyyy MM")


def weekday_short(d: Column | str) -> Column:
    """'Mon' ... 'Sun'."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_format(c, "EEE")


def weekday_long_lower(d: Column | str) -> Column:
    """'monday' ... 'sunday'."""
    c = F.col(d) if isinstance(d, str) else d
    return F.lower(F.date_format(c, "EEEE"))


def weekday_from_sunday(d: Column | str) -> Column:
    """0 = Sunday ... 6 = Saturday."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.dayofweek(c) - 1).cast("int")


def weekday_from_monday(d: Column | str) -> Column:
    """0 = Monday ... 6 = Sunday, the sort key of Monday-first reports."""
    c = F.col(d) if isinstance(d, str) else d
    return F.weekday(c)


def ntz(value: dt.datetime | str) -> Column:
    """A zone-free timestamp literal, independent of the session time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")
