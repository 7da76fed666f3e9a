"""Date and time parsing of exported text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXPORT_TS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_ts(col: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a wall-clock timestamp; null when the
    text has another form or names an impossible date.  The session's time
    zone plays no part, so hours skipped by a clock change stay as written."""
    return F.when(col.rlike(EXPORT_TS), col.try_cast("timestamp_ntz"))


def parse_date_part(col: Column) -> Column:
    """The first ten characters read as ``yyyy-MM-dd``; null if invalid."""
    return F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd")


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def whole_hours(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end`` by the clock on the wall, rounded
    down (toward minus infinity), as a long."""
    def second_of_day(ts: Column) -> Column:
        return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    seconds = F.datediff(end, start).cast("long") * 86400 + second_of_day(end) - second_of_day(start)
    return F.floor(seconds / F.lit(3600)).cast("long")
