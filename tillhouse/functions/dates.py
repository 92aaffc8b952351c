"""Date and time column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_week(date_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date_col) - 1


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index for computing month differences across years."""
    return F.year(date_col) * 12 + F.month(date_col)


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp without time zone to the hour.

    `date_trunc` would convert through the session time zone and shift times in a DST gap.
    """
    midnight = F.col(timestamp_col).cast("date").cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour(timestamp_col), midnight)
