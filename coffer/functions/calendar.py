"""UTC calendar keys.

``to_date`` on a timestamp uses the session time zone; statements are kept in
UTC days whatever the session is set to, so the day is derived from the
epoch offset instead.
"""

from pyspark.sql import Column, functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp column."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(day) -> Column:
    """First day of the month of a date column."""
    day = F.col(day) if isinstance(day, str) else day
    return F.trunc(day, "month")


def month_end(day) -> Column:
    """Last day of the month of a date column."""
    day = F.col(day) if isinstance(day, str) else day
    return F.last_day(day)
