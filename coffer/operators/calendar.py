"""Calendars generated per key without recursion or a driver-side loop."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def date_spine(accounts: DataFrame, as_of, start_col: str = "start_date", day_col: str = "day") -> DataFrame:
    """One row per account and day from its start date to ``as_of``, both included.

    An account starting after ``as_of`` keeps one row, its start date. All
    other columns of ``accounts`` are carried along. The rows are generated
    in place from each account row, so no shuffle is needed.
    """
    start = F.col(start_col)
    end = F.greatest(start, _date(as_of))
    return accounts.withColumn(day_col, F.explode(F.sequence(start, end)))


def fill_months(df: DataFrame, keys: list[str], values: list[str], month_col: str = "month") -> DataFrame:
    """One row per month end from each key's first to its last month, with 0 for missing or NULL values.

    ``month_col`` holds one date per key and month. Each row also yields the
    missing months up to the next one, so the input is read once.
    """
    month = F.trunc(month_col, "month")
    upcoming = F.lead(month).over(Window.partitionBy(*keys).orderBy(month))
    months = F.sequence(month, F.coalesce(F.add_months(upcoming, -1), month), F.expr("INTERVAL 1 MONTH"))
    return (df.select(*keys, *values, months.alias("_months"))
            .select(*keys, *values, F.posexplode("_months").alias("_gap", "_month"))
            .select(*keys, F.last_day("_month").alias(month_col),
                    *[F.when(F.col("_gap") == 0, F.coalesce(F.col(v), F.lit(0.0))).otherwise(F.lit(0.0)).alias(v) for v in values]))
