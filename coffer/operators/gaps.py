"""Gaps in a daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def gap_days(days: DataFrame, keys: Sequence[str], day_col: str = "day") -> DataFrame:
    """Days missing between the first and last present day of each key.

    ``days`` holds the present days (duplicates allowed). Each missing day
    comes with ``gap_days``, the length of the run of consecutive missing
    days that contains it. Only consecutive present days are compared, so
    the work is proportional to the present days, not to the calendar.

    Consecutive present days are paired within each (key, year), a window
    partitioned by both; pairs that straddle a year boundary come from one
    (first, last) row per key and year, so no window ever holds a key's
    whole history.
    """
    keys = list(keys)
    present = days.select(*keys, day_col).distinct().withColumn("_year", F.year(day_col))
    within = (present
              .withColumn("_prev", F.lag(day_col).over(Window.partitionBy(*keys, "_year").orderBy(day_col)))
              .select(*keys, day_col, "_prev"))
    years = present.groupBy(*keys, "_year").agg(F.min(day_col).alias("_first"), F.max(day_col).alias("_last"))
    by_year = Window.partitionBy(*keys).orderBy("_year") if keys else Window.orderBy("_year")
    across = (years.withColumn("_prev", F.lag("_last").over(by_year))
              .select(*keys, F.col("_first").alias(day_col), "_prev"))
    spans = (within.unionByName(across)
             .where(F.col("_prev").isNotNull())
             .withColumn("gap_days", F.datediff(F.col(day_col), F.col("_prev")) - 1)
             .where(F.col("gap_days") > 0))
    missing = F.sequence(F.date_add(F.col("_prev"), 1), F.date_sub(F.col(day_col), 1))
    return spans.select(*keys, F.explode(missing).alias(day_col),
                        F.col("gap_days").cast("int").alias("gap_days"))
