"""Mean prices per day and month, the report date, and days without a price."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from coffer.functions.calendar import month_start, utc_date
from coffer.operators.gaps import gap_days


def filter_symbol(prices: DataFrame, symbols) -> DataFrame:
    """Ticks of the given symbols only (exact case); a filter Parquet scans can apply."""
    return prices.where(F.col("symbol").isin(list(symbols)))


def daily_price(prices: DataFrame) -> DataFrame:
    """Mean of each symbol's non-NULL ticks per UTC day, over every token contract.

    Columns: symbol, day, avg_price (NULL when all the day's ticks are NULL).
    """
    return (prices.groupBy("symbol", utc_date("hour").alias("day"))
            .agg(F.avg("price").alias("avg_price")))


def monthly_price(prices: DataFrame) -> DataFrame:
    """Mean of each symbol's non-NULL ticks per UTC month (not a mean of daily means).

    Columns: symbol, month (first day), avg_price.
    """
    return (prices.groupBy("symbol", month_start(utc_date("hour")).alias("month"))
            .agg(F.avg("price").alias("avg_price")))


def price_ticks_by_day(prices: DataFrame) -> DataFrame:
    """What each symbol's price was known to be on each day from its first to its last priced day.

    ``ticks`` holds the day's (hour, price) pairs in order, one per hour with a
    price (the mean over all token contracts), after the last pair of the days
    before. A join on symbol and day thus finds the last known price of any
    moment without comparing it with the symbol's whole history, and a busy
    symbol spreads over its days. Columns: symbol, day, ticks.
    """
    hourly = prices.where(F.col("price").isNotNull()).groupBy("symbol", "hour").agg(F.avg("price").alias("price"))
    days = hourly.groupBy("symbol", utc_date("hour").alias("priced")).agg(
        F.sort_array(F.collect_list(F.struct("hour", "price"))).alias("own"))
    by_day = Window.partitionBy("symbol").orderBy("priced")
    last = F.element_at("own", -1)
    until = F.coalesce(F.date_sub(F.lead("priced").over(by_day), 1), F.col("priced"))
    return (days.withColumns({"_before": F.lag(last).over(by_day), "_days": F.sequence("priced", until), "_last": last})
            .select("symbol", "own", "_before", "_last", F.posexplode("_days").alias("_gap", "day"))
            .select("symbol", "day", F.when(F.col("_gap") > 0, F.array("_last"))
                    .when(F.col("_before").isNull(), F.col("own"))
                    .otherwise(F.concat(F.array("_before"), F.col("own"))).alias("ticks")))


def last_tick(ticks: Column, moment: Column) -> Column:
    """The latest (hour, price) pair at or before ``moment``, NULL if there is none."""
    return F.array_max(F.filter(ticks, lambda tick: tick["hour"] <= moment))


def price_gap_days(prices: DataFrame) -> DataFrame:
    """Days without a usable price between a symbol's first and last priced day.

    Columns: symbol, day, gap_days (length of the run of such days).
    """
    priced = prices.where(F.col("price").isNotNull()).select("symbol", utc_date("hour").alias("day"))
    return gap_days(priced, ["symbol"])


def last_price_day(prices: DataFrame) -> dt.date:
    """The last UTC day covered by the price feed: the default report date.

    USD figures cannot be valued past it. One small aggregate over the
    ``hour`` column.
    """
    last = prices.agg(F.max(utc_date("hour")).alias("d")).first()
    if last is None or last["d"] is None:
        raise ValueError("the price table is empty; pass as_of explicitly")
    return last["d"]


def resolve_as_of(prices: DataFrame, as_of=None) -> dt.date:
    """``as_of`` as a date, defaulting to the last priced day."""
    if as_of is None:
        return last_price_day(prices)
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    return as_of


def day_after(as_of: dt.date) -> dt.datetime:
    """Start of the UTC day after ``as_of``: the exclusive upper bound on event times."""
    nxt = as_of + dt.timedelta(days=1)
    return dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=dt.timezone.utc)


#: Hours in one of the stretches that a symbol's ticks are compared in.
STRETCH_HOURS = 720


def _median(values: Column) -> Column:
    """Median of a sorted array, the mean of the middle two if their number is even."""
    n = F.size(values)
    return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2


def suspicious_prices(prices: DataFrame, hours: int = 12, k: float = 8) -> DataFrame:
    """Ticks more than ``k`` median deviations from the median of their neighbours, and how far they move their day's mean.

    Neighbours are the symbol's ticks up to ``hours`` before or after, the tick
    itself included, over all token contracts. Ticks are compared in stretches
    of 30 days that also hold the neighbours beyond their ends, so a symbol's
    history spreads over many tasks. Columns: symbol, hour, token_address,
    price, median_price, spread, day_shift (NULL if the day has no other tick).
    """
    at = F.unix_seconds("hour")
    stretch = lambda second: F.floor(second / (STRETCH_HOURS * 3600))
    reach = hours * 3600
    around = Window.partitionBy("symbol", "_stretch").orderBy("_at").rangeBetween(-reach, reach)
    distance = F.transform("_near", lambda price: F.abs(price - F.col("median_price")))
    judged = (prices.where(F.col("price").isNotNull())
              .select("symbol", "hour", "token_address", "price", at.alias("_at"),
                      F.explode(F.sequence(stretch(at - reach), stretch(at + reach))).alias("_stretch"))
              .withColumn("_near", F.sort_array(F.collect_list("price").over(around)))
              .where(F.col("_stretch") == stretch(F.col("_at")))
              .withColumn("median_price", _median(F.col("_near")))
              .withColumn("spread", _median(F.sort_array(distance)))
              .withColumns({"suspicious": F.abs(F.col("price") - F.col("median_price")) > k * F.col("spread"), "day": utc_date("hour")}))
    days = judged.groupBy("symbol", "day").agg(
        (F.avg("price") - F.avg(F.when(~F.col("suspicious"), F.col("price")))).alias("day_shift"))
    return (judged.where("suspicious").join(days, ["symbol", "day"])
            .select("symbol", "hour", "token_address", "price", "median_price", "spread", "day_shift"))
