"""Net income of the coming months, with and without staking.

Each treasury has one monthly series without staking and one per stake
scenario, in which the month's compound yield is added. Months without a
statement count as zero income. Prices move far more than coins do, so income
is forecast in coins and valued at the last known price.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from coffer.operators.calendar import fill_months
from coffer.operators.forecasting import forecast_months
from coffer.plans.prices import monthly_price
from coffer.plans.staking import expand_scenarios

OUTLOOK = "array<struct<net_income_usd: double, low_usd: double, high_usd: double>>"


def last_full_month(as_of: dt.date) -> dt.date:
    """Last day of the latest month that ``as_of`` completes."""
    following = as_of + dt.timedelta(days=1)
    return following.replace(day=1) - dt.timedelta(days=1)


def monthly_net_income(statement: DataFrame, yields: DataFrame, scenarios: DataFrame, end: dt.date) -> DataFrame:
    """Gap-free monthly net income up to ``end``, per treasury without staking (scenario_id NULL) and under each scenario.

    ``statement`` is labelled by month end, as from ``income.monthly_income_resampled``,
    and so is ``yields``, as from ``staking.monthly_yield``.
    """
    until = statement.where(F.col("month") <= F.lit(end)).select("account_id", "month", "net_income_usd")
    ends = until.select("account_id").distinct().withColumns({"month": F.lit(end), "net_income_usd": F.lit(0.0)})
    whole = until.unionByName(ends).groupBy("account_id", "month").agg(F.sum("net_income_usd").alias("net_income_usd"))
    base = fill_months(whole, ["account_id"], ["net_income_usd"])
    staked = (expand_scenarios(base, scenarios)
              .join(yields.select("account_id", "scenario_id", "month", "staking_revenue"), ["account_id", "scenario_id", "month"], "left")
              .select("account_id", "scenario_id", "month",
                      (F.col("net_income_usd") + F.coalesce("staking_revenue", F.lit(0.0))).alias("net_income_usd")))
    return base.withColumn("scenario_id", F.lit(None).cast("int")).unionByName(staked)


def net_income_forecast(statement: DataFrame, yields: DataFrame, scenarios: DataFrame, treasuries: DataFrame, prices: DataFrame,
                        as_of: dt.date, months: int = 12, coverage: float = 0.8) -> DataFrame:
    """Net income of each treasury in the ``months`` after the last month that ``as_of`` completes.

    The range from low_usd to high_usd is meant to hold the share ``coverage``
    of all months; it comes from the errors that the same forecast would have
    made in the past, and is NULL for a history of a single month. A series has
    at most twelve rows a year, so each is forecast as one array. Columns:
    account_id, scenario_id (NULL without staking), month (its last day),
    net_income_usd, low_usd, high_usd, history_months.
    """
    end = last_full_month(as_of)
    monthly = monthly_price(prices).select("symbol", F.last_day("month").alias("month"), "avg_price")
    series = (monthly_net_income(statement, yields, scenarios, end)
              .join(treasuries.select("account_id", "symbol"), "account_id").join(monthly, ["symbol", "month"], "left")
              .groupBy("account_id", "scenario_id")
              .agg(F.sort_array(F.collect_list(F.struct("month", "net_income_usd", "avg_price"))).alias("history")))

    def forecast(incomes: pd.Series, month_prices: pd.Series) -> pd.Series:
        outlooks = []
        for usd, price in zip(incomes, month_prices):
            # A month without a price keeps the one before it; months before the first take that one.
            known = pd.Series(np.asarray(price, float)).ffill().bfill().fillna(1.0).to_numpy()
            rows = forecast_months(np.asarray(usd, float) / known, known, months, coverage)
            outlooks.append([tuple(None if np.isnan(v) else float(v) for v in row) for row in rows])
        return pd.Series(outlooks)

    outlook = F.pandas_udf(forecast, OUTLOOK)(F.col("history.net_income_usd"), F.col("history.avg_price"))
    return (series.select("account_id", "scenario_id", F.size("history").alias("history_months"), outlook.alias("outlook"))
            .select("account_id", "scenario_id", "history_months", F.posexplode("outlook").alias("ahead", "o"))
            .select("account_id", "scenario_id", F.last_day(F.add_months(F.lit(end), F.col("ahead") + 1)).alias("month"),
                    "o.net_income_usd", "o.low_usd", "o.high_usd", "history_months"))
