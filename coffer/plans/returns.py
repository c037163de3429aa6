"""Money-weighted return: the yearly rate at which a treasury's deposits would have grown to its closing assets."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

#: Flows that cancel to less than this share of their sum cancel exactly but for rounding.
ROUNDING = 1e-13
#: exp() of more than this is not a number.
MAX_GROWTH = 700.0


def _one_sign(amounts: np.ndarray, spans: np.ndarray, near: float, far: float) -> bool:
    """Whether sum(amounts * exp(-u * spans)) provably keeps one sign for all u from ``near`` to ``far``.

    The positive and the negative terms both shrink with u, so the least of the
    one side and the most of the other lie at the ends.
    """
    gains, losses = np.maximum(amounts, 0.0), np.maximum(-amounts, 0.0)
    at_near, at_far = np.exp(-near * spans), np.exp(-far * spans)
    return gains @ at_far > losses @ at_near or losses @ at_far > gains @ at_near


def _nearest_root(amounts: np.ndarray, spans: np.ndarray) -> float | None:
    """The smallest u >= 0 at which sum(amounts * exp(-u * spans)) is 0; None if there is none up to MAX_GROWTH.

    Stretches without a root are dropped, those on which the sum only rises or
    only falls are searched by halving, and all others are split.
    """
    total = lambda u: float(amounts @ np.exp(-u * spans))
    pending = [(0.0, MAX_GROWTH)]
    while pending:
        near, far = pending.pop()
        if _one_sign(amounts, spans, near, far):
            continue
        middle = (near + far) / 2
        if far - near <= 1e-12 * max(far, 1.0):
            return middle
        if not _one_sign(amounts * spans, spans, near, far):
            pending += [(middle, far), (near, middle)]
        elif (total(near) > 0) != (total(far) > 0):
            rising = total(far) > 0
            while near < middle < far:
                near, far = (near, middle) if (total(middle) > 0) == rising else (middle, far)
                middle = (near + far) / 2
            return middle
    return None


def annual_return(flows: np.ndarray, days: np.ndarray, closing: float) -> float | None:
    """Rate r > -1 nearest to 0 at which the flows, grown for their days before the end, equal ``closing``.

    The positive one of two equally near rates; None if none fits or all do.
    """
    amounts, years = np.append(flows, -closing), np.append(days, 0) / 365
    latest = amounts[years == 0].sum()
    if abs(latest) <= ROUNDING * np.abs(amounts[years == 0]).sum():
        latest = 0.0
    moving = (years > 0) & (amounts != 0)
    amounts, years = np.append(amounts[moving], latest), np.append(years[moving], 0.0)
    if not moving.any():
        return None
    if abs(amounts.sum()) <= ROUNDING * np.abs(amounts).sum():
        return 0.0
    amounts, years = amounts[amounts != 0], years[amounts != 0]
    up, down = _nearest_root(amounts, years.max() - years), _nearest_root(amounts, years - years.min())
    rates = [float(np.expm1(growth)) for growth in (up, None if down is None else -down) if growth is not None]
    return min(rates, key=lambda rate: (round(abs(rate), 12), -rate), default=None)


def money_weighted_return(balances: DataFrame, treasuries: DataFrame, day_prices: DataFrame) -> DataFrame:
    """Yearly USD return on each treasury's holdings, coins moving in and out counting as deposits and withdrawals.

    ``balances`` is the filled daily balance and ``day_prices`` the mean price
    per symbol and day; days without either are left out. An account has at
    most one flow per calendar day, so each is solved as one array. Columns:
    account_id, first_day, last_day, net_flow_usd, closing_assets,
    annual_return (a fraction; NULL if no rate or every rate fits).
    """
    by_day = Window.partitionBy("account_id").orderBy("day")
    valued = (balances.join(treasuries.select("account_id", "symbol"), "account_id").join(day_prices, ["symbol", "day"])
              .where("balance is not null and avg_price is not null")
              .withColumn("flow", (F.col("balance") - F.coalesce(F.lag("balance").over(by_day), F.lit(0.0))) * F.col("avg_price")))
    accounts = valued.groupBy("account_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("flow").alias("net_flow_usd"),
        F.max_by(F.col("balance") * F.col("avg_price"), "day").alias("closing_assets"),
        F.sort_array(F.collect_list(F.when(F.col("flow") != 0, F.struct("day", "flow")))).alias("flows"))
    days = F.transform("flows", lambda f: F.datediff(F.col("last_day"), f["day"]))

    def solve(flows: pd.Series, ages: pd.Series, closing: pd.Series) -> pd.Series:
        return pd.Series([annual_return(np.asarray(f, float), np.asarray(d, float), c) for f, d, c in zip(flows, ages, closing)], dtype=float)

    rate = F.pandas_udf(solve, "double")(F.col("flows.flow"), days, F.col("closing_assets"))
    return accounts.select("account_id", "first_day", "last_day", "net_flow_usd", "closing_assets", rate.alias("annual_return"))
