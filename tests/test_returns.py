"""Money-weighted returns: present values, a plain search for all rates, and hand-worked flows."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from coffer.plans import jobs
from coffer.plans.returns import annual_return, money_weighted_return


def gap(rate, flows, days, closing):
    return np.sum(flows * (1 + rate) ** (days / 365)) - closing


@pytest.mark.parametrize("flows, days, closing, expected", [
    ([100.0], [365], 110.0, 0.10),
    ([100.0], [730], 25.0, -0.5),
    ([100.0, -50.0], [365, 0], 50.0, 0.0),
    ([100.0], [0], 100.0, None),                    # a single day: every rate fits
    ([100.0, -100.0], [365, 0], 0.0, 0.0),
    ([100.0, -250.0, 160.0], [730, 365, 0], 0.0, None),   # 100 x^2 - 250 x + 160 has no real root
    ([100.0, -230.0, 132.0], [730, 365, 0], 0.0, 0.1),    # 10% and 20% fit
    ([100.0, -190.0, 90.0], [730, 365, 0], 0.0, 0.0),     # 0% and -10% fit
    ([100.0, -200.0, 99.0], [730, 365, 0], 0.0, 0.1),     # 10% and -10% are equally near
    ([100.0], [365], 0.0, None),
])
def test_hand_worked_flows(flows, days, closing, expected):
    found = annual_return(np.array(flows), np.array(days), closing)
    assert found is None if expected is None else found == pytest.approx(expected, abs=1e-9)


def test_nearest_of_all_rates_by_a_plain_search():
    draw = np.random.default_rng(2)
    grid = np.expm1(np.linspace(-3, 3, 60_001))
    several = 0
    for _ in range(200):
        count = draw.integers(2, 7)
        days = np.sort(draw.choice(2000, count, replace=False))[::-1]
        flows = draw.normal(0, 100, count)
        closing = abs(draw.normal(0, 100))
        values = (1 + grid[:, None]) ** (days / 365) @ flows - closing
        at = np.flatnonzero(np.sign(values[1:]) != np.sign(values[:-1]))
        several += len(at) > 1
        found = annual_return(flows, days, closing)
        if len(at):
            nearest = min(grid[at], key=abs)
            assert abs(found) <= abs(nearest) + 1e-3
        if found is not None and 1e-9 - 1 < found < 1e3:
            assert abs(gap(found, flows, days, closing)) <= 1e-6 * max(np.abs(flows * (1 + found) ** (days / 365)).sum(), 1.0)
    assert several > 10


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_present_value_is_zero_on_raw_tables(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    symbols = {r["account_id"]: r["symbol"] for r in spark.read.parquet(os.path.join(data_dir, "treasuries.parquet")).collect()}
    prices = {(r["symbol"], r["day"]): r["avg_price"] for r in jobs.daily_price(spark, data_dir).collect()}
    series = {}
    for r in jobs.filled_daily_balances(spark, data_dir).orderBy("account_id", "day").collect():
        price = prices.get((symbols[r["account_id"]], r["day"]))
        if r["balance"] is not None and price is not None:
            series.setdefault(r["account_id"], []).append((r["day"], r["balance"], price))
    rows = {r["account_id"]: r for r in jobs.money_weighted_return(spark, data_dir).collect()}
    assert rows.keys() == series.keys()
    for account, r in rows.items():
        day, balance, price = map(np.array, zip(*series[account]))
        flows = np.diff(balance, prepend=0.0) * price
        days = np.array([(day[-1] - d).days for d in day])
        assert (r["first_day"], r["last_day"]) == (day[0], day[-1])
        assert r["closing_assets"] == pytest.approx(balance[-1] * price[-1])
        assert r["net_flow_usd"] == pytest.approx(flows.sum(), rel=1e-9, abs=1e-6)
        if r["annual_return"] is not None:
            grown = flows * (1 + r["annual_return"]) ** (days / 365)
            assert abs(grown.sum() - r["closing_assets"]) <= 1e-6 * np.abs(grown).sum()


def test_constant_price_returns_nothing(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(5)]
    balances = spark.createDataFrame([(1, d, float(b)) for d, b in zip(days, (3, 3, 1, 7, 7))] + [(2, days[0], 4.0), (3, days[0], None)],
                                     "account_id long, day date, balance double")
    treasuries = spark.createDataFrame([(i, "R") for i in (1, 2, 3)], "account_id long, symbol string")
    prices = spark.createDataFrame([("R", d, 2.5) for d in days], "symbol string, day date, avg_price double")
    rows = {r["account_id"]: r["annual_return"] for r in money_weighted_return(balances, treasuries, prices).collect()}
    assert rows == {1: 0.0, 2: None}
