"""Cash runway and stake sensitivity by hand-computed figures."""

from __future__ import annotations

import datetime as dt

from coffer.plans.income import cash_runway_monthly
from coffer.plans.staking import scenario_sensitivity
from coffer.sources import schemas
from tests.builders import Tables


def test_runway_averages_the_months_that_exist(spark):
    t = Tables()
    t.treasury(start="2024-01-01")
    treasuries = spark.createDataFrame(t.rows["treasuries"], schemas.TABLES["treasuries"])
    account = treasuries.first()
    month = lambda m: dt.date(2024, m, 1)
    ends = spark.createDataFrame([(account.account_id, month(m), a) for m, a in ((1, 50.0), (2, 60.0), (3, None), (5, 80.0))],
                                 "account_id long, month date, assets double")
    expenses = spark.createDataFrame([(account.account_id, month(m), e) for m, e in ((2, -3.0), (5, -4.0))],
                                     "account_id long, month date, expenses_eth double")
    prices = spark.createDataFrame([(dt.datetime(2024, m, 2, 12), account.symbol, "0x", 10.0) for m in (2, 5)],
                                   "hour timestamp, symbol string, token_address string, price double")
    got = {r.month.month: (r.avg_expenses_usd, r.runway_months)
           for r in cash_runway_monthly(ends, expenses, treasuries, prices, n=3).collect()}
    assert got == {1: (0.0, None), 2: (15.0, 4.0), 3: (10.0, None), 5: (20.0, 4.0)}


def test_yield_per_point_of_stake(spark):
    accruals = spark.createDataFrame([(1, 7, 6.0), (1, 7, 2.0), (2, 7, 0.0)],
                                     "account_id long, scenario_id int, staking_revenue double")
    for stake, expected in ((40, {1: 0.2, 2: 0.0}), (0, {1: None, 2: None})):
        scenario = spark.createDataFrame([(7, stake)], "scenario_id int, stake_percent int")
        assert {r.account_id: r.yield_per_point_usd for r in scenario_sensitivity(accruals, scenario).collect()} == expected
