"""Late income, asset changes and unstaked cash, worked by hand on made-up ledger rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coffer.plans import income as inc, jobs, staking as stk
from coffer.sources import tables as tb
from tests.builders import Tables

JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    t = Tables()
    t.treasury(start="2024-01-30")
    t.price("2024-01-31 00:00", 10.0)
    t.price("2024-02-29 00:00", 20.0)
    t.balance("2024-01-31 05:00", 3.0)
    t.balance("2024-02-10 05:00", 5.0)
    t.transfer("2024-01-31 05:00", 3.0, loaded="2024-01-31 23:59:59")
    t.transfer("2024-01-31 06:00", 1.0, loaded="2024-02-01 00:00")
    t.expense("2024-01-31 07:00", 0.5, loaded="2024-03-01 00:00")
    t.expense("2024-02-05 07:00", 1.25)
    t.transfer("2024-03-05 07:00", 2.0, loaded="2024-05-05 07:00")
    t.scenario(1, 0)
    t.scenario(2, 50)
    t.scenario(3, 100)
    t.rows["value_traces"] *= 2  # every transfer is delivered twice
    return t.write(spark, str(tmp_path_factory.mktemp("months")))


def test_late_rows(spark, data_dir):
    rows = jobs.income_restatements(spark, data_dir).orderBy("month").collect()
    assert [tuple(r) for r in rows] == [(1, JAN, 3.5, 2, 1.0, -0.5, 5.0), (1, FEB, -1.25, 0, 0.0, 0.0, 0.0),
                                        (1, MAR, 2.0, 1, 2.0, 0.0, 0.0)]


def test_statement_without_late_rows(spark, data_dir):
    def on_time(table):
        return table.where(F.trunc("_inserted_timestamp", "month") <= F.trunc("block_timestamp", "month"))
    treasuries, prices = tb.read_treasuries(spark, data_dir), tb.read_hourly_prices(spark, data_dir)
    early = inc.monthly_income_statement(on_time(tb.read_value_traces(spark, data_dir)), on_time(tb.read_event_logs(spark, data_dir)),
                                         treasuries, prices)
    left = {r["month"]: r["net_income_eth"] - r["late_revenue_eth"] - r["late_expenses_eth"]
            for r in jobs.income_restatements(spark, data_dir).collect()}
    assert {r["month"]: r["net_income_eth"] for r in early.collect()} == {JAN: left[JAN], FEB: left[FEB]}


def test_price_and_flow_add_up(spark, data_dir):
    rows = jobs.asset_change_attribution(spark, data_dir, as_of=dt.date(2024, 3, 2)).orderBy("month").collect()
    assert [tuple(r) for r in rows] == [(1, FEB, 70.0, 30.0, 40.0), (1, MAR, None, None, None)]


def test_unstaked_assets_pay_expenses(spark, data_dir):
    # January ends with 30 USD; February costs 1.25 coins at 20 USD.
    rows = jobs.stake_liquidity_check(spark, data_dir).orderBy("scenario_id").collect()
    assert [tuple(r) for r in rows] == [(1, 1, 1, 0, 0.0, None), (1, 2, 1, 1, 10.0, FEB), (1, 3, 1, 1, 25.0, FEB)]


def test_earliest_of_equal_shortfalls(spark):
    months = spark.createDataFrame([(1, JAN, 8.0), (1, FEB, 8.0), (1, MAR, None)], "account_id long, month date, assets double")
    costs = spark.createDataFrame([(1, FEB, 9.0), (1, MAR, 9.0)], "account_id long, month date, cost double")
    scenarios = spark.createDataFrame([(7, 50)], "scenario_id int, stake_percent int")
    assert [tuple(r) for r in stk.stake_liquidity_check(months, costs, scenarios).collect()] == [(1, 7, 2, 2, 5.0, FEB)]
    assert stk.stake_liquidity_check(months.limit(0), costs, scenarios).isEmpty()
