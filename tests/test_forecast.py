"""Net income forecasts against months held out of the history."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np

from coffer.operators.forecasting import forecast_months
from coffer.plans import forecast as fc
from coffer.plans import jobs
from coffer.sources import tables as tb


def test_held_out_years(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    statement = jobs.monthly_income_resampled(spark, data_dir).cache()
    actual = {(r["account_id"], r["month"]): r["net_income_usd"] for r in statement.collect()}
    no_scenarios = tb.read_stake_scenarios(spark, data_dir).limit(0)
    no_yield = spark.createDataFrame([], "account_id long, scenario_id int, month date, staking_revenue double")
    better, inside = [], []
    for year in (2023, 2024, 2025):
        forecast = fc.net_income_forecast(statement, no_yield, no_scenarios, tb.read_treasuries(spark, data_dir),
                                          tb.read_hourly_prices(spark, data_dir), dt.date(year, 6, 30)).toPandas()
        for account, rows in forecast.groupby("account_id"):
            if rows["history_months"].iat[0] < 13:
                continue
            found = np.array([actual.get((account, month), 0.0) for month in rows["month"]])
            last_year = np.array([actual.get((account, _year_before(month)), 0.0) for month in rows["month"]])
            better.append(np.abs(found - rows["net_income_usd"]).mean() < np.abs(found - last_year).mean())
            inside += list((rows["low_usd"] <= found + 1e-6) & (found <= rows["high_usd"] + 1e-6))
    assert np.mean(better) > 0.7
    assert 0.7 < np.mean(inside) < 0.9


def _year_before(month):
    return (month.replace(day=1, year=month.year - 1) + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)


def test_season_and_price_are_followed():
    months = np.arange(96)
    units = 100 + 80.0 * (months % 12 == 5)
    value, low, high = forecast_months(units, np.where(months < 95, 1.0, 3.0), 12, 0.8).T
    expected = 3 * (100 + 80 * (np.arange(96, 108) % 12 == 5))
    assert np.allclose(value, expected, rtol=0.15)
    assert (low <= value).all() and (value <= high).all()


def test_short_and_empty_histories():
    one = forecast_months(np.array([5.0]), np.array([2.0]), 3, 0.8)
    assert np.allclose(one[:, 0], 10.0) and np.isnan(one[:, 1:]).all()
    assert np.array_equal(forecast_months(np.zeros(30), np.ones(30), 2, 0.8), np.zeros((2, 3)))


def test_calendar_and_scenarios(spark):
    statement = spark.createDataFrame([(1, dt.date(2024, 1, 31), 10.0), (1, dt.date(2024, 3, 31), 30.0), (1, dt.date(2024, 5, 31), 99.0)],
                                      "account_id long, month date, net_income_usd double")
    yields = spark.createDataFrame([(1, 7, dt.date(2024, 3, 31), 5.0)], "account_id long, scenario_id int, month date, staking_revenue double")
    scenarios = spark.createDataFrame([(7, 50)], "scenario_id int, stake_percent int")
    end = fc.last_full_month(dt.date(2024, 5, 30))
    assert end == dt.date(2024, 4, 30) and fc.last_full_month(dt.date(2024, 2, 29)) == dt.date(2024, 2, 29)
    rows = fc.monthly_net_income(statement, yields, scenarios, end).collect()
    series = lambda scenario: [r["net_income_usd"] for r in sorted(rows, key=lambda r: r["month"]) if r["scenario_id"] == scenario]
    assert series(None) == [10.0, 0.0, 30.0, 0.0] and series(7) == [10.0, 0.0, 35.0, 0.0]


def test_whole_job(spark, small_dir):
    scenarios = tb.read_stake_scenarios(spark, small_dir).count()
    rows = jobs.net_income_forecast(spark, small_dir).toPandas()
    accounts = jobs.monthly_income_statement(spark, small_dir).select("account_id").distinct().count()
    assert len(rows) == accounts * (scenarios + 1) * 12
    assert rows.groupby(["account_id", "scenario_id"], dropna=False)["month"].nunique().eq(12).all()
    assert (rows["low_usd"].isna() | (rows["low_usd"] <= rows["high_usd"])).all()
