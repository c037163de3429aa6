"""A hand-worked example: one treasury from 2024-01-30 to 2024-02-03 at a 50% stake.

The expected figures are worked out by hand from the definitions.
"""

from __future__ import annotations

import datetime as dt

import pytest

from coffer.plans import jobs
from tests.builders import Tables

AS_OF = dt.date(2024, 2, 3)


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    t = Tables()
    t.treasury(start="2024-01-30")
    for when, p in [("2024-01-30 01:00", 1900), ("2024-01-30 02:00", 2100), ("2024-01-31 01:00", 2300),
                    ("2024-02-02 01:00", 2500), ("2024-02-03 01:00", 2300), ("2024-03-10 01:00", 3000),
                    ("2024-04-05 01:00", 2800)]:
        t.price(when, float(p))
    t.balance("2024-01-30 09:00", 8.0)
    t.balance("2024-01-30 17:00", 10.0)
    t.balance("2024-02-02 12:00", 30.0)
    t.sale("2024-01-30 10:00", 1, 1.0)
    t.sale("2024-01-30 11:00", 2, 3.0)
    t.sale("2024-02-02 10:00", 2, 20.0)
    t.transfer("2024-01-30 12:00", 10.0)
    t.transfer("2024-02-02 12:00", 20.0)
    t.transfer("2024-04-05 12:00", 1.0)
    t.expense("2024-02-20 12:00", 1.0)
    t.expense("2024-03-10 12:00", 2.0)
    t.rate_reply(1, "2024-02-04 00:00", [("2024-02-03 08:00:00.000 UTC", 36.5), ("2024-02-02T08:00:00Z", 36.5),
                                         ("2024-01-31 08:00:00.000 UTC", 36.5), ("2024-01-30T08:00:00Z", 36.5)])
    t.scenario(1, 50)
    return t.write(spark, str(tmp_path_factory.mktemp("example")))


def _rows(df, key):
    return {r[key]: r for r in df.collect()}


def test_balance_sheet(spark, example_dir):
    got = _rows(jobs.daily_balance_sheet(spark, example_dir, AS_OF), "day")
    d = lambda s: dt.date.fromisoformat("2024-" + s)
    expected = {"01-30": (20000, 4000, 2, 8000), "01-31": (23000, 4600, 2, 9200), "02-01": (None, 4600, 2, 9200),
                "02-02": (75000, 27500, 3, 82500), "02-03": (69000, 25300, 3, 75900)}
    assert len(got) == 5
    for day, (assets, p, units, cap) in expected.items():
        r = got[d(day)]
        assert r.assets == pytest.approx(assets) if assets is not None else r.assets is None
        assert r.avg_price_last_30_days_usd == pytest.approx(p)
        assert r.cumulative_units == units
        assert r.market_cap == pytest.approx(cap)
        assert r.equity == pytest.approx(-cap)


def test_balance_sheet_newest_first(spark, example_dir):
    days = [r.day for r in jobs.daily_balance_sheet(spark, example_dir, AS_OF).collect()]
    assert days == sorted(days, reverse=True)


def test_income_statement(spark, example_dir):
    got = _rows(jobs.monthly_income_statement(spark, example_dir), "month")
    m = lambda s: dt.date.fromisoformat("2024-" + s)
    jan, feb, mar, apr = got[m("01-01")], got[m("02-01")], got[m("03-01")], got[m("04-01")]
    assert (jan.total_revenue_usd, jan.auction_revenue_usd, jan.non_auction_revenue_usd) == pytest.approx(
        (21000, 8400, 12600))
    assert (feb.expenses_eth, feb.expenses_usd, feb.net_income_usd) == pytest.approx((-1, -2400, 45600))
    assert mar.total_revenue_eth is None and mar.auction_revenue_usd is None
    assert (mar.expenses_usd, mar.net_income_usd) == pytest.approx((-6000, -6000))
    assert apr.auction_revenue_eth is None and apr.auction_revenue_usd == 0
    assert apr.net_income_usd == pytest.approx(2800)


def test_accruals(spark, example_dir):
    got = _rows(jobs.staking_accruals(spark, example_dir, AS_OF), "day")
    d = lambda s: dt.date.fromisoformat("2024-" + s)
    expected = {"01-30": (10000, 10, 0, 0), "01-31": (11500, 21.5, 11.5, 11.5),
                "02-02": (37500, 59, 49.0115, 37.5115), "02-03": (34500, 93.5, 83.5605115, 34.5490115)}
    assert set(got) == {d(k) for k in expected}
    for day, (staked, simple, compound, revenue) in expected.items():
        r = got[d(day)]
        assert (r.staked_usd, r.simple_interest_accumulated, r.total_compound_interest, r.staking_revenue) == \
            pytest.approx((staked, simple, compound, revenue), abs=1e-9)


def test_pro_forma_and_uplift(spark, example_dir):
    got = _rows(jobs.net_income_uplift(spark, example_dir, AS_OF), "month")
    jan, feb = got[dt.date(2024, 1, 31)], got[dt.date(2024, 2, 29)]
    assert set(got) == {dt.date(2024, 1, 31), dt.date(2024, 2, 29)}
    assert jan.compound_interest_net_income == pytest.approx(21011.5)
    assert feb.compound_interest_net_income == pytest.approx(45672.0605115)
    assert jan.compound_interest_percent_chg == pytest.approx(11.5 / 21000)
    assert feb.compound_interest_percent_chg == pytest.approx(72.0605115 / 45600)


def test_pro_forma_assets_add_only_the_days_yield(spark, example_dir):
    got = _rows(jobs.pro_forma_assets(spark, example_dir, AS_OF), "day")
    assert got[dt.date(2024, 2, 3)].simulated_assets_compound_interest == pytest.approx(69034.5490115)


def test_headline_and_by_source_totals(spark, example_dir):
    kpis = jobs.staking_kpis(spark, example_dir, AS_OF).first()
    assert kpis.cumulative_compound_interest == pytest.approx(83.5605115)
    totals = {r.source: r.amount for r in jobs.revenue_totals(spark, example_dir, AS_OF).collect()}
    assert totals["staking"] == pytest.approx(83.5605115)
    assert totals["auction"] == pytest.approx(8400 + 48000)
