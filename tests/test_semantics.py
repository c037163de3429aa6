"""One small case per kept or deliberately changed semantic, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from coffer.plans import jobs
from tests.builders import Tables


def _write(spark, tmp_path_factory, build) -> str:
    t = Tables()
    build(t)
    return t.write(spark, str(tmp_path_factory.mktemp("case")))


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_closing_balance_ties_break_on_block_then_change_id(spark, tmp_path_factory):
    def build(t):
        t.treasury(start="2024-01-01")
        t.price("2024-01-01 01:00", 1.0)
        t.price("2024-01-02 01:00", 1.0)
        t.balance("2024-01-01 12:00", 5.0, change_id=11, block=7)
        t.balance("2024-01-01 12:00", 9.0, change_id=10, block=8)
        t.balance("2024-01-01 12:00", 3.0, change_id=12, block=7)
    d = _write(spark, tmp_path_factory, build)
    closing = jobs.closing_balances(spark, d).first()
    assert (closing.closing_bal, closing.n_changes) == (9.0, 3)
    filled = _by(jobs.filled_daily_balances(spark, d, dt.date(2024, 1, 2)), "day")
    assert filled[dt.date(2024, 1, 2)].balance == 9.0 and filled[dt.date(2024, 1, 2)].changed is False


def test_balance_before_start_is_ignored(spark, tmp_path_factory):
    def build(t):
        t.treasury(start="2024-01-05")
        t.price("2024-01-05 01:00", 2.0)
        t.balance("2024-01-01 12:00", 5.0)
    d = _write(spark, tmp_path_factory, build)
    rows = jobs.daily_assets(spark, d, dt.date(2024, 1, 6)).collect()
    assert len(rows) == 2 and all(r.assets is None for r in rows)


def test_usd_figures_freeze_thirty_days_after_the_last_sale(spark, tmp_path_factory):
    def build(t):
        t.treasury(start="2024-01-01")
        for i in range(36):
            day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
            t.price(f"{day.isoformat()} 01:00", 100.0 + i)
        t.sale("2024-01-01 10:00", 1, 2.0)
    d = _write(spark, tmp_path_factory, build)
    got = _by(jobs.market_cap_daily(spark, d, dt.date(2024, 2, 5)), "day")
    p = [got[dt.date(2024, 1, 1) + dt.timedelta(days=i)].avg_price_last_30_days_usd for i in range(36)]
    assert p[0] == pytest.approx(200.0) and p[29] == pytest.approx(2.0 * 129)
    assert all(x == pytest.approx(p[29]) for x in p[30:])


def test_missing_price_blanks_revenue_but_zeroes_expenses(spark, tmp_path_factory):
    def build(t):
        t.treasury(start="2024-01-01")
        t.price("2024-01-10 01:00", 10.0)
        t.transfer("2024-02-03 12:00", 4.0)
        t.expense("2024-02-04 12:00", 1.0)
        t.sale("2024-03-05 12:00", 1, 2.0)
    d = _write(spark, tmp_path_factory, build)
    got = _by(jobs.monthly_income_statement(spark, d), "month")
    feb = got[dt.date(2024, 2, 1)]
    assert feb.total_revenue_usd is None and feb.expenses_usd == 0.0 and feb.net_income_usd == 0.0
    assert feb.expenses_eth == -1.0 and feb.net_income_eth == 3.0
    assert dt.date(2024, 3, 1) not in got


def test_rate_on_a_day_without_assets_is_ignored_and_zero_stake(spark, tmp_path_factory):
    def build(t):
        t.treasury(start="2024-01-30")
        for day, p in [("01-30", 2000.0), ("01-31", 2300.0), ("02-02", 2500.0)]:
            t.price(f"2024-{day} 01:00", p)
        t.balance("2024-01-30 09:00", 10.0)
        t.rate_reply(1, "2024-02-03 00:00", [(f"2024-{d}T08:00:00Z", 36.5) for d in ("01-30", "01-31", "02-01", "02-02")])
        t.scenario(1, 50)
        t.scenario(2, 0)
    d = _write(spark, tmp_path_factory, build)
    rows = jobs.staking_accruals(spark, d, dt.date(2024, 2, 2)).collect()
    half = sorted((r.day, r.total_compound_interest) for r in rows if r.scenario_id == 1)
    assert [day for day, _ in half] == [dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 2)]
    assert half[2][1] == pytest.approx((11.5 * 1.001) + 12500 * 0.001)
    zero = [r for r in rows if r.scenario_id == 2]
    assert all(r.total_compound_interest == 0 and r.compound_return is None for r in zero)


def test_zero_net_income_divides_by_one(spark, tmp_path_factory):
    def build(t):
        t.treasury(start="2024-01-30")
        t.price("2024-01-30 01:00", 100.0)
        t.price("2024-01-31 01:00", 100.0)
        t.balance("2024-01-30 09:00", 10.0)
        t.transfer("2024-01-30 12:00", 1.0)
        t.expense("2024-01-31 12:00", 1.0)
        t.rate_reply(1, "2024-02-01 00:00", [("2024-01-30T08:00:00Z", 36.5), ("2024-01-31T08:00:00Z", 36.5)])
        t.scenario(1, 100)
    d = _write(spark, tmp_path_factory, build)
    row = jobs.net_income_uplift(spark, d, dt.date(2024, 1, 31)).first()
    assert row.net_income_usd == 0.0
    assert row.compound_interest_percent_chg == pytest.approx(row.compound_interest_income_diff)
    assert row.compound_interest_income_diff == pytest.approx(1000 * 0.001)


def test_whole_run_with_a_missing_input_writes_nothing(spark, data_root, tmp_path):
    import os
    import shutil

    from pyspark.errors import AnalysisException

    partial = tmp_path / "partial"
    partial.mkdir()
    for name in ("treasuries", "coin_balances", "event_logs", "value_traces", "hourly_prices", "stake_scenarios"):
        src = os.path.join(data_root, "sf0.001", f"{name}.parquet")
        if os.path.isdir(src):
            shutil.copytree(src, partial / f"{name}.parquet")
        else:
            shutil.copy(src, partial / f"{name}.parquet")
    out = tmp_path / "out"
    with pytest.raises(AnalysisException):
        jobs.run_staking_analysis(spark, str(partial), str(out))
    assert not out.exists()


def test_whole_run_with_an_input_unreadable_half_way_leaves_nothing(spark, tmp_path):
    t = Tables()
    t.treasury()
    t.price("2024-01-31 00:00", 10.0)
    t.balance("2024-01-31 05:00", 3.0)
    data_dir = t.write(spark, str(tmp_path / "tables"))
    # Deliberately no Parquet file; it sorts behind the good ones, so that a first look does not meet it.
    (tmp_path / "tables" / "coin_balances.parquet" / "part-zzzzz.parquet").write_bytes(b"not a table" * 10)
    out = tmp_path / "results" / "run"
    with pytest.raises(Exception, match="part-zzzzz"):
        jobs.run_staking_analysis(spark, data_dir, str(out))
    assert not [p for p in out.parent.iterdir() if not p.name.startswith(".")]


def test_price_scan_reads_only_the_symbols_asked_for(spark, tmp_path):
    t = Tables()
    t.price("2024-01-31 00:00", 10.0, symbol="A")
    t.price("2024-01-31 00:00", 20.0, symbol="B")
    t.price("2024-01-31 00:00", 30.0, symbol="a")
    chosen = jobs.daily_price(spark, t.write(spark, str(tmp_path)), ["A", "B"])
    assert sorted((r["symbol"], r["avg_price"]) for r in chosen.collect()) == [("A", 10.0), ("B", 20.0)]
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(symbol, [A,B])]" in plan
