"""Stored statements equal the batch ones after stopped runs, registry changes and on sparse ledgers."""

from __future__ import annotations

import datetime as dt

import pytest

from coffer.plans import balance_sheet as bs
from coffer.plans import income as inc
from coffer.plans import refresh
from coffer.sources import schemas
from coffer.streaming import store
from coffer.workspace import fresh_dir
from tests.builders import Tables, ts
from tests.compare import assert_same

AS_OF = dt.date(2024, 3, 2)
FIRST_LOAD = ts("2024-02-20 00:00")


def _tables(sales: bool = True) -> Tables:
    """A made-up ledger of one treasury, with rows that are loaded after FIRST_LOAD."""
    t = Tables()
    t.treasury(start="2024-01-30")
    for when, price in [("2024-01-30 01:00", 10.0), ("2024-02-10 01:00", 20.0), ("2024-03-02 01:00", 30.0)]:
        t.price(when, price)
    t.balance("2024-01-30 10:00", 5.0)
    t.balance("2024-02-10 10:00", 7.0, loaded="2024-03-01 00:00")
    t.transfer("2024-01-30 12:00", 1.0)
    t.transfer("2024-01-31 12:00", 5.0, loaded="2024-03-01 00:00")
    if sales:
        t.sale("2024-01-30 10:00", 1, 1.0)
        t.sale("2024-02-01 10:00", 2, 3.0, loaded="2024-03-01 00:00")
        t.expense("2024-02-03 10:00", 0.5)
    return t


def _frames(spark, t: Tables) -> dict:
    return {name: spark.createDataFrame(rows, schemas.TABLES[name]) for name, rows in t.rows.items()}


def _refresh(spark, kind: str, f: dict, out: str, until=None) -> None:
    if kind == "income":
        refresh.refresh_income_statement(spark, f["treasuries"], f["event_logs"], f["value_traces"], f["hourly_prices"], out, until)
    else:
        refresh.refresh_balance_sheet(spark, f["treasuries"], f["coin_balances"], f["event_logs"], f["hourly_prices"], out, AS_OF, until)


def _assert_current(spark, kind: str, f: dict, out: str) -> None:
    if kind == "income":
        stored = store.read_current(spark, f"{out}/income_statement").select(*inc.STATEMENT_COLUMNS)
        whole = inc.monthly_income_statement(f["value_traces"], f["event_logs"], f["treasuries"], f["hourly_prices"])
        keys = ["account_id", "month"]
    else:
        stored = store.read_current(spark, f"{out}/balance_sheet").select(*bs.SHEET_COLUMNS)
        whole = bs.daily_balance_sheet(f["treasuries"], f["coin_balances"], f["event_logs"], f["hourly_prices"], AS_OF)
        keys = ["account_id", "day"]
    assert_same(stored, whole.select(*stored.columns).toPandas(), keys)


@pytest.mark.parametrize("kind", ["income", "sheet"])
def test_stopped_run_is_resumed_with_more_rows(spark, monkeypatch, kind):
    f, out = _frames(spark, _tables()), fresh_dir(spark, "refresh-test")

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "_record_progress", stop)
        for _ in range(2):
            with pytest.raises(InterruptedError):
                _refresh(spark, kind, f, out, FIRST_LOAD)
    _refresh(spark, kind, f, out)
    _assert_current(spark, kind, f, out)
    manifest = spark.read.parquet(f"{out}/{'income_statement' if kind == 'income' else 'balance_sheet'}/_manifest")
    written = manifest.filter("version is not null")
    assert written.select("seq").distinct().count() == written.select("version").distinct().count() == 3


@pytest.mark.parametrize("kind", ["income", "sheet"])
def test_treasury_registered_between_runs_gets_its_history(spark, kind):
    t, out = _tables(), fresh_dir(spark, "refresh-test")
    _refresh(spark, kind, _frames(spark, t), out)
    t.treasury(account_id=2, start="2024-02-01")
    f = _frames(spark, t)
    _refresh(spark, kind, f, out)
    _assert_current(spark, kind, f, out)


@pytest.mark.parametrize("kind", ["income", "sheet"])
def test_changed_registration_replaces_what_was_stored(spark, kind):
    t, out = _tables(), fresh_dir(spark, "refresh-test")
    _refresh(spark, kind, _frames(spark, t), out, FIRST_LOAD)
    t.rows["treasuries"].clear()
    t.treasury(start="2024-02-05", auction=None)
    f = _frames(spark, t)
    _refresh(spark, kind, f, out)
    _assert_current(spark, kind, f, out)


@pytest.mark.parametrize("kind", ["income", "sheet"])
def test_ledger_without_events(spark, kind):
    f, out = _frames(spark, _tables(sales=False)), fresh_dir(spark, "refresh-test")
    _refresh(spark, kind, f, out, FIRST_LOAD)
    _refresh(spark, kind, f, out)
    _assert_current(spark, kind, f, out)


def test_treasury_that_starts_after_the_report_date(spark):
    """Its first day shows no sales until the report date reaches it."""
    t = _tables()
    t.rows["treasuries"].clear()
    t.treasury(start="2024-02-10")
    t.sale("2024-02-10 10:00", 3, 4.0)
    f, out = _frames(spark, t), fresh_dir(spark, "refresh-early")
    for as_of in (dt.date(2024, 2, 9), dt.date(2024, 2, 10), dt.date(2024, 2, 12)):
        refresh.refresh_balance_sheet(spark, f["treasuries"], f["coin_balances"], f["event_logs"], f["hourly_prices"], out, as_of)
        stored = store.read_current(spark, f"{out}/balance_sheet").select(*bs.SHEET_COLUMNS)
        whole = bs.daily_balance_sheet(f["treasuries"], f["coin_balances"], f["event_logs"], f["hourly_prices"], as_of)
        assert_same(stored, whole.select(*stored.columns).toPandas(), ["account_id", "day"])
