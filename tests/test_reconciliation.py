"""Balance reconciliation by hand-computed figures over a made-up ledger."""

from __future__ import annotations

import datetime as dt

import pytest

from coffer.plans.reconciliation import balance_reconciliation
from coffer.sources import schemas
from tests.builders import Tables


def test_only_transfers_that_move_coins_explain_a_balance(spark):
    t = Tables()
    t.treasury(start="2024-01-30")
    t.balance("2024-01-30 09:00", 10.0)
    t.balance("2024-01-31 20:00", 12.0)
    t.transfer("2024-01-31 10:00", 5.0)
    t.transfer("2024-01-31 11:00", 3.0, sent=True)
    t.transfer("2024-01-31 12:00", 100.0, status="FAIL")
    t.transfer("2024-01-31 13:00", 5.0, kind="DELEGATECALL")
    t.transfer("2024-02-01 10:00", 4.0)
    t.expense("2024-01-31 11:00", 3.0)
    t.rows["value_traces"] *= 2  # every transfer is delivered twice
    f = {name: spark.createDataFrame(rows, schemas.TABLES[name]) for name, rows in t.rows.items()}
    got = balance_reconciliation(f["treasuries"], f["coin_balances"], f["event_logs"], f["value_traces"], dt.date(2024, 2, 2))
    by_day = {r.day.isoformat(): (r.inflow_coins, r.outflow_coins, r.expense_coins, r.unexplained_coins) for r in got.collect()}
    assert by_day["2024-01-30"] == (0.0, 0.0, 0.0, None)
    assert by_day["2024-01-31"] == pytest.approx((5.0, 3.0, 3.0, 0.0))
    assert by_day["2024-02-01"] == (4.0, 0.0, 0.0, -4.0)
    assert len(by_day) == 3
