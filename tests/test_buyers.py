"""Owners, returning buyers and unregistered auctions, worked by hand on made-up sales."""

from __future__ import annotations

import datetime as dt

from coffer.plans import buyers
from coffer.sources import schemas
from tests.builders import AUCTION, SALE_TOPIC, Tables

ANN, BEN = 0xA11, 0xB22
ADDRESS = {n: "0x" + format(n, "040x") for n in (ANN, BEN)}
JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def frames(spark, t: Tables):
    t.rows["event_logs"] *= 2  # every log is delivered twice
    return [spark.createDataFrame(t.rows[name], schemas.TABLES[name]) for name in ("event_logs", "treasuries")]


def sales_of_two_months(spark):
    t = Tables()
    t.treasury()
    t.sale("2024-01-05 10:00", 1, 2.0, buyer=ANN)
    t.sale("2024-01-31 23:59", 2, 3.0, buyer=BEN)
    t.sale("2024-02-01 00:00", 1, 5.0, buyer=BEN)   # unit 1 changes hands
    t.sale("2024-02-03 10:00", 3, 4.0, buyer=BEN)
    t.log("2024-02-04 10:00", AUCTION, [SALE_TOPIC], "0x" + format(4, "064x"))  # no buyer, no amount
    return buyers.purchases(*frames(spark, t))


def test_unit_belongs_to_its_latest_buyer(spark):
    rows = buyers.unit_cap_table(sales_of_two_months(spark)).orderBy("owner").collect()
    assert [tuple(r) for r in rows] == [(1, ADDRESS[BEN], 3, 0.75, 12.0), (1, "unknown", 1, 0.25, None)]


def test_cohorts_keep_their_first_month(spark):
    rows = buyers.buyer_retention(sales_of_two_months(spark)).orderBy("month").collect()
    assert [tuple(r) for r in rows] == [(1, JAN, JAN, 2, 2, 5.0), (1, JAN, FEB, 2, 1, 9.0)]


def test_registered_auctions_are_left_out(spark):
    t = Tables()
    t.treasury()
    t.treasury(account_id=2, auction=None)
    other = "0x" + "77" * 20
    t.sale("2024-01-05 10:00", 1, 2.0)
    t.sale("2024-01-06 10:00", 1, 2.0, auction=other)
    t.sale("2024-01-08 10:00", 1, 3.0, auction=other)
    t.log("2024-01-09 10:00", other, [SALE_TOPIC], "0x")
    t.log("2024-01-10 10:00", other, [], "0x")
    rows = buyers.unregistered_auctions(*frames(spark, t)).collect()
    assert [tuple(r) for r in rows] == [(other, 3, 1, 5.0, dt.date(2024, 1, 6), dt.date(2024, 1, 9))]
    assert buyers.unregistered_auctions(*frames(spark, Tables())).isEmpty()
