"""Realised gains against a plain queue of lots, on the raw tables and on made-up transfers."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import deque
from decimal import ROUND_HALF_UP, Decimal

import pytest

from coffer.plans import gains, jobs, transfers as tr
from coffer.sources import schemas
from coffer.sources import tables as tb
from tests.builders import Tables

ORDER = ["block_timestamp", "block_number", "tx_hash", "trace_index"]


def plain_queue(rows):
    """Results and lots of one account's transfers, taken one after another."""
    held, found, lots = deque(), {}, {}
    for r in sorted(rows, key=lambda r: [r[c] for c in ORDER]):
        coins, key = Decimal(repr(r["value"])).quantize(Decimal("1e-9"), ROUND_HALF_UP), (r["tx_hash"], r["trace_index"])
        if coins <= 0:
            continue
        if r["direction"] == "in":
            held.append([coins, r["price"], key])
            continue
        wanted, cost = coins, 0.0
        while wanted and held:
            lot = held[0]
            taken = min(wanted, lot[0])
            lots[key, lot[2]] = taken
            cost = None if cost is None or lot[1] is None else cost + float(taken) * lot[1]
            wanted, lot[0] = wanted - taken, lot[0] - taken
            if not lot[0]:
                held.popleft()
        proceeds = None if r["price"] is None else float(coins - wanted) * r["price"]
        gain = None if cost is None or proceeds is None else proceeds - cost
        found[key] = (float(coins), float(coins - wanted), proceeds, cost, gain)
    return found, lots


def assert_equal_to_queue(valued):
    line = gains.places_in_line(valued).cache()
    lots = gains.match_lots(line).cache()
    accounts = {}
    for r in valued.where("tx_status = 'SUCCESS' and not to_itself").collect():
        accounts.setdefault(r["account_id"], []).append(r)
    results, matches = {}, {}
    for r in gains.realised_gains(line, lots).collect():
        results.setdefault(r["account_id"], {})[r["tx_hash"], r["trace_index"]] = (
            r["coins"], r["covered_coins"], r["proceeds_usd"], r["cost_usd"], r["gain_usd"])
    for r in lots.collect():
        matches.setdefault(r["account_id"], {})[tuple(r["sent"]), tuple(r["received"])] = Decimal(int(r["units"])).scaleb(-9)
    close = lambda a, b: a is b is None or (None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-5))
    for account, rows in accounts.items():
        expected, expected_lots = plain_queue(rows)
        got = results.get(account, {})
        assert got.keys() == expected.keys()
        assert all(close(a, b) for key in got for a, b in zip(got[key], expected[key]))
        assert matches.get(account, {}) == expected_lots


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_raw_tables(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    valued = tr.value_transfers(jobs._transfers(spark, data_dir), tb.read_hourly_prices(spark, data_dir))
    assert_equal_to_queue(valued)


def test_many_transfers_a_day_in_every_order(spark):
    draw, rows = random.Random(6), []
    start = dt.datetime(2024, 1, 1)
    for account in range(12):
        busy = account % 3 == 0
        for i in range(draw.randint(1, 400 if busy else 40)):
            moment = start + dt.timedelta(hours=draw.randint(0, 200 if busy else 5000))
            incoming = draw.random() < (0.5, 0.2, 0.8)[account % 3]
            value = draw.choice([0.0, 1.0, 2.0, 1e-10, draw.random() * 10, 1e6 if draw.random() < 0.05 else 0.5])
            rows.append((account, f"t{draw.randint(0, 99)}", i, "in" if incoming else "out", moment, draw.randint(1, 3), False, value,
                         "SUCCESS", None if draw.random() < 0.03 else draw.random() * 100))
    assert_equal_to_queue(spark.createDataFrame(
        rows, "account_id long, tx_hash string, trace_index int, direction string, block_timestamp timestamp, block_number long, "
              "to_itself boolean, value double, tx_status string, price double"))


def test_worked_example(spark):
    t = Tables()
    t.treasury()
    t.price("2024-02-01 00:00", 10.0)
    t.price("2024-02-03 00:00", 20.0)
    t.price("2024-02-05 00:00", 50.0)
    t.transfer("2024-02-01 05:00", 3.0)
    t.transfer("2024-02-03 05:00", 2.0)
    t.transfer("2024-02-04 05:00", 9.0, status="FAIL")
    t.transfer("2024-02-05 05:00", 4.0, sent=True)   # 3 at 10 and 1 at 20
    t.transfer("2024-02-06 05:00", 5.0, sent=True)   # 1 at 20, 4 not held
    t.transfer("2024-02-07 05:00", 1.0)              # never used for the coins sent before
    t.rows["value_traces"] *= 2                      # every transfer is delivered twice
    f = {name: spark.createDataFrame(rows, schemas.TABLES[name]) for name, rows in t.rows.items()}
    valued = tr.value_transfers(tr.treasury_transfers(f["value_traces"], f["treasuries"]), f["hourly_prices"])
    line = gains.places_in_line(valued)
    rows = gains.realised_gains(line, gains.match_lots(line)).orderBy("block_timestamp").collect()
    assert [tuple(r)[4:] for r in rows] == [(4.0, 4.0, 200.0, 50.0, 150.0), (5.0, 1.0, 50.0, 20.0, 30.0)]
