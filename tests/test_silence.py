"""Alerts for silent treasuries on made-up logs, delivered late, repeated and across restarts."""

from __future__ import annotations

import datetime as dt
import random

from coffer import streaming as st
from coffer.sources import schemas
from coffer.streaming import silence, store
from coffer.workspace import fresh_dir
from tests.builders import AUCTION, TREASURY, Tables, ts

OTHER = "0x" + "33" * 20


def naive(text: str) -> dt.datetime:
    return ts(text).replace(tzinfo=None)


def test_alerts_follow_late_logs(spark):
    source, out = fresh_dir(spark, "logs"), fresh_dir(spark, "alerts")
    registry = Tables()
    registry.treasury()
    treasuries = spark.createDataFrame(registry.rows["treasuries"], schemas.TREASURIES)

    def deliver(*events):
        t = Tables()
        for when, address in events:
            t.log(when, address, [], None)
        spark.createDataFrame(t.rows["event_logs"], schemas.EVENT_LOGS).write.mode("append").parquet(source)
        st.start_silence_alerts(spark, source, treasuries, out, days=10).awaitTermination()
        alerts = store.read_current(spark, f"{out}/alerts")
        return [] if alerts is None else sorted((r["silent_since"], r["alert_at"], r["resumed_at"]) for r in alerts.collect())

    assert deliver(("2024-01-01 06:00", TREASURY), ("2024-01-11 06:00", OTHER)) == []  # just ten days
    since = (naive("2024-01-01 06:00"), naive("2024-01-11 06:00"))
    assert deliver(("2024-01-11 06:01", OTHER)) == [(*since, None)]
    assert deliver(("2024-03-01 00:00", AUCTION)) == [(*since, naive("2024-03-01 00:00"))]
    split = [(*since, naive("2024-02-01 00:00")), (naive("2024-02-01 00:00"), naive("2024-02-11 00:00"), naive("2024-03-01 00:00"))]
    assert deliver(("2024-02-01 00:00", TREASURY)) == split
    assert deliver(("2024-02-01 00:00", TREASURY), ("2024-01-01 06:00", AUCTION)) == split
    assert deliver(("2024-01-11 06:00", TREASURY), ("2024-01-21 06:00", TREASURY), ("2024-01-25 00:00", AUCTION)) == split[1:]
    assert deliver(("2024-02-10 00:00", TREASURY), ("2024-02-20 00:00", AUCTION)) == []


def test_runs_in_any_order_equal_a_plain_search(spark):
    draw = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    events = {a: [start + dt.timedelta(hours=draw.randint(0, 9000)) for _ in range(draw.randint(1, 60))] for a in range(20)}
    spans = [(a, t, t) for a, times in events.items() for t in times]
    draw.shuffle(spans)
    schema = "account_id long, first_event timestamp, last_event timestamp"
    half = silence.merge_runs(spark.createDataFrame(spans[::2], schema), 10)
    runs = silence.merge_runs(half.unionByName(spark.createDataFrame(spans[1:], schema)), 10)
    got = {(r["account_id"], r["silent_since"], r["resumed_at"]) for r in silence.silences(runs, 10).collect()}
    latest, expected = max(t for _, t, _ in spans), set()
    for account, times in events.items():
        times = sorted(times)
        for a, b in zip(times, [*times[1:], None]):
            if (b or latest) - a > dt.timedelta(days=10):
                expected.add((account, a, b))
    assert got == expected
