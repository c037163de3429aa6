"""The stored rate table: newest reply wins in any order, unreadable times are kept apart, reruns change nothing."""

from __future__ import annotations

from coffer.sources.schemas import RATE_REPLIES
from coffer.streaming import rate_table
from coffer.workspace import fresh_dir
from tests.builders import ts

NOON = "2024-02-03T12:00:00Z"


def _reply(reply_id: int, fetched: str, observations):
    return reply_id, ts(fetched), {"rows": [{"time": t, "apr_instant": a} for t, a in observations]}, None


def test_replies_are_folded_in(spark):
    out = fresh_dir(spark, "rates-test")
    newer = _reply(2, "2024-02-05 00:00", [(NOON, 4.0), ("2024-02-03 12:00:00+02", 9.0), (None, 9.0)])
    older = _reply(1, "2024-02-04 00:00", [(NOON, 3.0), ("2024-01-31 08:00:00.000 UTC", 5.0)])
    failed = (3, ts("2024-02-06 00:00"), None, {"message": "made-up failure"})
    fold = lambda *rows: rate_table.upsert_replies(spark.createDataFrame(rows, RATE_REPLIES), out)
    rates = lambda: sorted((r.apr_instant, r.reply_id) for r in rate_table.read_rates(spark, out).collect())
    assert fold(failed) == 1
    assert rates() == []
    assert fold(newer, failed) == 1
    assert rates() == [(4.0, 2)]
    for _ in range(2):
        assert fold(older, newer) == 0
        assert rates() == [(4.0, 2), (5.0, 1)]
    assert spark.read.parquet(f"{out}/rates_quarantine").count() == 2
    errors = spark.read.parquet(f"{out}/error_replies").select("reply_id", "message").collect()
    assert [tuple(r) for r in errors] == [(3, "made-up failure")]
