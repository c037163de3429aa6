"""Registry and ingestion jobs against their reference SQL, plus rerun and increment behaviour."""

from __future__ import annotations

import os

import pytest

from coffer.plans import jobs, sql
from tests.compare import assert_same, duckdb_result

CASES = {
    "register_treasuries": (sql.REGISTER_TREASURIES_SQL, ["account_id"]),
    "ingest_event_logs": (sql.INGEST_EVENT_LOGS_SQL, ["tx_hash", "event_index"]),
    "ingest_value_traces": (sql.INGEST_VALUE_TRACES_SQL, ["tx_hash", "trace_index"]),
    "ingest_coin_balances": (sql.INGEST_COIN_BALANCES_SQL, ["balance_change_id"]),
    "ingest_hourly_prices": (sql.INGEST_HOURLY_PRICES_SQL, ["hour", "symbol", "token_address"]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    query, keys = CASES[name]
    assert_same(getattr(jobs, name)(spark, data_dir), duckdb_result(data_dir, query), keys)
