"""Balance-sheet and income-statement jobs against their reference SQL at sf0.01 and on odd rows."""

from __future__ import annotations

import os

import pytest

from coffer.plans import jobs, sql
from tests.compare import assert_same, duckdb_result

CASES = {
    "treasury_date_spine": (sql.TREASURY_DATE_SPINE_SQL, ["account_id", "day"]),
    "daily_price": (sql.DAILY_PRICE_SQL, ["symbol", "day"]),
    "monthly_price": (sql.MONTHLY_PRICE_SQL, ["symbol", "month"]),
    "closing_balances": (sql.CLOSING_BALANCES_SQL, ["account_id", "day"]),
    "filled_daily_balances": (sql.FILLED_DAILY_BALANCES_SQL, ["account_id", "day"]),
    "daily_assets": (sql.DAILY_ASSETS_SQL, ["account_id", "day"]),
    "decode_sales": (sql.DECODE_SALES_SQL, ["account_id", "tx_hash", "event_index"]),
    "decode_expenses": (sql.DECODE_EXPENSES_SQL, ["account_id", "tx_hash", "event_index"]),
    "treasury_inflows": (sql.TREASURY_INFLOWS_SQL, ["account_id", "tx_hash", "trace_index"]),
    "daily_sales": (sql.DAILY_SALES_SQL, ["account_id", "day"]),
    "rolling_unit_price": (sql.ROLLING_UNIT_PRICE_SQL, ["account_id", "day"]),
    "cumulative_units": (sql.CUMULATIVE_UNITS_SQL, ["account_id", "day"]),
    "market_cap_daily": (sql.MARKET_CAP_DAILY_SQL, ["account_id", "day"]),
    "daily_balance_sheet": (sql.DAILY_BALANCE_SHEET_SQL, ["account_id", "day"]),
    "monthly_balance_sheet": (sql.MONTHLY_BALANCE_SHEET_SQL, ["account_id", "month"]),
    "ecosystem_daily_totals": (sql.ECOSYSTEM_DAILY_TOTALS_SQL, ["day"]),
    "top_treasuries_by_assets": (sql.TOP_TREASURIES_BY_ASSETS_SQL, ["day", "rank"]),
    "price_gap_days": (sql.PRICE_GAP_DAYS_SQL, ["symbol", "day"]),
    "monthly_auction_revenue": (sql.MONTHLY_AUCTION_REVENUE_SQL, ["account_id", "month"]),
    "monthly_inflows": (sql.MONTHLY_INFLOWS_SQL, ["account_id", "month"]),
    "monthly_expenses": (sql.MONTHLY_EXPENSES_SQL, ["account_id", "month"]),
    "attributed_revenue": (sql.ATTRIBUTED_REVENUE_SQL, ["account_id", "month"]),
    "monthly_income_statement": (sql.MONTHLY_INCOME_STATEMENT_SQL, ["account_id", "month"]),
    "latest_statement_periods": (sql.LATEST_STATEMENT_PERIODS_SQL, ["account_id", "month"]),
    "payload_quality_report": (sql.PAYLOAD_QUALITY_REPORT_SQL, ["account_id", "month", "kind"]),
    "monthly_income_resampled": (sql.MONTHLY_INCOME_RESAMPLED_SQL, ["account_id", "month"]),
    "balance_reconciliation": (sql.BALANCE_RECONCILIATION_SQL, ["account_id", "day"]),
    "valued_transfers": (sql.VALUED_TRANSFERS_SQL, ["account_id", "tx_hash", "trace_index", "direction"]),
    "funding_sources": (sql.FUNDING_SOURCES_SQL, ["account_id", "from_address"]),
    "funding_origins": (sql.FUNDING_ORIGINS_SQL, ["account_id", "origin"]),
    "suspicious_prices": (sql.SUSPICIOUS_PRICES_SQL, ["symbol", "hour", "token_address"]),
    "unit_resales": (sql.UNIT_RESALES_SQL, ["account_id", "unit_id"]),
    "unit_cap_table": (sql.UNIT_CAP_TABLE_SQL, ["account_id", "owner"]),
    "buyer_retention": (sql.BUYER_RETENTION_SQL, ["account_id", "cohort_month", "month"]),
    "unregistered_auctions": (sql.UNREGISTERED_AUCTIONS_SQL, ["contract_address"]),
    "asset_change_attribution": (sql.ASSET_CHANGE_ATTRIBUTION_SQL, ["account_id", "month"]),
    "stake_liquidity_check": (sql.STAKE_LIQUIDITY_CHECK_SQL, ["account_id", "scenario_id"]),
    "income_restatements": (sql.INCOME_RESTATEMENTS_SQL, ["account_id", "month"]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    query, keys = CASES[name]
    assert_same(getattr(jobs, name)(spark, data_dir), duckdb_result(data_dir, query), keys)
