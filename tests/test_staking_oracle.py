"""Rate, staking and pro-forma jobs against their reference SQL.

The SQL compounds with a literal recursive loop while the jobs use the
closed form, so values are compared with a small tolerance: the two differ
by floating-point rounding only.
"""

from __future__ import annotations

import os

import pytest

from coffer.plans import jobs, sql
from tests.compare import assert_same, duckdb_result

ACC = ["account_id", "scenario_id", "day"]
MON = ["account_id", "scenario_id", "month"]
CASES = {
    "ingest_rate_replies": (sql.INGEST_RATE_REPLIES_SQL, ["obs_time"]),
    "daily_rates": (sql.DAILY_RATES_SQL, ["day"]),
    "rate_gap_days": (sql.RATE_GAP_DAYS_SQL, ["day"]),
    "staked_scenarios": (sql.STAKED_SCENARIOS_SQL, ACC),
    "simple_interest": (sql.SIMPLE_INTEREST_SQL, ACC),
    "principal_flows": (sql.PRINCIPAL_FLOWS_SQL, ACC),
    "compound_interest": (sql.COMPOUND_INTEREST_SQL, ACC),
    "staking_revenue_daily": (sql.STAKING_REVENUE_DAILY_SQL, ACC),
    "staking_accruals": (sql.STAKING_ACCRUALS_SQL, ACC),
    "pro_forma_assets": (sql.PRO_FORMA_ASSETS_SQL, ACC),
    "staking_kpis": (sql.STAKING_KPIS_SQL, ["account_id", "scenario_id"]),
    "monthly_yield": (sql.MONTHLY_YIELD_SQL, MON),
    "pro_forma_income": (sql.PRO_FORMA_INCOME_SQL, MON),
    "net_income_uplift": (sql.NET_INCOME_UPLIFT_SQL, MON),
    "revenue_sources_monthly": (sql.REVENUE_SOURCES_MONTHLY_SQL, MON),
    "staking_beats_auctions": (sql.STAKING_BEATS_AUCTIONS_SQL, MON),
    "revenue_totals": (sql.REVENUE_TOTALS_SQL, ["account_id", "scenario_id", "source"]),
    "revenue_share": (sql.REVENUE_SHARE_SQL, ["account_id", "scenario_id", "source"]),
    "describe_revenue": (sql.DESCRIBE_REVENUE_SQL, ["account_id", "scenario_id", "metric"]),
    "auction_revenue_histogram": (sql.AUCTION_REVENUE_HISTOGRAM_SQL, ["account_id", "scenario_id", "bin"]),
    "max_excluded_mean": (sql.MAX_EXCLUDED_MEAN_SQL, ["account_id", "scenario_id"]),
    "uplift_outlier_replaced": (sql.UPLIFT_OUTLIER_REPLACED_SQL, MON),
    "staking_analysis": (sql.STAKING_ANALYSIS_SQL, ["account_id", "scenario_id"]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    query, keys = CASES[name]
    assert_same(getattr(jobs, name)(spark, data_dir), duckdb_result(data_dir, query), keys,
                rel=1e-7, abs_=1e-6)
