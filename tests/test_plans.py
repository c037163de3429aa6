"""Physical-plan checks: no Python UDF, no Cartesian or nested-loop join,
no unpartitioned window on treasury data, filters reach the scans."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from coffer.plans import jobs
from coffer.plans.staking import expand_scenarios

REPORTS = ["daily_balance_sheet", "monthly_income_statement", "staking_accruals", "pro_forma_income",
           "net_income_uplift", "describe_revenue", "auction_revenue_histogram", "uplift_outlier_replaced",
           "staking_kpis", "monthly_yield", "ecosystem_daily_totals", "top_treasuries_by_assets",
           "monthly_balance_sheet", "latest_statement_periods", "payload_quality_report",
           "approx_daily_units", "approx_revenue_quantiles", "staking_beats_auctions", "revenue_share"]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("name", ["daily_balance_sheet", "staking_accruals", "net_income_uplift"])
def test_windows_are_partitioned(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition" in line:
            assert "windowspecdefinition(account_id" in line or "windowspecdefinition(day" not in line, line


def test_time_bound_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.balance_sheet_frame(spark, small_dir))
    assert "PushedFilters: [IsNotNull(block_timestamp), LessThan(block_timestamp" in plan


def test_scenarios_never_change_the_plan(spark):
    unit = spark.range(3).select(F.col("id").alias("account_id"))
    plans = []
    for count in (3, 3000):
        scenarios = spark.range(count).select(F.col("id").cast("int").alias("scenario_id"), F.lit(50).alias("stake_percent"))
        expanded = expand_scenarios(unit, scenarios)
        assert expanded.count() == 3 * count and expanded.distinct().count() == 3 * count
        plans.append(re.sub(r"\d+", "", expanded._jdf.queryExecution().optimizedPlan().toString()))
    assert plans[0] == plans[1]
