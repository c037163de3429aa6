"""Staking yield under stake scenarios.

A treasury stakes a share of its USD assets each day. Accrual days are the
balance-sheet days with a valued balance and a staking rate; others are
dropped, and each accrual day earns one day of interest at apr / 100 / 365
however many calendar days separate it from the previous one. Because the
stake is a share of USD assets, price moves act as deposits and withdrawals;
accrued interest is never revalued or withdrawn.

Compounding follows the recurrence

    C[0] = S[0],   C[t] = (C[t-1] + S[t] - S[t-1]) * (1 + r[t])

for staked principal S and daily rate r. With I = C - S it is the linear
recurrence I[t] = I[t-1] * (1 + r[t]) + S[t] * r[t] (I[0] = 0), whose
closed form is

    G[t] = prod_{k=1..t} (1 + r[k]),   I[t] = G[t] * sum_{k=1..t} S[k] r[k] / G[k],

two running window aggregates instead of a row loop. Every quantity is
linear in the stake fraction, so the windows run once per treasury at a
100% stake and every row is unfolded over the scenarios afterwards: window
work does not grow with the number of scenarios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from coffer.operators.calendar import fill_months

ACCRUAL_COLUMNS = ["account_id", "scenario_id", "day", "assets", "apr_daily", "staked_usd",
                   "simple_interest_daily", "simple_interest_accumulated", "compound_balance",
                   "total_compound_interest", "compound_return", "staking_revenue"]


def _by_day():
    return Window.partitionBy("account_id").orderBy("day")


def _running():
    return _by_day().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def accrual_days(sheet: DataFrame, rates: DataFrame) -> DataFrame:
    """Balance-sheet days with valued assets and a daily rate: account_id, day, assets, apr_daily."""
    day_rates = rates.select("day", "apr_daily")
    return (sheet.where(F.col("assets").isNotNull())
            .select("account_id", "day", "assets")
            .join(day_rates, "day"))


def unit_stake_accruals(days: DataFrame) -> DataFrame:
    """Per-treasury accruals for staking all assets (fraction 1).

    Adds: prev_assets (assets of the previous accrual day), unit_simple_acc
    (running sum of assets * rate), unit_interest (compound interest I) and
    prev_unit_interest.
    """
    first = F.row_number().over(_by_day()) == 1
    compound_rate = F.when(first, F.lit(0.0)).otherwise(F.col("apr_daily"))
    return (days
            .withColumn("_rc", compound_rate)
            .withColumns({"_g": F.product(1 + F.col("_rc")).over(_running()),
                          "prev_assets": F.lag("assets").over(_by_day()),
                          "unit_simple_acc": F.sum(F.col("assets") * F.col("apr_daily")).over(_running())})
            .withColumn("unit_interest",
                        F.col("_g") * F.sum(F.col("assets") * F.col("_rc") / F.col("_g")).over(_running()))
            .withColumn("prev_unit_interest", F.lag("unit_interest").over(_by_day()))
            .drop("_rc", "_g"))


def expand_scenarios(unit: DataFrame, scenarios: DataFrame) -> DataFrame:
    """One copy of every row per scenario, with scenario_id and stake_percent.

    The scenarios become one array, a subquery that every row unfolds in
    place: the plan is the same for any number of them, and needs no join.
    """
    grid = scenarios.select(F.struct("scenario_id", "stake_percent").alias("s")).agg(F.collect_list("s")).scalar()
    return unit.withColumn("_grid", grid).select(*unit.columns, F.inline("_grid"))


def _share(col: str):
    """``col`` scaled by the scenario's stake share (col * stake_percent / 100)."""
    return F.col(col) * F.col("stake_percent") / 100


def staking_accruals_from_days(days: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Accruals for every scenario from accrual days. Columns as ``ACCRUAL_COLUMNS`` plus
    principal_flow."""
    unit = unit_stake_accruals(days)
    expanded = expand_scenarios(unit, scenarios)
    interest = _share("unit_interest")
    prev_interest = F.coalesce(_share("prev_unit_interest"), interest)
    return (expanded
            .withColumns({"staked_usd": _share("assets"),
                          "total_compound_interest": interest,
                          "simple_interest_accumulated": _share("unit_simple_acc"),
                          "staking_revenue": interest - prev_interest,
                          "_prev_staked": F.coalesce(_share("prev_assets"), F.lit(0.0))})
            .withColumns({"simple_interest_daily": F.col("staked_usd") * F.col("apr_daily"),
                          "compound_balance": F.col("staked_usd") + F.col("total_compound_interest"),
                          "compound_return": F.try_divide(F.col("total_compound_interest"), F.col("staked_usd")),
                          "principal_flow": F.col("staked_usd") - F.col("_prev_staked")})
            .select(*ACCRUAL_COLUMNS, "principal_flow"))


def staking_accruals(sheet: DataFrame, rates: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Daily simple and compound yield for every treasury and scenario (with principal_flow)."""
    return staking_accruals_from_days(accrual_days(sheet, rates), scenarios)


def staked_scenarios(accruals: DataFrame) -> DataFrame:
    return accruals.select("account_id", "scenario_id", "day", "assets", "apr_daily", "staked_usd")


def simple_interest(accruals: DataFrame) -> DataFrame:
    return accruals.select("account_id", "scenario_id", "day", "simple_interest_daily",
                           "simple_interest_accumulated")


def principal_flows(accruals: DataFrame) -> DataFrame:
    return accruals.select("account_id", "scenario_id", "day", "principal_flow")


def compound_interest(accruals: DataFrame) -> DataFrame:
    return accruals.select("account_id", "scenario_id", "day", "compound_balance",
                           "total_compound_interest", "compound_return")


def staking_revenue_daily(accruals: DataFrame) -> DataFrame:
    return accruals.select("account_id", "scenario_id", "day", "staking_revenue")


def pro_forma_assets(accruals: DataFrame) -> DataFrame:
    """Assets plus only that day's yield, per method."""
    return accruals.select(
        "account_id", "scenario_id", "day", "assets",
        (F.col("assets") + F.col("simple_interest_daily")).alias("simulated_assets_simple_interest"),
        (F.col("assets") + F.col("staking_revenue")).alias("simulated_assets_compound_interest"))


def staking_kpis(accruals: DataFrame) -> DataFrame:
    """Headline figures per treasury and scenario: accrual days, total compound yield,
    final accumulated simple interest and final compound return."""
    return (accruals.groupBy("account_id", "scenario_id")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.sum("staking_revenue").alias("cumulative_compound_interest"),
                 F.max_by("simple_interest_accumulated", "day").alias("final_simple_interest"),
                 F.max_by("compound_return", "day").alias("final_compound_return")))


def scenario_sensitivity(accruals: DataFrame, scenario: DataFrame) -> DataFrame:
    """USD of compound yield per percentage point of stake, from the accruals of one scenario; NULL without a stake.

    ``scenario`` is its row (scenario_id, stake_percent).

    Columns: account_id, yield_per_point_usd.
    """
    yields = accruals.groupBy("account_id", "scenario_id").agg(F.sum("staking_revenue").alias("total"))
    return yields.join(scenario, "scenario_id").select(
        "account_id", F.try_divide("total", F.col("stake_percent").cast("double")).alias("yield_per_point_usd"))


def stake_liquidity_check(month_ends: DataFrame, costs: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Whether the assets left unstaked would have paid each month's expenses, per treasury and scenario.

    ``month_ends`` holds assets per account and month, ``costs`` the expenses
    in USD. A month is checked when the month before it ended with known
    assets; it is short when its cost exceeds their unstaked part. Income
    received during the month and staking yield do not count. Columns:
    account_id, scenario_id, n_months, n_short, max_shortfall_usd (0 if none),
    max_shortfall_month (the earliest if tied).
    """
    months = (month_ends
              .withColumn("_held", F.lag("assets").over(Window.partitionBy("account_id").orderBy("month")))
              .where(F.col("_held").isNotNull())
              .join(costs, ["account_id", "month"], "left")
              .select("account_id", "month", "_held", F.coalesce("cost", F.lit(0.0)).alias("cost")))
    missing = F.col("cost") - F.col("_held") * (1 - F.col("stake_percent") / 100)
    worst = F.min(F.when(F.col("_missing") > 0, F.struct((-F.col("_missing")).alias("usd"), "month")))
    return (expand_scenarios(months, scenarios).withColumn("_missing", missing)
            .groupBy("account_id", "scenario_id")
            .agg(F.count(F.lit(1)).alias("n_months"), F.count_if(F.col("_missing") > 0).alias("n_short"),
                 worst.alias("_worst"))
            .select("account_id", "scenario_id", "n_months", "n_short",
                    F.coalesce(-F.col("_worst.usd"), F.lit(0.0)).alias("max_shortfall_usd"),
                    F.col("_worst.month").alias("max_shortfall_month")))


def monthly_yield(accruals: DataFrame) -> DataFrame:
    """Monthly sums of simple and compound yield per treasury and scenario, by month end,
    on a gap-free calendar from the first to the last accrual month (empty months 0)."""
    keys = ["account_id", "scenario_id"]
    sums = (accruals.groupBy(*keys, F.last_day("day").alias("month"))
            .agg(F.sum("simple_interest_daily").alias("simple_interest"),
                 F.sum("staking_revenue").alias("staking_revenue")))
    return fill_months(sums, keys, ["simple_interest", "staking_revenue"])
