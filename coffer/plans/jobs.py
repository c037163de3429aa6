"""One entry point per report: ``job(spark, data_dir, ...) -> DataFrame``.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``.
Report-date parameters (``as_of``) default to the last day covered by the
price feed, the last day on which USD figures can be valued. Jobs that store
tables write them under the shared folder named by ``spark.checkpoint.dir``
(see ``coffer.workspace``) and return the stored result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from coffer.operators.gaps import gap_days
from coffer.plans import annual as ann
from coffer.plans import approx as apx
from coffer.plans import balance_sheet as bs
from coffer.plans import buyers as buy
from coffer.plans import forecast as fc
from coffer.plans import gains as gn
from coffer.plans import income as inc
from coffer.plans import levels as lv
from coffer.plans import proforma as pf
from coffer.plans import reconciliation as rec
from coffer.plans import returns as ret
from coffer.plans import staking as stk
from coffer.plans import transfers as tr
from coffer.sources import ingest as ing
from coffer.sources import rates as rt
from coffer.sources import registry as reg
from coffer.streaming import rate_table
from coffer.workspace import all_or_nothing, fresh_dir, stored
from coffer.plans import ledger
from coffer.plans import prices as px
from coffer.sources import tables as tb


def _as_of(spark: SparkSession, data_dir: str, as_of):
    return px.resolve_as_of(tb.read_hourly_prices(spark, data_dir), as_of)


# --- calendar, prices and balances -------------------------------------------------------

def treasury_date_spine(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each treasury's statement calendar: account_id, day."""
    as_of = _as_of(spark, data_dir, as_of)
    return bs.statement_spine(tb.read_treasuries(spark, data_dir), as_of).select("account_id", "day")


def daily_price(spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """Mean USD price per symbol and UTC day, for all symbols or those given."""
    prices = tb.read_hourly_prices(spark, data_dir)
    return px.daily_price(prices if symbols is None else px.filter_symbol(prices, symbols))


def monthly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean USD price per symbol and UTC month."""
    return px.monthly_price(tb.read_hourly_prices(spark, data_dir))


def price_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without a usable price within each symbol's priced range."""
    return px.price_gap_days(tb.read_hourly_prices(spark, data_dir))


def closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing balance of each treasury on every day its balance changed."""
    return bs.closing_balances(tb.read_coin_balances(spark, data_dir), tb.read_treasuries(spark, data_dir))


def filled_daily_balances(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Closing balances carried forward over each treasury's calendar."""
    as_of = _as_of(spark, data_dir, as_of)
    return bs.filled_daily_balances(tb.read_treasuries(spark, data_dir),
                                    tb.read_coin_balances(spark, data_dir), as_of)


def daily_assets(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """USD value of each treasury's coin holdings per calendar day."""
    as_of = _as_of(spark, data_dir, as_of)
    return bs.daily_assets(tb.read_treasuries(spark, data_dir), tb.read_coin_balances(spark, data_dir),
                           tb.read_hourly_prices(spark, data_dir), as_of)


# --- auction sales ---------------------------------------------------------------------------

def decode_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed auction sales of every treasury."""
    return ledger.decode_sales(tb.read_event_logs(spark, data_dir), tb.read_treasuries(spark, data_dir))


def decode_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed expenses of every treasury."""
    return ledger.decode_expenses(tb.read_event_logs(spark, data_dir), tb.read_treasuries(spark, data_dir))


def treasury_inflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value transfer received by a treasury."""
    return ledger.treasury_inflows(tb.read_value_traces(spark, data_dir), tb.read_treasuries(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale value and distinct units per treasury and day."""
    return bs.daily_sales(decode_sales(spark, data_dir))


def unit_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units each treasury's auction sold more than once."""
    return bs.unit_resales(decode_sales(spark, data_dir))


def unit_cap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who owns each treasury's units, with their share of all units and the price paid."""
    return buy.unit_cap_table(buy.purchases(tb.read_event_logs(spark, data_dir), tb.read_treasuries(spark, data_dir)))


def buyer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many buyers come back to each treasury's auction, by month of first purchase."""
    return buy.buyer_retention(buy.purchases(tb.read_event_logs(spark, data_dir), tb.read_treasuries(spark, data_dir)))


def unregistered_auctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts that sell units as registered auctions do but are missing from the registry."""
    return buy.unregistered_auctions(tb.read_event_logs(spark, data_dir), tb.read_treasuries(spark, data_dir))


def rolling_unit_price(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Thirty-day rolling mean price per unit sold, per calendar day."""
    as_of = _as_of(spark, data_dir, as_of)
    return bs.rolling_unit_price(tb.read_treasuries(spark, data_dir), tb.read_event_logs(spark, data_dir), as_of)


def cumulative_units(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Running total of units sold per calendar day."""
    as_of = _as_of(spark, data_dir, as_of)
    return bs.cumulative_units(tb.read_treasuries(spark, data_dir), tb.read_event_logs(spark, data_dir), as_of)


def market_cap_daily(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Daily USD unit price and market capitalisation."""
    as_of = _as_of(spark, data_dir, as_of)
    return bs.market_cap_daily(tb.read_treasuries(spark, data_dir), tb.read_event_logs(spark, data_dir),
                               tb.read_hourly_prices(spark, data_dir), as_of)


# --- balance sheet ---------------------------------------------------------------------------

def balance_sheet_frame(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The daily balance sheet as a lazy frame (unordered)."""
    return bs.daily_balance_sheet(tb.read_treasuries(spark, data_dir), tb.read_coin_balances(spark, data_dir),
                                  tb.read_event_logs(spark, data_dir), tb.read_hourly_prices(spark, data_dir),
                                  as_of)


def daily_balance_sheet(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Write and return the daily balance sheet of every treasury, newest day first within each account.

    The sheet's windows already place each account in one partition, so the
    order is a sort within partitions: no extra shuffle or sampling pass.
    """
    sheet = balance_sheet_frame(spark, data_dir, as_of).sortWithinPartitions("account_id", F.col("day").desc())
    return stored(sheet, "daily-balance-sheet")


def monthly_balance_sheet(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Month-end balance sheet of every treasury."""
    return bs.monthly_balance_sheet(balance_sheet_frame(spark, data_dir, as_of))


def asset_change_attribution(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each month's change in USD assets, split into the coin's price and coins moving."""
    return bs.asset_change_attribution(filled_daily_balances(spark, data_dir, as_of), tb.read_treasuries(spark, data_dir),
                                       tb.read_hourly_prices(spark, data_dir))


def ecosystem_daily_totals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Total USD assets and market cap across all treasuries per day."""
    return bs.ecosystem_daily_totals(balance_sheet_frame(spark, data_dir, as_of))


def top_treasuries_by_assets(spark: SparkSession, data_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """The k treasuries holding the most USD assets on each day."""
    return bs.top_treasuries_by_assets(daily_assets(spark, data_dir, as_of), k)


# --- income statement ------------------------------------------------------------------------

def monthly_auction_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coins raised by each treasury's auction per month."""
    return inc.monthly_auction_revenue(decode_sales(spark, data_dir))


def monthly_inflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coins received by each treasury per month."""
    return inc.monthly_inflows(treasury_inflows(spark, data_dir))


def monthly_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coins paid out by each treasury per month (negative)."""
    return inc.monthly_expenses(decode_expenses(spark, data_dir))


def cash_runway_monthly(spark: SparkSession, data_dir: str, as_of=None, n: int = 3) -> DataFrame:
    """Months of recent average expenses that each treasury's month-end assets would cover."""
    return inc.cash_runway_monthly(bs.month_end_assets(daily_assets(spark, data_dir, as_of)), monthly_expenses(spark, data_dir),
                                   tb.read_treasuries(spark, data_dir), tb.read_hourly_prices(spark, data_dir), n)


def attributed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly inflows split into auction and other revenue."""
    return inc.attributed_revenue(treasury_inflows(spark, data_dir), decode_sales(spark, data_dir),
                                  tb.read_treasuries(spark, data_dir), tb.read_hourly_prices(spark, data_dir))


def income_statement_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly income statement as a lazy frame (unordered)."""
    return inc.monthly_income_statement(tb.read_value_traces(spark, data_dir), tb.read_event_logs(spark, data_dir),
                                        tb.read_treasuries(spark, data_dir), tb.read_hourly_prices(spark, data_dir))


def monthly_income_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the monthly income statement of every treasury, newest month first within each account."""
    statement = (income_statement_frame(spark, data_dir).repartition("account_id")
                 .sortWithinPartitions("account_id", F.col("month").desc()))
    return stored(statement, "monthly-income-statement")


def income_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much ledger rows loaded after a month had ended changed that month's income."""
    return inc.income_restatements(tb.read_value_traces(spark, data_dir), tb.read_event_logs(spark, data_dir),
                                   tb.read_treasuries(spark, data_dir), tb.read_hourly_prices(spark, data_dir))


def latest_statement_periods(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """The newest n months of each treasury's income statement."""
    return inc.latest_statement_periods(income_statement_frame(spark, data_dir), n)


def payload_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale and expense events per treasury and month, and how many failed to decode."""
    return inc.payload_quality_report(ledger.matched_events(tb.read_event_logs(spark, data_dir), tb.read_treasuries(spark, data_dir)))


def monthly_income_resampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD income statement on a gap-free month-end calendar."""
    return inc.monthly_income_resampled(income_statement_frame(spark, data_dir))


# --- staking rates ---------------------------------------------------------------------------

def ingest_rate_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rate table from the saved replies and return it: one observation per instant, the newest reply winning."""
    out_dir = fresh_dir(spark, "staking-rates")
    rate_table.upsert_replies(tb.read_rate_replies(spark, data_dir), out_dir)
    return rate_table.read_rates(spark, out_dir)


def daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One staking rate per UTC day with its decimal and daily forms."""
    observations, _ = rt.ingest_rate_replies(tb.read_rate_replies(spark, data_dir))
    return rt.daily_rates(observations)


def rate_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without any staking-rate observation within the rate series."""
    return gap_days(daily_rates(spark, data_dir).select("day"), [])


# --- staking accruals ------------------------------------------------------------------------

def accruals_frame(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Staking accruals of every treasury and scenario as a lazy frame."""
    return stk.staking_accruals(balance_sheet_frame(spark, data_dir, as_of), daily_rates(spark, data_dir),
                                tb.read_stake_scenarios(spark, data_dir))


def staked_scenarios(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """USD amount staked per accrual day and scenario."""
    return stk.staked_scenarios(accruals_frame(spark, data_dir, as_of))


def simple_interest(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Daily and accumulated simple interest per treasury and scenario."""
    return stk.simple_interest(accruals_frame(spark, data_dir, as_of))


def principal_flows(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Day-to-day change of the staked principal."""
    return stk.principal_flows(accruals_frame(spark, data_dir, as_of))


def compound_interest(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Compounded balance, accrued interest and return."""
    return stk.compound_interest(accruals_frame(spark, data_dir, as_of))


def staking_revenue_daily(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each accrual day's compound staking revenue."""
    return stk.staking_revenue_daily(accruals_frame(spark, data_dir, as_of))


def staking_accruals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Write and return the daily simple and compound yield for every treasury and scenario."""
    return stored(accruals_frame(spark, data_dir, as_of).select(*stk.ACCRUAL_COLUMNS), "staking-accruals")


def pro_forma_assets(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Daily assets with that day's yield added, per method."""
    return stk.pro_forma_assets(accruals_frame(spark, data_dir, as_of))


def staking_kpis(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Headline staking figures per treasury and scenario."""
    return stk.staking_kpis(accruals_frame(spark, data_dir, as_of))


def stake_liquidity_check(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Whether the assets left unstaked would have paid each month's expenses, per treasury and scenario."""
    costs = inc.monthly_costs(monthly_expenses(spark, data_dir), tb.read_treasuries(spark, data_dir),
                              tb.read_hourly_prices(spark, data_dir))
    return stk.stake_liquidity_check(bs.month_end_assets(daily_assets(spark, data_dir, as_of)), costs,
                                     tb.read_stake_scenarios(spark, data_dir))


def scenario_sensitivity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """USD of compound yield that one more percentage point of stake brings each treasury."""
    # Yield is proportional to the stake, so the scenario with the largest one speaks for all.
    largest = tb.read_stake_scenarios(spark, data_dir).orderBy(F.col("stake_percent").desc(), "scenario_id").limit(1)
    return stk.scenario_sensitivity(stk.staking_accruals(
        balance_sheet_frame(spark, data_dir, as_of), daily_rates(spark, data_dir), largest), largest)


def monthly_yield(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly simple and compound yield by month end."""
    return stk.monthly_yield(accruals_frame(spark, data_dir, as_of))


# --- pro-forma statements and revenue analysis -----------------------------------------------

def pro_forma_frame(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The pro-forma income statement as a lazy frame."""
    return pf.pro_forma_income(monthly_income_resampled(spark, data_dir), monthly_yield(spark, data_dir, as_of))


def pro_forma_income(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly income statement with staking yield added, per scenario and method."""
    return pro_forma_frame(spark, data_dir, as_of)


def net_income_uplift(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How much staking would have raised each month's net income."""
    return pf.net_income_uplift(pro_forma_frame(spark, data_dir, as_of))


def revenue_sources_monthly(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly auction, staking and other income per treasury and scenario."""
    return pf.revenue_sources_monthly(pro_forma_frame(spark, data_dir, as_of))


def staking_beats_auctions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Months in which staking revenue would have exceeded auction revenue."""
    return pf.staking_beats_auctions(revenue_sources_monthly(spark, data_dir, as_of))


def revenue_totals(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Lifetime USD totals by source per treasury and scenario."""
    return pf.revenue_totals(revenue_sources_monthly(spark, data_dir, as_of))


def revenue_share(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Auction and staking shares of their combined lifetime total."""
    return pf.revenue_share(revenue_totals(spark, data_dir, as_of))


def describe_revenue(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Summary statistics of monthly auction and staking revenue."""
    return pf.describe_revenue(pro_forma_frame(spark, data_dir, as_of))


def auction_revenue_histogram(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Twenty-bin histogram of monthly auction revenue."""
    return pf.auction_revenue_histogram(pro_forma_frame(spark, data_dir, as_of))


def max_excluded_mean(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Largest monthly compound percent change and the mean of the other months."""
    return pf.max_excluded_mean(net_income_uplift(spark, data_dir, as_of))


def uplift_outlier_replaced(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Monthly compound percent change with the maximum months replaced."""
    return pf.uplift_outlier_replaced(net_income_uplift(spark, data_dir, as_of))


# --- the whole run ---------------------------------------------------------------------------

def run_staking_analysis(spark: SparkSession, data_dir: str, out_dir: str, as_of=None) -> str:
    """Run every stage for all treasuries and scenarios, writing each stage's table.

    All inputs are opened with their declared schemas before anything is
    written, so a missing or mistyped one stops the run at once. The tables
    are written beside ``out_dir``, which must not exist yet, and moved there
    when all are finished: an input that turns out unreadable later stops the
    run with an error and leaves nothing behind.
    Each stage is written and read back, which cuts the lineage: a lost
    executor recomputes at most one stage. A ``_COMPLETE`` marker is written
    last, for storage that moves folders file by file. Returns the path of the
    headline table.
    """
    treasuries = tb.read_treasuries(spark, data_dir)
    balances = tb.read_coin_balances(spark, data_dir)
    logs = tb.read_event_logs(spark, data_dir)
    traces = tb.read_value_traces(spark, data_dir)
    prices = tb.read_hourly_prices(spark, data_dir)
    replies = tb.read_rate_replies(spark, data_dir)
    scenarios = tb.read_stake_scenarios(spark, data_dir)
    for table in (treasuries, balances, logs, traces, prices, replies, scenarios):
        table.limit(1).collect()
    as_of = px.resolve_as_of(prices, as_of)

    with all_or_nothing(spark, out_dir) as folder:
        def store(df: DataFrame, name: str) -> DataFrame:
            path = f"{folder}/{name}"
            df.write.parquet(path)
            return spark.read.parquet(path)

        # The log table is the largest input: match it once for both statements.
        events = store(ledger.matched_events(logs, treasuries), "matched_events")
        sheet = store(bs.daily_balance_sheet(treasuries, balances, logs, prices, as_of, events)
                      .sortWithinPartitions("account_id", F.col("day").desc()),
                      "daily_balance_sheet")
        inflows_m = inc.monthly_inflows(ledger.treasury_inflows(traces, treasuries))
        statement = store(inc.statement_from_months(inflows_m, inc.event_months_from_matched(events), treasuries, prices)
                          .repartition("account_id").sortWithinPartitions("account_id", F.col("month").desc()),
                          "monthly_income_statement")
        observations, _ = rt.ingest_rate_replies(replies)
        rates = store(rt.daily_rates(observations), "daily_rates")
        accruals = store(stk.staking_accruals(sheet, rates, scenarios).select(*stk.ACCRUAL_COLUMNS),
                         "staking_accruals")
        store(stk.pro_forma_assets(accruals), "pro_forma_assets")
        pro_forma = store(pf.pro_forma_income(inc.monthly_income_resampled(statement), stk.monthly_yield(accruals)),
                          "pro_forma_income")
        uplift = store(pf.net_income_uplift(pro_forma), "net_income_uplift")
        store(pf.describe_revenue(pro_forma), "describe_revenue")
        store(pf.auction_revenue_histogram(pro_forma), "auction_revenue_histogram")
        store(pf.uplift_outlier_replaced(uplift), "uplift_outlier_replaced")
        totals = pf.revenue_totals(pf.revenue_sources_monthly(pro_forma))
        store(pf.staking_analysis(stk.staking_kpis(accruals), totals, pf.revenue_share(totals)), "staking_analysis")
    spark.createDataFrame([(str(as_of),)], "as_of string").write.json(f"{out_dir}/_COMPLETE")
    return f"{out_dir}/staking_analysis"


def staking_analysis(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The whole run into a fresh folder under the shared folder; returns the headline rows."""
    path = run_staking_analysis(spark, data_dir, fresh_dir(spark, "staking_analysis"), as_of)
    return spark.read.parquet(path)


# --- transfers, gains and returns ---------------------------------------------------------

def _transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.treasury_transfers(tb.read_value_traces(spark, data_dir), tb.read_treasuries(spark, data_dir))


def valued_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coin transfer into or out of a treasury at the last USD price known when it happened."""
    return tr.value_transfers(_transfers(spark, data_dir), tb.read_hourly_prices(spark, data_dir)).select(
        "account_id", "tx_hash", "trace_index", "direction", "block_timestamp", "counterparty", "value", "tx_status",
        "price_hour", "price", "value_usd")


def funding_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which addresses funded each treasury, and whether that was its own auction."""
    return tr.funding_sources(_transfers(spark, data_dir), tb.read_hourly_prices(spark, data_dir))


def funding_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each treasury's funding came from, any number of payments back."""
    return tr.funding_origins(_transfers(spark, data_dir), tb.read_value_traces(spark, data_dir))


def realised_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain or loss on the coins each treasury sent, first in, first out; also writes which receipts they came from."""
    valued = tr.value_transfers(_transfers(spark, data_dir), tb.read_hourly_prices(spark, data_dir))
    line = stored(gn.places_in_line(valued), "coin-line")
    return gn.realised_gains(line, stored(gn.match_lots(line), "matched-lots"))


def money_weighted_return(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Yearly return on each treasury's holdings, weighted by how much it held when."""
    return ret.money_weighted_return(filled_daily_balances(spark, data_dir, as_of), tb.read_treasuries(spark, data_dir),
                                     daily_price(spark, data_dir))


def net_income_forecast(spark: SparkSession, data_dir: str, as_of=None, months: int = 12) -> DataFrame:
    """Net income of each treasury in the coming months, without staking and under every scenario, with ranges."""
    as_of = _as_of(spark, data_dir, as_of)
    return fc.net_income_forecast(monthly_income_resampled(spark, data_dir), monthly_yield(spark, data_dir, as_of),
                                  tb.read_stake_scenarios(spark, data_dir), tb.read_treasuries(spark, data_dir),
                                  tb.read_hourly_prices(spark, data_dir), as_of, months)


def annual_accounts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Yearly accounts of every treasury, with totals per coin and over all treasuries."""
    return ann.annual_accounts(daily_assets(spark, data_dir, as_of), income_statement_frame(spark, data_dir),
                               realised_gains(spark, data_dir), tb.read_treasuries(spark, data_dir))


def holding_level_shifts(spark: SparkSession, data_dir: str, as_of=None, share: float = 0.05) -> DataFrame:
    """Periods in which each treasury's coin holdings kept a steady level."""
    return lv.holding_level_shifts(filled_daily_balances(spark, data_dir, as_of), share)


def suspicious_prices(spark: SparkSession, data_dir: str, hours: int = 12, k: float = 8) -> DataFrame:
    """Price ticks that stand far from their neighbours, and how much they move their day's mean price."""
    return px.suspicious_prices(tb.read_hourly_prices(spark, data_dir), hours, k)


# --- reconciliation ------------------------------------------------------------------------

def balance_reconciliation(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Daily balance change of each treasury against the coins it received and sent."""
    as_of = _as_of(spark, data_dir, as_of)
    return rec.balance_reconciliation(tb.read_treasuries(spark, data_dir), tb.read_coin_balances(spark, data_dir),
                                      tb.read_event_logs(spark, data_dir), tb.read_value_traces(spark, data_dir),
                                      as_of)


# --- estimates for very busy treasuries ------------------------------------------------------

def approx_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct units sold per treasury and day."""
    events = ledger.matched_events(tb.read_event_logs(spark, data_dir), tb.read_treasuries(spark, data_dir), keep_copies=True)
    return apx.approx_daily_units(ledger.sales_from_events(events))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of monthly auction revenue across treasuries."""
    return apx.approx_revenue_quantiles(income_statement_frame(spark, data_dir))


# --- registry and ingestion ------------------------------------------------------------------

def register_treasuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the registry, quarantine malformed entries and write both; returns the registry."""
    out = fresh_dir(spark, "registry")
    path = reg.write_registry(tb.read_treasuries(spark, data_dir), out)
    return spark.read.parquet(path).select(*reg.REGISTRY_COLUMNS)


def _ingested(spark: SparkSession, path: str, columns) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


EVENT_LOG_COLUMNS = ["block_number", "block_timestamp", "tx_hash", "event_index", "contract_address", "topics",
                     "data", "_inserted_timestamp", "day", "payload_ok"]
VALUE_TRACE_COLUMNS = ["block_number", "block_timestamp", "tx_hash", "trace_index", "from_address", "to_address",
                       "value", "tx_status", "trace_type", "_inserted_timestamp", "day"]
COIN_BALANCE_COLUMNS = ["balance_change_id", "block_number", "block_timestamp", "user_address", "prev_bal",
                        "current_bal", "_inserted_timestamp", "day"]
HOURLY_PRICE_COLUMNS = ["hour", "symbol", "token_address", "price", "day"]


def ingest_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean event table: one row per (tx_hash, event_index), payloads flagged."""
    path = ing.ingest_event_logs(spark, tb.read_event_logs(spark, data_dir), fresh_dir(spark, "ingest"))
    return _ingested(spark, path, EVENT_LOG_COLUMNS)


def ingest_value_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transfer table: one row per (tx_hash, trace_index)."""
    path = ing.ingest_value_traces(spark, tb.read_value_traces(spark, data_dir), fresh_dir(spark, "ingest"))
    return _ingested(spark, path, VALUE_TRACE_COLUMNS)


def ingest_coin_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean balance-change table: one row per balance_change_id."""
    path = ing.ingest_coin_balances(spark, tb.read_coin_balances(spark, data_dir), fresh_dir(spark, "ingest"))
    return _ingested(spark, path, COIN_BALANCE_COLUMNS)


def ingest_hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean price table of usable ticks."""
    path = ing.ingest_hourly_prices(spark, tb.read_hourly_prices(spark, data_dir), fresh_dir(spark, "ingest"))
    return _ingested(spark, path, HOURLY_PRICE_COLUMNS)
