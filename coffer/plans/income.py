"""Monthly income statement of every treasury.

Revenue is driven by inflows: every value transfer a treasury receives is
revenue, split into auction revenue (decoded sale amounts of the same month)
and the rest, which may be negative. Auctions in a month without inflow do
not appear. Expenses are negated decoded amounts. Revenue and expenses are
combined with a full outer join on (account, month), keeping expense-only
months with their own month key. USD figures use the month's mean price of
the treasury's symbol; a missing price leaves USD revenue NULL and USD
expenses 0.

Months are labelled by their first day here; the resampled statement used
beside staking yield is labelled by month end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, Window

from coffer.functions.calendar import month_start, utc_date
from coffer.functions.hexwords import to_coins
from coffer.operators.calendar import fill_months
from coffer.operators.ranking import top_n_per_group
from coffer.plans.ledger import matched_events, treasury_inflows
from coffer.plans.prices import monthly_price
from coffer.sources.registry import matching_keys

STATEMENT_COLUMNS = ["account_id", "month", "total_revenue_eth", "auction_revenue_eth",
                     "non_auction_revenue_eth", "total_revenue_usd", "auction_revenue_usd",
                     "non_auction_revenue_usd", "expenses_eth", "expenses_usd", "net_income_eth",
                     "net_income_usd"]

USD_COLUMNS = ["total_revenue_usd", "auction_revenue_usd", "expenses_usd", "net_income_usd"]


def monthly_auction_revenue(sales: DataFrame) -> DataFrame:
    """Coins raised per treasury and month. Columns: account_id, month, auction_revenue_eth, n_sales."""
    return (sales.groupBy("account_id", month_start("day").alias("month"))
            .agg(F.sum("amount_coins").alias("auction_revenue_eth"), F.count(F.lit(1)).alias("n_sales")))


def monthly_inflows(inflows: DataFrame) -> DataFrame:
    """Coins received per treasury and month. Columns: account_id, month, inflow_eth, n_transfers."""
    return (inflows.groupBy("account_id", "month")
            .agg(F.sum("value").alias("inflow_eth"), F.count(F.lit(1)).alias("n_transfers")))


def monthly_expenses(expenses: DataFrame) -> DataFrame:
    """Coins paid out per treasury and month, negated. Columns: account_id, month, expenses_eth."""
    return (expenses.groupBy("account_id", "month")
            .agg((-F.sum("amount_coins")).alias("expenses_eth")))


def monthly_costs(expenses_m: DataFrame, treasuries: DataFrame, prices: DataFrame) -> DataFrame:
    """Each month's expenses in USD, as a positive ``cost``; NULL without an amount or a price."""
    return _priced(expenses_m, treasuries, prices).select(
        "account_id", "month", (-F.col("expenses_eth") * F.col("avg_price")).alias("cost"))


def cash_runway_monthly(month_ends: DataFrame, expenses_m: DataFrame, treasuries: DataFrame, prices: DataFrame,
                        n: int = 3) -> DataFrame:
    """Months of average expenses that each month-end's assets would cover.

    The average is over the month and the n - 1 calendar months before it, as
    far as the account has them in ``month_ends``; a month without expenses or
    price costs 0. Columns: account_id, month, assets, avg_expenses_usd,
    runway_months (NULL without assets or expenses).
    """
    costs = monthly_costs(expenses_m, treasuries, prices)
    recent = (Window.partitionBy("account_id").orderBy(F.year("month") * 12 + F.month("month"))
              .rangeBetween(1 - n, Window.currentRow))
    return (month_ends.select("account_id", "month", "assets").join(costs, ["account_id", "month"], "left")
            .withColumn("avg_expenses_usd", F.avg(F.coalesce("cost", F.lit(0.0))).over(recent))
            .select("account_id", "month", "assets", "avg_expenses_usd",
                    F.try_divide("assets", "avg_expenses_usd").alias("runway_months")))


def _symbol_prices(treasuries: DataFrame, prices: DataFrame) -> DataFrame:
    """Each treasury's monthly price, as (account_id, month, avg_price), small enough to broadcast."""
    return monthly_price(prices)


def _account_symbols(treasuries: DataFrame) -> DataFrame:
    return matching_keys(treasuries).select("account_id", "symbol")


def _revenue(inflows_m: DataFrame, auctions_m: DataFrame) -> DataFrame:
    return (inflows_m.join(auctions_m.select("account_id", "month", "auction_revenue_eth"),
                           ["account_id", "month"], "left")
            .select("account_id", "month", F.col("inflow_eth").alias("total_revenue_eth"), "auction_revenue_eth",
                    (F.col("inflow_eth") - F.coalesce(F.col("auction_revenue_eth"), F.lit(0.0)))
                    .alias("non_auction_revenue_eth"),
                    F.lit(True).alias("_has_inflow")))


def _priced(df: DataFrame, treasuries: DataFrame, prices: DataFrame) -> DataFrame:
    return (df.join(_account_symbols(treasuries), "account_id")
            .join(_symbol_prices(treasuries, prices), ["symbol", "month"], "left"))


def _revenue_usd(p) -> dict:
    return {
        "total_revenue_usd": F.col("total_revenue_eth") * p,
        "auction_revenue_usd": F.when(F.col("_has_inflow"),
                                      F.coalesce(F.col("auction_revenue_eth"), F.lit(0.0)) * p),
        "non_auction_revenue_usd": F.col("non_auction_revenue_eth") * p,
    }


def attributed_revenue(inflows: DataFrame, sales: DataFrame, treasuries: DataFrame,
                       prices: DataFrame) -> DataFrame:
    """Monthly inflows split into auction and other revenue, in coins and USD."""
    rev = _priced(_revenue(monthly_inflows(inflows), monthly_auction_revenue(sales)), treasuries, prices)
    return rev.withColumns(_revenue_usd(F.col("avg_price"))).select(*STATEMENT_COLUMNS[:8])


def event_months(sales: DataFrame, expenses: DataFrame) -> DataFrame:
    """Auction revenue and expenses per treasury and month from decoded sale and expense rows.

    Columns: account_id, month, auction_revenue_eth, n_sales, expenses_eth, n_expenses.
    """
    auctions = monthly_auction_revenue(sales)
    paid = (expenses.groupBy("account_id", "month")
            .agg((-F.sum("amount_coins")).alias("expenses_eth"), F.count(F.lit(1)).alias("n_expenses")))
    return (auctions.join(paid, ["account_id", "month"], "full")
            .select("account_id", "month", "auction_revenue_eth",
                    F.coalesce(F.col("n_sales"), F.lit(0)).alias("n_sales"), "expenses_eth",
                    F.coalesce(F.col("n_expenses"), F.lit(0)).alias("n_expenses")))


def event_months_from_matched(events: DataFrame) -> DataFrame:
    """The same figures as ``event_months`` in one aggregate over matched sale and expense logs.

    Sales and expenses come from one scan and one shuffle of the log table;
    conditional sums split them by kind.
    """
    sale = F.col("kind") == "sale"
    amount = to_coins(F.col("amount_raw"))
    return (events.withColumns({"month": month_start(utc_date("block_timestamp")), "_coins": amount})
            .groupBy("account_id", "month")
            .agg(F.sum(F.when(sale, F.col("_coins"))).alias("auction_revenue_eth"),
                 F.count(F.when(sale, F.lit(1))).alias("n_sales"),
                 (-F.sum(F.when(~sale, F.col("_coins")))).alias("expenses_eth"),
                 F.count(F.when(~sale, F.lit(1))).alias("n_expenses")))


def statement_from_months(inflows_m: DataFrame, events_m: DataFrame, treasuries: DataFrame,
                          prices: DataFrame) -> DataFrame:
    """The income statement from monthly inflows and monthly event figures.

    A month appears when it has an inflow or at least one expense event;
    months with auction sales only are dropped.
    """
    combined = (inflows_m.withColumn("_has_inflow", F.lit(True))
                .join(events_m, ["account_id", "month"], "full")
                .where(F.col("_has_inflow").isNotNull() | (F.col("n_expenses") > 0))
                .select("account_id", "month",
                        F.col("inflow_eth").alias("total_revenue_eth"),
                        F.when(F.col("_has_inflow"), F.col("auction_revenue_eth")).alias("auction_revenue_eth"),
                        (F.col("inflow_eth") - F.coalesce(F.col("auction_revenue_eth"), F.lit(0.0)))
                        .alias("non_auction_revenue_eth"),
                        "_has_inflow", "expenses_eth"))
    p = F.col("avg_price")
    exp_usd = F.coalesce(F.col("expenses_eth") * p, F.lit(0.0))
    return (_priced(combined, treasuries, prices)
            .withColumns(_revenue_usd(p))
            .withColumns({"expenses_eth": F.coalesce(F.col("expenses_eth"), F.lit(0.0)),
                          "expenses_usd": exp_usd})
            .withColumns({"net_income_eth": F.coalesce(F.col("total_revenue_eth"), F.lit(0.0)) + F.col("expenses_eth"),
                          "net_income_usd": F.coalesce(F.col("total_revenue_usd"), F.lit(0.0)) + F.col("expenses_usd")})
            .select(*STATEMENT_COLUMNS))


def income_statement(inflows: DataFrame, sales: DataFrame, expenses: DataFrame, treasuries: DataFrame,
                     prices: DataFrame) -> DataFrame:
    """Monthly income statement from matched inflows, decoded sales and decoded expenses."""
    return statement_from_months(monthly_inflows(inflows), event_months(sales, expenses), treasuries, prices)


def monthly_income_statement(traces: DataFrame, logs: DataFrame, treasuries: DataFrame,
                             prices: DataFrame) -> DataFrame:
    """The income statement of every treasury from raw transfers, logs and prices.

    The log table is scanned once for both sales and expenses.
    """
    events_m = event_months_from_matched(matched_events(logs, treasuries))
    return statement_from_months(monthly_inflows(treasury_inflows(traces, treasuries)), events_m,
                                 treasuries, prices)


def _lines(facts: DataFrame, revenue: Column, expenses: Column) -> DataFrame:
    """Ledger rows as (account_id, month, revenue, expenses, late); late ones were loaded after their month."""
    month = month_start(utc_date("block_timestamp"))
    return facts.select("account_id", month.alias("month"), revenue.alias("revenue"), expenses.alias("expenses"),
                        (month_start(utc_date("_inserted_timestamp")) > month).alias("late"))


def income_restatements(traces: DataFrame, logs: DataFrame, treasuries: DataFrame, prices: DataFrame) -> DataFrame:
    """How much ledger rows loaded after their month had ended changed that month's income.

    One row per month of the income statement. Its net income less the late
    amounts is what the statement said without the late rows. Late events that
    could not be decoded are counted, with no amount. Columns: account_id,
    month, net_income_eth, n_late, late_revenue_eth, late_expenses_eth,
    late_net_income_usd (0 without a price).
    """
    loaded = "_inserted_timestamp"
    received = _lines(treasury_inflows(traces, treasuries, also=[loaded]), F.col("value"), F.lit(0.0))
    paid = _lines(matched_events(logs, treasuries, also=[loaded]).where("kind = 'expense'"),
                        F.lit(0.0), -to_coins(F.col("amount_raw")))
    late_sum = lambda col: F.coalesce(F.sum(F.when(F.col("late"), F.col(col))), F.lit(0.0))
    months = (received.unionByName(paid).groupBy("account_id", "month")
              .agg((F.coalesce(F.sum("revenue"), F.lit(0.0)) + F.coalesce(F.sum("expenses"), F.lit(0.0))).alias("net_income_eth"),
                   F.count_if("late").alias("n_late"),
                   late_sum("revenue").alias("late_revenue_eth"), late_sum("expenses").alias("late_expenses_eth")))
    late_usd = (F.col("late_revenue_eth") + F.col("late_expenses_eth")) * F.col("avg_price")
    return (_priced(months, treasuries, prices)
            .select(*months.columns, F.coalesce(late_usd, F.lit(0.0)).alias("late_net_income_usd")))


def latest_statement_periods(statement: DataFrame, n: int = 12) -> DataFrame:
    """The newest ``n`` months of each treasury's statement, numbered by recency from 1."""
    ranked = top_n_per_group(statement, ["account_id"], [F.col("month").desc()], n, rank_col="recency")
    return ranked.select("account_id", "month", F.col("recency").cast("int").alias("recency"),
                         "net_income_eth", "net_income_usd")


def payload_quality_report(events: DataFrame) -> DataFrame:
    """Per treasury, month and kind ('sale' or 'expense') of ``matched_events``: events, undecodable events and their share."""
    decoded = F.col("amount_raw").isNotNull() & ((F.col("kind") == "expense") | F.col("unit_id").isNotNull())
    return (events.groupBy("account_id", month_start(utc_date("block_timestamp")).alias("month"), "kind")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count(F.when(~decoded, F.lit(1))).alias("n_failed"))
            .withColumn("failed_share", F.col("n_failed") / F.col("n_events")))


def monthly_income_resampled(statement: DataFrame) -> DataFrame:
    """USD statement on a gap-free monthly calendar per treasury, labelled by month end.

    Months between a treasury's first and last statement month without a row
    give 0; NULL values read as 0.
    """
    return fill_months(statement, ["account_id"], list(USD_COLUMNS))
