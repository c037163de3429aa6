"""Daily balance sheet of every treasury.

The statement calendar (one row per treasury and day from its start date to
the report date) is generated per treasury. Facts are first reduced to one
row per treasury and day (closing balance, sale value, distinct units), then
left-joined onto the calendar, and every running or rolling figure is a
window partitioned by treasury and ordered by day. After the reduction a
window partition holds one row per calendar day, however busy the treasury,
so the windows stay small even for the busiest treasury.

Semantics kept on purpose:

* balances and sales before the start date are ignored (no opening balance);
* the rolling unit price is a mean of daily price-per-unit ratios over the
  30 calendar rows ending at the day, not volume-weighted;
* cumulative units add daily distinct counts, so a unit sold on two days
  counts twice;
* USD figures are products of coin figures and that day's mean price, and
  only then carried forward, so they freeze when either factor is missing;
* equity is the negated market cap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from coffer.functions.calendar import month_start
from coffer.operators.calendar import date_spine
from coffer.operators.ranking import top_n_per_group
from coffer.plans.ledger import decode_sales, sales_from_events, treasury_balance_changes
from coffer.plans.prices import daily_price, day_after, resolve_as_of
from coffer.sources.registry import matching_keys

ROLLING_DAYS = 30

SHEET_COLUMNS = ["account_id", "day", "assets", "avg_price_last_30_days_usd", "cumulative_units",
                 "equity", "market_cap"]


def _by_day():
    return Window.partitionBy("account_id").orderBy("day")


def _running():
    return _by_day().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _spread(df: DataFrame) -> DataFrame:
    """Hash-partition a per-account frame by account over the session's shuffle partitions.

    The registry is small in bytes but each row explodes into one row per
    calendar day, so it is spread by account (with an explicit partition
    count, which adaptive execution keeps) before exploding: the calendar is
    generated by many tasks.
    """
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    n = int(setting) if str(setting).isdigit() else 200
    return df.repartition(n, "account_id")


def statement_spine(treasuries: DataFrame, as_of) -> DataFrame:
    """Each treasury's calendar: account_id, symbol, start_date, day."""
    accounts = matching_keys(treasuries).select("account_id", "symbol", "start_date")
    return date_spine(_spread(accounts), as_of)


def closing_balances(balances: DataFrame, treasuries: DataFrame, until=None) -> DataFrame:
    """Closing balance of each treasury on each day its balance changed.

    The day's last change is ordered by block time, then block number, then
    change id; ``max_by`` keeps it in a partial aggregate, so even the
    busiest treasury is reduced before the shuffle. Columns: account_id,
    day, closing_bal, n_changes.
    """
    last = F.max_by("current_bal", F.struct("block_timestamp", "block_number", "balance_change_id"))
    return (treasury_balance_changes(balances, treasuries, until)
            .groupBy("account_id", "day")
            .agg(last.alias("closing_bal"), F.count_distinct("balance_change_id").alias("n_changes")))


def daily_sales(sales: DataFrame) -> DataFrame:
    """Sale value and distinct units per treasury and day, from decoded sales.

    Columns: account_id, day, sale_value_coins (NULL if no amount decoded),
    unique_units.
    """
    return (sales.groupBy("account_id", "day")
            .agg(F.sum("amount_coins").alias("sale_value_coins"),
                 F.count_distinct("unit_id").alias("unique_units")))


def unit_resales(sales: DataFrame) -> DataFrame:
    """Units sold more than once by a treasury's auction.

    Cumulative units add daily distinct counts, so every resale counts
    again; this lists the units concerned with their number of sales, first
    and last sale day and first and last price in coins (sales ordered by
    block time, then transaction hash and event index). A partial aggregate
    per (account, unit), so a unit sold very often is reduced map-side.
    Columns: account_id, unit_id, n_sales, first_day, last_day,
    first_price_coins, last_price_coins.
    """
    order = F.struct("block_timestamp", "tx_hash", "event_index")
    return (sales.where(F.col("unit_id").isNotNull())
            .groupBy("account_id", "unit_id")
            .agg(F.count(F.lit(1)).alias("n_sales"),
                 F.min("day").alias("first_day"),
                 F.max("day").alias("last_day"),
                 F.min_by("amount_coins", order).alias("first_price_coins"),
                 F.max_by("amount_coins", order).alias("last_price_coins"))
            .where(F.col("n_sales") > 1))


def _with_balance(frame: DataFrame) -> DataFrame:
    return frame.withColumns({
        "balance": F.last("closing_bal", ignorenulls=True).over(_running()),
        "changed": F.col("closing_bal").isNotNull(),
    })


def _with_units(frame: DataFrame) -> DataFrame:
    units = F.coalesce(F.col("unique_units"), F.lit(0)).cast("long")
    value = F.when(F.col("_has_sales"), F.col("sale_value_coins")).otherwise(F.lit(0.0))
    rolling = _by_day().rowsBetween(1 - ROLLING_DAYS, Window.currentRow)
    return (frame.withColumns({"unique_units": units, "_ratio": F.try_divide(value, units)})
            .withColumns({"avg_price_last_30_days": F.avg("_ratio").over(rolling),
                          "cumulative_units": F.sum("unique_units").over(_running())}))


def _with_market_cap(frame: DataFrame) -> DataFrame:
    p = F.col("avg_price_last_30_days") * F.col("avg_price")
    m = p * F.col("cumulative_units")
    return (frame.withColumns({"_p": p, "_m": m})
            .withColumns({"avg_price_last_30_days_usd": F.last("_p", ignorenulls=True).over(_running()),
                          "market_cap": F.last("_m", ignorenulls=True).over(_running())})
            .withColumn("equity", -F.col("market_cap")))


def _closing_facts(balances, treasuries) -> DataFrame:
    # The calendar bounds the days: a treasury that starts after the report date has its first day.
    return closing_balances(balances, treasuries).select("account_id", "day", "closing_bal")


def _sales_facts(logs, treasuries, until, events=None) -> DataFrame:
    if events is None:
        sales = decode_sales(logs, treasuries, until)
    else:
        sales = sales_from_events(events.where(F.col("block_timestamp") < F.lit(until)))
    return (daily_sales(sales)
            .select("account_id", "day", "sale_value_coins", "unique_units", F.lit(True).alias("_has_sales")))


def _prices(prices: DataFrame) -> DataFrame:
    return daily_price(prices)


def _join_day(frame: DataFrame, facts: DataFrame) -> DataFrame:
    return frame.join(facts, ["account_id", "day"], "left")


def filled_daily_balances(treasuries: DataFrame, balances: DataFrame, as_of) -> DataFrame:
    """Closing balance carried forward over every calendar day since the start date.

    Columns: account_id, day, balance (NULL before the first change on or
    after the start date), changed.
    """
    frame = _join_day(statement_spine(treasuries, as_of), _closing_facts(balances, treasuries))
    return _with_balance(frame).select("account_id", "day", "balance", "changed")


def daily_assets(treasuries: DataFrame, balances: DataFrame, prices: DataFrame, as_of) -> DataFrame:
    """USD value of each treasury's coin balance per calendar day (that day's price only).

    Columns: account_id, day, assets.
    """
    frame = _join_day(statement_spine(treasuries, as_of), _closing_facts(balances, treasuries))
    frame = _with_balance(frame).join(_prices(prices), ["symbol", "day"], "left")
    return frame.select("account_id", "day", (F.col("balance") * F.col("avg_price")).alias("assets"))


def unit_sales_days(treasuries: DataFrame, logs: DataFrame, as_of) -> DataFrame:
    """Calendar days with units sold, rolling unit price and cumulative units.

    Columns: account_id, symbol, day, unique_units, avg_price_last_30_days,
    cumulative_units.
    """
    until = day_after(as_of)
    frame = _join_day(statement_spine(treasuries, as_of), _sales_facts(logs, treasuries, until))
    return _with_units(frame).select("account_id", "symbol", "day", "unique_units",
                                     "avg_price_last_30_days", "cumulative_units")


def rolling_unit_price(treasuries: DataFrame, logs: DataFrame, as_of) -> DataFrame:
    """Thirty-day rolling mean of the daily price per unit, in coins.

    Columns: account_id, day, unique_units, avg_price_last_30_days.
    """
    return unit_sales_days(treasuries, logs, as_of).select(
        "account_id", "day", "unique_units", "avg_price_last_30_days")


def cumulative_units(treasuries: DataFrame, logs: DataFrame, as_of) -> DataFrame:
    """Running total of units sold since the start date. Columns: account_id, day, cumulative_units."""
    return unit_sales_days(treasuries, logs, as_of).select("account_id", "day", "cumulative_units")


def market_cap_daily(treasuries: DataFrame, logs: DataFrame, prices: DataFrame, as_of) -> DataFrame:
    """Daily USD unit price and market cap, carried forward over gaps.

    Columns: account_id, day, avg_price_last_30_days_usd, cumulative_units,
    market_cap, equity.
    """
    frame = unit_sales_days(treasuries, logs, as_of).join(_prices(prices), ["symbol", "day"], "left")
    return _with_market_cap(frame).select("account_id", "day", "avg_price_last_30_days_usd",
                                          "cumulative_units", "market_cap", "equity")


def daily_balance_sheet(treasuries: DataFrame, balances: DataFrame, logs: DataFrame,
                        prices: DataFrame, as_of=None, events: DataFrame | None = None) -> DataFrame:
    """The daily balance sheet of every treasury.

    One row per calendar day of each treasury: assets, rolling unit price
    in USD, cumulative units, market cap and equity. Columns as
    ``SHEET_COLUMNS``. ``as_of`` defaults to the last priced day.
    ``events`` may hold already matched sale and expense logs (as from
    ``ledger.matched_events``) to use instead of matching ``logs`` again.
    """
    as_of = resolve_as_of(prices, as_of)
    until = day_after(as_of)
    frame = statement_spine(treasuries, as_of)
    frame = _join_day(frame, _closing_facts(balances, treasuries))
    frame = _join_day(frame, _sales_facts(logs, treasuries, until, events))
    frame = frame.join(_prices(prices), ["symbol", "day"], "left")
    frame = _with_market_cap(_with_units(_with_balance(frame)))
    return frame.select(*SHEET_COLUMNS[:2], (F.col("balance") * F.col("avg_price")).alias("assets"),
                        *SHEET_COLUMNS[3:])


def monthly_balance_sheet(sheet: DataFrame) -> DataFrame:
    """Month-end balance sheet: each account-month's latest calendar day.

    Columns: account_id, month (first day), day, assets,
    avg_price_last_30_days_usd, cumulative_units, market_cap, equity.
    """
    cols = ["assets", "avg_price_last_30_days_usd", "cumulative_units", "market_cap", "equity"]
    latest = F.max_by(F.struct("day", *cols), F.col("day"))
    return (sheet.groupBy("account_id", month_start("day").alias("month"))
            .agg(latest.alias("_e"))
            .select("account_id", "month", *[F.col(f"_e.{c}").alias(c) for c in ["day"] + cols]))


def month_end_assets(assets: DataFrame) -> DataFrame:
    """Assets on each account-month's latest calendar day, from daily assets. Columns: account_id, month, assets."""
    return (assets.groupBy("account_id", month_start("day").alias("month"))
            .agg(F.max_by("assets", "day").alias("assets")))


def asset_change_attribution(balances: DataFrame, treasuries: DataFrame, prices: DataFrame) -> DataFrame:
    """Each month's change in USD assets, split into the coin's price and coins moving.

    From the filled daily balances: the closing day of a month is compared
    with that of the month before. Coins held all month are valued at the
    change in price, coins that moved at the new price, so the two parts add
    up to the whole. A treasury's first month has no row; a missing balance
    or price on either day leaves all three amounts NULL. Columns:
    account_id, month, assets_change, price_effect, flow_effect.
    """
    closing = F.max_by(F.struct("day", "balance"), "day")
    before = Window.partitionBy("account_id").orderBy("month")
    ends = (balances.groupBy("account_id", month_start("day").alias("month")).agg(closing.alias("_end"))
            .select("account_id", "month", "_end.day", "_end.balance")
            .join(matching_keys(treasuries).select("account_id", "symbol"), "account_id")
            .join(daily_price(prices), ["symbol", "day"], "left")
            .withColumn("_last", F.lag(F.struct("balance", "avg_price")).over(before))
            .where(F.col("_last").isNotNull()))
    b0, p0, b1, p1 = F.col("_last.balance"), F.col("_last.avg_price"), F.col("balance"), F.col("avg_price")
    change = b1 * p1 - b0 * p0
    return ends.select("account_id", "month", change.alias("assets_change"),
                       F.when(change.isNotNull(), b0 * (p1 - p0)).alias("price_effect"),
                       F.when(change.isNotNull(), (b1 - b0) * p1).alias("flow_effect"))


def ecosystem_daily_totals(sheet: DataFrame) -> DataFrame:
    """Total USD assets and market cap across all treasuries per day.

    Columns: day, n_treasuries, n_valued, total_assets, total_market_cap.
    """
    return (sheet.groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_treasuries"),
                 F.count("assets").alias("n_valued"),
                 F.sum("assets").alias("total_assets"),
                 F.sum("market_cap").alias("total_market_cap")))


def top_treasuries_by_assets(assets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` treasuries with the most USD assets each day (ties: smaller id first).

    Columns: day, rank, account_id, assets.
    """
    valued = assets.where(F.col("assets").isNotNull())
    ranked = top_n_per_group(valued, ["day"], [F.col("assets").desc(), F.col("account_id").asc()], k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "account_id", "assets")
