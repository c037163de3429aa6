"""Coins moving into and out of treasuries: their value, who sent them and where those senders got their coins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from coffer.functions.calendar import month_start, utc_date
from coffer.plans.prices import last_tick, monthly_price, price_ticks_by_day
from coffer.sources.registry import matching_keys
from coffer.workspace import stored


def treasury_transfers(traces: DataFrame, treasuries: DataFrame) -> DataFrame:
    """Every transfer into ('in') or out of ('out') a treasury, whatever its status, type or value.

    One from a treasury to itself gives both rows; copies of a transfer count
    once. Both directions come from one scan. Columns: account_id, symbol,
    auction_address, tx_hash, trace_index, direction, block_timestamp,
    block_number, counterparty, to_itself, value, tx_status.
    """
    sides = F.array(
        F.struct(F.col("to_address").alias("address"), F.lit("in").alias("direction"), F.col("from_address").alias("counterparty")),
        F.struct(F.col("from_address").alias("address"), F.lit("out").alias("direction"), F.col("to_address").alias("counterparty")))
    keys = matching_keys(treasuries).select("account_id", "symbol", "auction_address", F.col("treasury_address").alias("address"))
    return (traces.select("tx_hash", "trace_index", "block_timestamp", "block_number", "value", "tx_status", F.inline(sides))
            .join(keys, "address")
            .withColumn("to_itself", F.col("address").eqNullSafe(F.col("counterparty")))
            .dropDuplicates(["account_id", "tx_hash", "trace_index", "direction"])
            .select("account_id", "symbol", "auction_address", "tx_hash", "trace_index", "direction", "block_timestamp",
                    "block_number", "counterparty", "to_itself", "value", "tx_status"))


def value_transfers(transfers: DataFrame, prices: DataFrame) -> DataFrame:
    """``transfers`` with the last price known at their time: price_hour, price and value_usd, all NULL before the first one.

    An as-of join in the form of a plain one: by symbol and day, each day
    holding its own ticks and the last one before it.
    """
    ticks = price_ticks_by_day(prices)
    last_days = ticks.groupBy("symbol").agg(F.max("day").alias("_last_day"))
    return (transfers.join(last_days, "symbol", "left")
            .withColumn("day", F.least(utc_date("block_timestamp"), F.col("_last_day")))
            .join(ticks, ["symbol", "day"], "left")
            .withColumn("_tick", last_tick(F.col("ticks"), F.col("block_timestamp")))
            .withColumns({"price_hour": F.col("_tick.hour"), "price": F.col("_tick.price")})
            .withColumn("value_usd", F.col("value") * F.col("price"))
            .drop("_last_day", "day", "ticks", "_tick"))


def funding_sources(transfers: DataFrame, prices: DataFrame) -> DataFrame:
    """Who funded each treasury: its transfers in by sending address.

    USD amounts use the month's mean price; months without one are left out
    (NULL if none is left). Transfers are summed by month first, so a busy
    sender is reduced before the shuffle. Columns: account_id, from_address,
    is_auction, n_transfers, amount_eth, amount_usd, first_day, last_day.
    """
    day = utc_date("block_timestamp")
    months = (transfers.where("direction = 'in'")
              .withColumn("is_auction", F.coalesce(F.col("counterparty") == F.col("auction_address"), F.lit(False)))
              .groupBy("account_id", "symbol", F.col("counterparty").alias("from_address"), "is_auction", month_start(day).alias("month"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("eth"), F.min(day).alias("first"), F.max(day).alias("last")))
    return (months.join(monthly_price(prices), ["symbol", "month"], "left")
            .groupBy("account_id", "from_address", "is_auction")
            .agg(F.sum("n").alias("n_transfers"), F.sum("eth").alias("amount_eth"),
                 F.sum(F.col("eth") * F.col("avg_price")).alias("amount_usd"),
                 F.min("first").alias("first_day"), F.max("last").alias("last_day")))


def address_origins(traces: DataFrame) -> DataFrame:
    """Where every address that ever received its first payment traces back to: address, origin, steps.

    An address whose first payment came in descends from that payment's
    sender; all others are their own origin and are not listed. First payments
    only lead back in time, so there are no cycles. Each round looks up the
    ancestor of every ancestor, which doubles the steps taken: the rounds grow
    with the logarithm of the longest chain. Every round is stored.
    """
    paid = traces.where((F.col("tx_status") == "SUCCESS") & (F.col("value") > 0) & (F.col("from_address") != F.col("to_address")))
    # Ordered by time, block, transaction and place in it; only the first payment of an address survives the partial aggregate.
    payment = F.struct("block_timestamp", "block_number", "tx_hash", "trace_index", "from_address")
    first = (paid.select(payment.alias("payment"), F.explode(F.array("from_address", "to_address")).alias("address"))
             .groupBy("address").agg(F.min("payment").alias("payment")))
    links = stored(first.where(F.col("payment.from_address") != F.col("address"))
                   .select("address", F.col("payment.from_address").alias("origin"), F.lit(1).alias("steps")), "origins")
    while True:
        ancestors = links.select(F.col("address").alias("origin"), F.col("origin").alias("_further"), F.col("steps").alias("_more"))
        joined = links.join(ancestors, "origin", "left").select(
            "address", F.coalesce("_further", "origin").alias("origin"), (F.col("steps") + F.coalesce("_more", F.lit(0))).alias("steps"),
            F.col("_further").isNotNull().alias("moved"))
        links = stored(joined, "origins")
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")


def funding_origins(transfers: DataFrame, traces: DataFrame) -> DataFrame:
    """Where each treasury's funding came from, any number of payments back.

    Transfers in are summed by sender before the senders are traced. Columns:
    account_id, origin, n_funders, n_transfers, amount_eth, share (of all coins
    received, NULL if that is 0) and max_steps.
    """
    funders = (transfers.where("direction = 'in'").groupBy("account_id", F.col("counterparty").alias("address"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("eth")))
    by_origin = (funders.join(address_origins(traces), "address", "left")
                 .groupBy("account_id", F.coalesce("origin", "address").alias("origin"))
                 .agg(F.count("address").alias("n_funders"), F.sum("n").alias("n_transfers"), F.sum("eth").alias("amount_eth"),
                      F.max(F.coalesce("steps", F.lit(0))).alias("max_steps")))
    total = F.sum("amount_eth").over(Window.partitionBy("account_id"))
    return by_origin.select("account_id", "origin", "n_funders", "n_transfers", "amount_eth",
                            F.try_divide("amount_eth", total).alias("share"), "max_steps")
