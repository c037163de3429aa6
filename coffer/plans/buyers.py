"""Who buys units: owners, returning buyers, and auctions that nobody registered.

Each report first reduces the sales to one row per unit, buyer and month, or
contract, in partial aggregates, so that the busiest auction is reduced before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from coffer.functions.calendar import month_start, utc_date
from coffer.functions.hexwords import decode_uint, hex_word, is_hex_word, to_coins
from coffer.plans.ledger import SALE_AMOUNT_WORD, SALE_UNIT_WORD, matched_events
from coffer.sources.registry import matching_keys

BUYER_WORD = 1
ADDRESS_DIGITS = 40


def purchases(logs: DataFrame, treasuries: DataFrame) -> DataFrame:
    """The auction sales of every treasury with their buyer's address (NULL if it cannot be decoded).

    Columns: account_id, tx_hash, event_index, block_timestamp, block_number,
    unit_id, amount_coins, buyer.
    """
    word = hex_word("data", BUYER_WORD)
    buyer = F.when(is_hex_word(word), F.concat(F.lit("0x"), F.lower(F.right(word, F.lit(ADDRESS_DIGITS)))))
    return (matched_events(logs, treasuries, also=["block_number", buyer.alias("buyer")]).where("kind = 'sale'")
            .select("account_id", "tx_hash", "event_index", "block_timestamp", "block_number", "unit_id",
                    to_coins(F.col("amount_raw")).alias("amount_coins"), "buyer"))


def unit_cap_table(sales: DataFrame) -> DataFrame:
    """Who owns each treasury's units: the buyer in a unit's latest sale, or 'unknown'.

    Columns: account_id, owner, units, unit_share (of all units of the
    treasury), paid_coins (in those latest sales; NULL if no amount decoded).
    """
    latest = F.max_by(F.struct("buyer", "amount_coins"),
                      F.struct("block_timestamp", "block_number", "event_index", "tx_hash"))
    units = sales.where("unit_id IS NOT NULL").groupBy("account_id", "unit_id").agg(latest.alias("sale"))
    owners = (units.groupBy("account_id", F.coalesce("sale.buyer", F.lit("unknown")).alias("owner"))
              .agg(F.count(F.lit(1)).alias("units"), F.sum("sale.amount_coins").alias("paid_coins")))
    # A join, not a window: one treasury may have most of the owners.
    totals = owners.groupBy("account_id").agg(F.sum("units").alias("all_units"))
    return owners.join(totals, "account_id").select(
        "account_id", "owner", "units", (F.col("units") / F.col("all_units")).alias("unit_share"), "paid_coins")


def buyer_retention(sales: DataFrame) -> DataFrame:
    """How many buyers come back to each auction, by the month of their first purchase there.

    Sales without a readable buyer are left out. Columns: account_id,
    cohort_month, month, cohort_size, n_buyers, amount_coins.
    """
    first = F.min("month").over(Window.partitionBy("account_id", "buyer"))
    months = (sales.where("buyer IS NOT NULL")
              .groupBy("account_id", "buyer", month_start(utc_date("block_timestamp")).alias("month"))
              .agg(F.sum("amount_coins").alias("amount_coins"))
              .withColumn("cohort_month", first)
              .groupBy("account_id", "cohort_month", "month")
              .agg(F.count(F.lit(1)).alias("n_buyers"), F.sum("amount_coins").alias("amount_coins")))
    # Everyone in a cohort bought in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("n_buyers")))
    return (months.withColumn("cohort_size", size.over(Window.partitionBy("account_id", "cohort_month")))
            .select("account_id", "cohort_month", "month", "cohort_size", "n_buyers", "amount_coins"))


def unregistered_auctions(logs: DataFrame, treasuries: DataFrame) -> DataFrame:
    """Contracts that emit a registered sale signature but are no registered auction.

    Columns: contract_address, n_sales (undecodable ones included), n_units,
    revenue_coins (NULL if no amount decoded), first_day, last_day.
    """
    keys = matching_keys(treasuries)
    unit = hex_word("data", SALE_UNIT_WORD)
    return (logs.withColumn("sale_topic", F.get("topics", F.lit(0)))
            .join(keys.select("sale_topic"), "sale_topic", "left_semi")
            .join(keys.select(F.col("auction_address").alias("contract_address")), "contract_address", "left_anti")
            .select("contract_address", "tx_hash", "event_index", utc_date("block_timestamp").alias("day"),
                    F.when(is_hex_word(unit), F.lower(unit)).alias("unit_id"),
                    to_coins(decode_uint(hex_word("data", SALE_AMOUNT_WORD))).alias("amount_coins"))
            .dropDuplicates(["contract_address", "tx_hash", "event_index"])
            .groupBy("contract_address")
            .agg(F.count(F.lit(1)).alias("n_sales"), F.count_distinct("unit_id").alias("n_units"),
                 F.sum("amount_coins").alias("revenue_coins"), F.min("day").alias("first_day"), F.max("day").alias("last_day")))
