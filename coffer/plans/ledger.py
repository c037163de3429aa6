"""Matching fact rows to treasuries and decoding contract events.

The registry side of every match is small: Spark broadcasts it as long as its
size allows, so the fact tables (event logs are the largest input, and one
flagship contract can emit a large share of them) need no shuffle for the
match. Repeated deliveries are removed after the match, on the narrow
projection of the few matching rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from coffer.functions.calendar import month_start, utc_date
from coffer.functions.hexwords import decode_uint, hex_word, is_hex_word, to_coins
from coffer.sources.registry import matching_keys

SALE_UNIT_WORD = 0
SALE_AMOUNT_WORD = 2
EXPENSE_AMOUNT_WORD = 7


def _before(df: DataFrame, col: str, until: dt.datetime | None) -> DataFrame:
    """Keep rows strictly before ``until`` (a literal the Parquet scan can use)."""
    return df if until is None else df.where(F.col(col) < F.lit(until))


def event_keys(treasuries: DataFrame) -> DataFrame:
    """Registry rows as (account_id, kind, _addr, _topic) for the two event kinds.

    A sale is emitted by the auction contract with the sale signature, an
    expense by the treasury itself with the expense signature.
    """
    keys = matching_keys(treasuries)
    sales = keys.select("account_id", F.lit("sale").alias("kind"), F.col("auction_address").alias("_addr"),
                        F.col("sale_topic").alias("_topic"))
    expenses = keys.select("account_id", F.lit("expense").alias("kind"), F.col("treasury_address").alias("_addr"),
                           F.col("expense_topic").alias("_topic"))
    return sales.unionByName(expenses).where(F.col("_addr").isNotNull())


def matched_events(logs: DataFrame, treasuries: DataFrame, until: dt.datetime | None = None,
                   keep_copies: bool = False, also: Sequence[str | Column] = ()) -> DataFrame:
    """Decoded sale and expense logs of every treasury, one row per (account, kind, log).

    One broadcast join matches both kinds, so a statement needing sales and
    expenses scans the log table once. Payloads are decoded before copies
    are removed (copies are identical), so only the narrow decoded fields,
    never the payload text, cross the shuffle. Copies are removed by event
    key, which spreads even the busiest treasury and day over transaction
    hashes, with copies collapsing map-side. Columns: account_id, kind,
    tx_hash, event_index, block_timestamp, unit_id (sales only), amount_raw.
    ``keep_copies`` leaves repeated logs in and so needs no shuffle, for uses
    that copies cannot change. ``also`` names further columns to take from
    the logs.
    """
    keys = event_keys(treasuries)
    logs = _before(logs, "block_timestamp", until)
    cond = (F.col("contract_address") == F.col("_addr")) & (F.get(F.col("topics"), 0) == F.col("_topic"))
    sale = F.col("kind") == "sale"
    unit_word = hex_word("data", SALE_UNIT_WORD)
    amount_word = F.when(sale, hex_word("data", SALE_AMOUNT_WORD)).otherwise(hex_word("data", EXPENSE_AMOUNT_WORD))
    events = (logs.join(keys, cond)
            .select("account_id", "kind", "tx_hash", "event_index", "block_timestamp",
                    F.when(sale & is_hex_word(unit_word), F.lower(unit_word)).alias("unit_id"),
                    decode_uint(amount_word).alias("amount_raw"), *also))
    return events if keep_copies else events.dropDuplicates(["account_id", "kind", "tx_hash", "event_index"])


def decode_sales(logs: DataFrame, treasuries: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    """Typed auction sales of every treasury.

    A sale is a log of the treasury's auction contract whose first topic is
    its sale signature. Word 0 is the unit id (lower-cased hex), word 2 the
    amount in 10^-18 coins. Undecodable fields are NULL and ``decode_ok`` is
    false. Columns: account_id, tx_hash, event_index, block_timestamp, day,
    unit_id, amount_raw, amount_coins, decode_ok.
    """
    return sales_from_events(matched_events(logs, treasuries, until))


def sales_from_events(events: DataFrame) -> DataFrame:
    """The sale rows of ``matched_events`` output, typed as in ``decode_sales``."""
    return (events.where(F.col("kind") == "sale")
            .select("account_id", "tx_hash", "event_index", "block_timestamp",
                    utc_date("block_timestamp").alias("day"), "unit_id", "amount_raw")
            .withColumn("amount_coins", to_coins(F.col("amount_raw")))
            .withColumn("decode_ok", F.col("unit_id").isNotNull() & F.col("amount_raw").isNotNull()))


def decode_expenses(logs: DataFrame, treasuries: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    """Typed expenses of every treasury.

    An expense is a log of the treasury's own address whose first topic is
    its expense signature; word 7 is the amount in 10^-18 coins. Columns:
    account_id, tx_hash, event_index, block_timestamp, day, month,
    amount_raw, amount_coins, decode_ok.
    """
    return (matched_events(logs, treasuries, until).where(F.col("kind") == "expense")
            .select("account_id", "tx_hash", "event_index", "block_timestamp",
                    utc_date("block_timestamp").alias("day"), "amount_raw")
            .withColumn("month", month_start("day"))
            .withColumn("amount_coins", to_coins(F.col("amount_raw")))
            .withColumn("decode_ok", F.col("amount_raw").isNotNull())
            .select("account_id", "tx_hash", "event_index", "block_timestamp", "day", "month",
                    "amount_raw", "amount_coins", "decode_ok"))


def treasury_inflows(traces: DataFrame, treasuries: DataFrame, until: dt.datetime | None = None,
                     also: Sequence[str] = ()) -> DataFrame:
    """Every value transfer received by a treasury, whatever its status or type.

    Columns: account_id, tx_hash, trace_index, block_timestamp, day, month,
    value, tx_status, trace_type, and those of the transfers named by ``also``.
    """
    keys = (matching_keys(treasuries)
                              .select("account_id", F.col("treasury_address").alias("to_address")))
    traces = _before(traces, "block_timestamp", until)
    return (traces.join(keys, "to_address")
            .select("account_id", "tx_hash", "trace_index", "block_timestamp", "value",
                    "tx_status", "trace_type", *also)
            .dropDuplicates(["account_id", "tx_hash", "trace_index"])
            .withColumn("day", utc_date("block_timestamp"))
            .withColumn("month", month_start("day"))
            .select("account_id", "tx_hash", "trace_index", "block_timestamp", "day", "month",
                    "value", "tx_status", "trace_type", *also))


def treasury_balance_changes(balances: DataFrame, treasuries: DataFrame,
                             until: dt.datetime | None = None) -> DataFrame:
    """Balance changes of treasury addresses, one per change id, with their UTC day.

    Columns: account_id, balance_change_id, block_number, block_timestamp, day, current_bal.
    """
    keys = (matching_keys(treasuries)
                              .select("account_id", F.col("treasury_address").alias("user_address")))
    balances = _before(balances, "block_timestamp", until)
    return (balances.join(keys, "user_address")
            .select("account_id", "balance_change_id", "block_number", "block_timestamp", "current_bal")
            .withColumn("day", utc_date("block_timestamp")))
