"""Reconciliation of recorded balances with the transfers that should explain them.

A treasury's recorded balance should move by what it receives minus what it
sends. Per treasury and calendar day with a balance change, a transfer or an
expense event, this compares the change of the closing balance with the
transfers of the day; what is left over is unexplained. Large unexplained
amounts point at transfers or balance changes that are missing. Decoded
expenses stand beside the coins sent: expenses above them point at payloads
that were decoded wrongly, expenses far below at payments without an event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from coffer.functions.calendar import utc_date
from coffer.plans.balance_sheet import closing_balances
from coffer.plans.ledger import decode_expenses
from coffer.plans.prices import day_after
from coffer.sources.registry import matching_keys

#: Calls that can carry coins; delegated and static calls only repeat the value of their caller.
MOVING_TYPES = ("CALL", "CREATE", "SELFDESTRUCT")


def coins_moved(traces: DataFrame, treasuries: DataFrame, until) -> DataFrame:
    """Coins received and sent per treasury and day before ``until``, by transfers that succeeded.

    Columns: account_id, day, inflow_coins, outflow_coins. Both directions
    come from one scan, and copies of a transfer count once.
    """
    sides = F.array(F.struct(F.col("to_address").alias("address"), F.lit(True).alias("incoming")),
                    F.struct(F.col("from_address").alias("address"), F.lit(False).alias("incoming")))
    keys = matching_keys(treasuries).select("account_id", F.col("treasury_address").alias("address"))
    moved = (traces.where((F.col("block_timestamp") < F.lit(until)) & (F.col("tx_status") == "SUCCESS")
                          & F.col("trace_type").isin(*MOVING_TYPES))
             .select("tx_hash", "trace_index", "block_timestamp", "value", F.explode(sides).alias("side"))
             .select("*", "side.*").join(keys, "address")
             .dropDuplicates(["account_id", "tx_hash", "trace_index", "incoming"]))
    total = lambda side: F.coalesce(F.sum(F.when(side, F.col("value"))), F.lit(0.0))
    return (moved.groupBy("account_id", utc_date("block_timestamp").alias("day"))
            .agg(total(F.col("incoming")).alias("inflow_coins"), total(~F.col("incoming")).alias("outflow_coins")))


def balance_reconciliation(treasuries: DataFrame, balances: DataFrame, logs: DataFrame, traces: DataFrame,
                           as_of) -> DataFrame:
    """Daily balance change against the coins received and sent, from the start date to ``as_of``.

    Columns: account_id, day, closing_bal (NULL without a change that day),
    balance_change (closing balance minus the previous closing balance on or
    after the start date; 0 on days without a change, NULL on the first
    change), inflow_coins, outflow_coins, expense_coins (0 when none) and
    unexplained_coins = balance_change - inflow_coins + outflow_coins.
    """
    until = day_after(as_of)
    closing = closing_balances(balances, treasuries, until).select("account_id", "day", "closing_bal")
    expenses = (decode_expenses(logs, treasuries, until)
                .groupBy("account_id", "day").agg(F.sum("amount_coins").alias("expense_coins")))
    starts = matching_keys(treasuries).select("account_id", "start_date")
    days = (closing.join(coins_moved(traces, treasuries, until), ["account_id", "day"], "full")
            .join(expenses, ["account_id", "day"], "full")
            .join(starts, "account_id")
            .where((F.col("day") >= F.col("start_date")) & (F.col("day") <= F.lit(as_of)))
            .fillna(0.0, ["inflow_coins", "outflow_coins", "expense_coins"]))
    earlier = (Window.partitionBy("account_id").orderBy("day")
               .rowsBetween(Window.unboundedPreceding, -1))
    prev = F.last("closing_bal", ignorenulls=True).over(earlier)
    change = F.when(F.col("closing_bal").isNull(), F.lit(0.0)).otherwise(F.col("closing_bal") - prev)
    return (days.withColumn("balance_change", change)
            .select("account_id", "day", "closing_bal", "balance_change", "inflow_coins", "outflow_coins", "expense_coins",
                    (F.col("balance_change") - F.col("inflow_coins") + F.col("outflow_coins"))
                    .alias("unexplained_coins")))
