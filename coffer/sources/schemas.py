"""Declared schemas of the raw input tables.

Every reader applies one of these instead of inferring types, so a file with
a missing or mistyped column fails at read time and only the named columns are
scanned.
"""

from pyspark.sql import types as T

TREASURIES = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("treasury_address", T.StringType()),
    T.StructField("auction_address", T.StringType()),
    T.StructField("sale_topic", T.StringType()),
    T.StructField("expense_topic", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("start_date", T.DateType()),
])

EVENT_LOGS = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("block_timestamp", T.TimestampType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("event_index", T.IntegerType()),
    T.StructField("contract_address", T.StringType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("data", T.StringType()),
    T.StructField("_inserted_timestamp", T.TimestampType()),
])

COIN_BALANCES = T.StructType([
    T.StructField("balance_change_id", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_timestamp", T.TimestampType()),
    T.StructField("user_address", T.StringType()),
    T.StructField("prev_bal", T.DoubleType()),
    T.StructField("current_bal", T.DoubleType()),
    T.StructField("_inserted_timestamp", T.TimestampType()),
])

VALUE_TRACES = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("block_timestamp", T.TimestampType()),
    T.StructField("tx_hash", T.StringType()),
    T.StructField("trace_index", T.IntegerType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("tx_status", T.StringType()),
    T.StructField("trace_type", T.StringType()),
    T.StructField("_inserted_timestamp", T.TimestampType()),
])

HOURLY_PRICES = T.StructType([
    T.StructField("hour", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("token_address", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

RATE_ROW = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("apr_instant", T.DoubleType()),
])

RATE_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("result", T.StructType([
        T.StructField("rows", T.ArrayType(RATE_ROW)),
    ])),
    T.StructField("error", T.StructType([
        T.StructField("message", T.StringType()),
    ])),
])

STAKE_SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.IntegerType()),
    T.StructField("stake_percent", T.IntegerType()),
])

TABLES = {
    "treasuries": TREASURIES,
    "event_logs": EVENT_LOGS,
    "coin_balances": COIN_BALANCES,
    "value_traces": VALUE_TRACES,
    "hourly_prices": HOURLY_PRICES,
    "rate_replies": RATE_REPLIES,
    "stake_scenarios": STAKE_SCENARIOS,
}
