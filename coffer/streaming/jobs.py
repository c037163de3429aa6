"""Streaming jobs: continuous sales decoding, daily sales, closing balances,
monthly inflows, the income statement, the staking-rate table and alerts for
silent treasuries.

Each ``start_*`` function starts a query and returns its handle. Result
tables are versioned (see ``coffer.streaming.store``); read them with
``store.read_current``. Sources are
folders of Parquet files read with the declared schemas; ``out_dir`` holds
the sink, its state tables and the query checkpoint. ``trigger`` takes the
keyword arguments of ``DataStreamWriter.trigger`` (default: process what is
available, then stop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from coffer.functions.calendar import month_start, utc_date
from coffer.plans import balance_sheet as bs
from coffer.plans import income as inc
from coffer.plans import ledger
from coffer.sources import schemas
from coffer.streaming import rate_table, silence, store

SALE_KEYS = ["account_id", "tx_hash", "event_index"]
TRACE_KEYS = ["account_id", "tx_hash", "trace_index"]
CHANGE_KEYS = ["account_id", "balance_change_id"]


def _read_stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _start(stream: DataFrame, handler, out_dir: str, name: str, trigger: dict | None) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", f"{out_dir}/_checkpoint")
              .queryName(name))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _sales_facts(logs: DataFrame, treasuries: DataFrame) -> DataFrame:
    return ledger.decode_sales(logs, treasuries).withColumn(store.MONTH, month_start("day"))


def start_decoded_sales(spark: SparkSession, logs_path: str, treasuries: DataFrame, out_dir: str,
                        trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Decode auction sales as logs arrive; each sale lands in ``out_dir/sales`` exactly once."""
    sink = f"{out_dir}/sales"

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append_unseen(batch.sparkSession, _sales_facts(batch, treasuries), sink, SALE_KEYS)

    return _start(_read_stream(spark, logs_path, schemas.EVENT_LOGS, max_files), handle, out_dir,
                  "decoded_sales", trigger)


def start_daily_sales(spark: SparkSession, logs_path: str, treasuries: DataFrame, out_dir: str,
                      trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Maintain ``out_dir/daily_sales`` (daily sale value and distinct units) as logs arrive."""
    state, sink = f"{out_dir}/_sales", f"{out_dir}/daily_sales"

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        months = store.append_unseen(session, _sales_facts(batch, treasuries), state, SALE_KEYS)
        if months:
            sales = store.read_months(session, state, months)
            store.write_version(session, bs.daily_sales(sales).withColumn(store.MONTH, month_start("day")), sink)

    return _start(_read_stream(spark, logs_path, schemas.EVENT_LOGS, max_files), handle, out_dir,
                  "daily_sales", trigger)


def start_closing_balances(spark: SparkSession, balances_path: str, treasuries: DataFrame, out_dir: str,
                           trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Maintain ``out_dir/closing_balances`` as balance changes arrive in any order.

    The closing row is chosen by block time, block number and change id
    over all stored changes of the day, never by arrival.
    """
    state, sink = f"{out_dir}/_changes", f"{out_dir}/closing_balances"

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        facts = ledger.treasury_balance_changes(batch, treasuries).withColumn(store.MONTH, month_start("day"))
        months = store.append_unseen(session, facts, state, CHANGE_KEYS)
        if months:
            changes = store.read_months(session, state, months)
            last = F.max_by("current_bal", F.struct("block_timestamp", "block_number", "balance_change_id"))
            closing = (changes.groupBy("account_id", "day")
                       .agg(last.alias("closing_bal"), F.count_distinct("balance_change_id").alias("n_changes"))
                       .withColumn(store.MONTH, month_start("day")))
            store.write_version(session, closing, sink)

    return _start(_read_stream(spark, balances_path, schemas.COIN_BALANCES, max_files), handle, out_dir,
                  "closing_balances", trigger)


def start_monthly_inflows(spark: SparkSession, traces_path: str, treasuries: DataFrame, out_dir: str,
                          trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Maintain ``out_dir/monthly_inflows`` as transfers arrive."""
    state, sink = f"{out_dir}/_inflows", f"{out_dir}/monthly_inflows"

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        months = store.append_unseen(session, ledger.treasury_inflows(batch, treasuries), state, TRACE_KEYS)
        if months:
            store.write_version(session, inc.monthly_inflows(store.read_months(session, state, months)), sink)

    return _start(_read_stream(spark, traces_path, schemas.VALUE_TRACES, max_files), handle, out_dir,
                  "monthly_inflows", trigger)


_ENVELOPE_NULLS = {
    "contract_address": "string", "topics": "array<string>", "data": "string",
    "to_address": "string", "value": "double", "tx_status": "string", "trace_type": "string",
}


def _envelope(df: DataFrame, kind: str, index_col: str, present: list[str]) -> DataFrame:
    cols = [F.lit(kind).alias("_source"), "block_timestamp", "tx_hash", F.col(index_col).alias("idx")]
    for name, dtype in _ENVELOPE_NULLS.items():
        cols.append(F.col(name) if name in present else F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def start_income_statement(spark: SparkSession, logs_path: str, traces_path: str, treasuries: DataFrame,
                           prices: DataFrame, out_dir: str, trigger: dict | None = None,
                           max_files: int | None = None) -> StreamingQuery:
    """Maintain ``out_dir/income_statement`` from streams of logs and transfers.

    Both streams are unioned into one query (a common envelope of columns),
    so a single writer owns the sink. Each batch appends its decoded sales,
    expenses and inflows to state tables and rewrites the statement of the
    months it touched; an expense-only month that gains an inflow is
    rewritten as a full row.
    """
    sales_state, exp_state, inflow_state = f"{out_dir}/_sales", f"{out_dir}/_expenses", f"{out_dir}/_inflows"
    sink = f"{out_dir}/income_statement"
    logs = _envelope(_read_stream(spark, logs_path, schemas.EVENT_LOGS, max_files), "log", "event_index",
                     ["contract_address", "topics", "data"])
    traces = _envelope(_read_stream(spark, traces_path, schemas.VALUE_TRACES, max_files), "trace", "trace_index",
                       ["to_address", "value", "tx_status", "trace_type"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        log_rows = batch.where(F.col("_source") == "log").withColumnRenamed("idx", "event_index").drop("_source")
        trace_rows = batch.where(F.col("_source") == "trace").withColumnRenamed("idx", "trace_index").drop("_source")
        sales = _sales_facts(log_rows, treasuries)
        expenses = ledger.decode_expenses(log_rows, treasuries)
        inflows = ledger.treasury_inflows(trace_rows, treasuries)
        months = sorted({*store.append_unseen(session, sales, sales_state, SALE_KEYS),
                         *store.append_unseen(session, expenses, exp_state, SALE_KEYS),
                         *store.append_unseen(session, inflows, inflow_state, TRACE_KEYS)})
        batch.unpersist()
        if not months:
            return
        parts = [store.read_months(session, p, months) for p in (inflow_state, sales_state, exp_state)]
        empty = {inflow_state: inflows, sales_state: sales, exp_state: expenses}
        parts = [part if part is not None else empty[p].limit(0)
                 for part, p in zip(parts, (inflow_state, sales_state, exp_state))]
        statement = inc.income_statement(parts[0], parts[1], parts[2], treasuries, prices)
        store.write_version(session, statement, sink)

    return _start(logs.unionByName(traces), handle, out_dir, "income_statement", trigger)


def start_rate_replies(spark: SparkSession, replies_path: str, out_dir: str, trigger: dict | None = None,
                       max_files: int | None = None) -> StreamingQuery:
    """Fold saved rate replies into ``out_dir/rates`` as they arrive, the newest reply winning.

    Read the table with ``coffer.streaming.rate_table.read_rates``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        rate_table.upsert_replies(batch, out_dir)

    return _start(_read_stream(spark, replies_path, schemas.RATE_REPLIES, max_files), handle, out_dir,
                  "rate_replies", trigger)


def start_silence_alerts(spark: SparkSession, logs_path: str, treasuries: DataFrame, out_dir: str, days: int = 30,
                         trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Maintain ``out_dir/alerts``: one row per silence of more than ``days`` days of a treasury and its auction.

    An alert appears while the silence lasts, as soon as any log is late
    enough to show it, and is corrected or removed when late logs disprove
    it. The state, ``out_dir/_runs``, holds a treasury's stretches of activity
    instead of its events; keep ``days`` the same when restarting.
    """
    state, sink = f"{out_dir}/_runs", f"{out_dir}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        spans = silence.activity_days(batch, treasuries)
        known = store.read_current(session, state)
        if known is not None:
            spans = spans.unionByName(known.select(*spans.columns))
        runs = silence.merge_runs(spans, days)
        store.write_changes(session, runs.withColumn(store.MONTH, month_start(utc_date("first_event"))), state)
        runs = store.read_current(session, state)
        if runs is not None:
            alerts = silence.silences(runs, days)
            store.write_changes(session, alerts.withColumn(store.MONTH, month_start(utc_date("silent_since"))), sink)

    return _start(_read_stream(spark, logs_path, schemas.EVENT_LOGS, max_files), handle, out_dir,
                  "silence_alerts", trigger)
