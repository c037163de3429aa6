"""Incremental maintenance of stored statements.

Each run reads only the ledger rows loaded since the recorded progress
(``_inserted_timestamp``), stores their facts once (so repeated deliveries
and reruns change nothing), works out which account-days or account-months
the new rows can affect, recomputes just those, and writes the months that
contain them as a new version of the stored table (see
``coffer.streaming.store``: nothing is deleted or overwritten). Progress is
appended last, so a run stopped midway is simply repeated: facts already
stored are skipped and the same months are written again with the same
rows.

Prices carry no load time; each run compares the price aggregates with the
snapshot kept by the previous run and treats days or months whose price
changed as affected. The registry is compared in the same way: an account
registered anew, or with other addresses, signatures, symbol or start date,
has its whole history read again. Facts name the registration under which
they were found, so those of an outdated one no longer count.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from coffer.functions.calendar import month_start
from coffer.plans import balance_sheet as bs
from coffer.plans import income as inc
from coffer.plans import ledger
from coffer.plans.prices import daily_price, monthly_price, resolve_as_of
from coffer.sources.registry import matching_keys
from coffer.streaming import store

REGISTRATION = "registration"
SALE_KEYS = ["account_id", "tx_hash", "event_index", REGISTRATION]
TRACE_KEYS = ["account_id", "tx_hash", "trace_index", REGISTRATION]
CHANGE_KEYS = ["account_id", "balance_change_id", REGISTRATION]


@dataclass(frozen=True)
class _Run:
    """One refresh run: its id, the last finished run, and what changed in the registry since then."""

    id: str
    seq: int
    previous: str | None
    after: int | None
    current: DataFrame
    added: DataFrame | None
    outdated: DataFrame | None


def _registrations(treasuries: DataFrame) -> DataFrame:
    """(account_id, registration): a hash of all that is registered for an account."""
    keys = matching_keys(treasuries).distinct()
    return (keys.withColumn(REGISTRATION, F.xxhash64(*keys.columns))
            .groupBy("account_id").agg(F.bit_xor(REGISTRATION).alias(REGISTRATION)))


def _start_run(spark: SparkSession, treasuries: DataFrame, store_dir: str) -> _Run:
    """Compare with the last run that recorded its progress; leftovers of stopped runs are never read."""
    run = uuid.uuid4().hex
    folder = f"{store_dir}/_registrations/run="
    registrations = _registrations(treasuries)
    registrations.write.parquet(folder + run)
    current = spark.read.schema(registrations.schema).parquet(folder + run)
    progress = store.read_table(spark, f"{store_dir}/_progress")
    last = progress and progress.agg(F.max_by(F.struct("seq", "run", "loaded_until_us"), "seq").alias("p")).first()["p"]
    if not last:
        return _Run(run, 0, None, None, current, None, None)
    before = spark.read.schema(registrations.schema).parquet(folder + last["run"])
    both = ["account_id", REGISTRATION]
    added, outdated = current.join(before, both, "left_anti"), before.join(current, both, "left_anti")
    return _Run(run, last["seq"] + 1, last["run"], last["loaded_until_us"], current,
                None if added.isEmpty() else added, None if outdated.isEmpty() else outdated)


def _new_facts(run: _Run, decode: Callable[[DataFrame, DataFrame], DataFrame], rows: DataFrame, treasuries: DataFrame,
               until: int | None) -> DataFrame:
    """Facts of the rows loaded since the last run, and of all older rows for accounts registered since then."""
    facts = decode(_loaded_between(rows, run.after, until), treasuries)
    if run.after is not None and run.added is not None:
        older = decode(_loaded_between(rows, None, run.after), treasuries.join(run.added, "account_id", "left_semi"))
        facts = facts.unionByName(older)
    return facts.withColumn(store.MONTH, month_start("day")).join(run.current, "account_id").checkpoint()


def _stored_facts(run: _Run, facts: DataFrame, path: str) -> DataFrame:
    """The stored facts of current registrations; ``facts`` gives their columns, as the table may have no rows."""
    return (facts.sparkSession.read.schema(facts.schema).parquet(path)
            .join(run.current, ["account_id", REGISTRATION], "left_semi"))


def _micros(value) -> int | None:
    """A load-time bound as epoch microseconds (aware datetimes; naive ones are taken as UTC)."""
    if value is None or isinstance(value, int):
        return value
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _loaded_between(df: DataFrame, after_us: int | None, until_us: int | None) -> DataFrame:
    """Rows loaded in (after, until]; bounds are epoch microseconds, independent of time zones."""
    if after_us is not None:
        df = df.where(F.col("_inserted_timestamp") > F.timestamp_micros(F.lit(after_us)))
    if until_us is not None:
        df = df.where(F.col("_inserted_timestamp") <= F.timestamp_micros(F.lit(until_us)))
    return df


def _new_cutoff(until_us: int | None, *frames: DataFrame) -> int | None:
    if until_us is not None:
        return until_us
    highs = [f.agg(F.max(F.unix_micros("_inserted_timestamp"))).first()[0] for f in frames]
    highs = [h for h in highs if h is not None]
    return max(highs) if highs else None


def _record_progress(spark: SparkSession, store_dir: str, run: _Run, loaded_until_us: int | None) -> None:
    row = [(run.seq, run.id, run.after if loaded_until_us is None else loaded_until_us)]
    (spark.createDataFrame(row, "seq bigint, run string, loaded_until_us bigint")
     .write.mode("append").parquet(f"{store_dir}/_progress"))


def _changed_prices(spark: SparkSession, prices: DataFrame, path: str, period: str, run: _Run) -> DataFrame:
    """(symbol, period) whose mean price differs from the last run's snapshot.

    Each run keeps its own snapshot folder, ``<path>/run=<id>``.
    """
    prices.write.parquet(f"{path}/run={run.id}")
    current = spark.read.schema(prices.schema).parquet(f"{path}/run={run.id}")
    if run.previous is None:
        return current.select("symbol", period)
    previous = spark.read.schema(prices.schema).parquet(f"{path}/run={run.previous}")
    return (current.alias("cur").join(previous.alias("prev"), ["symbol", period], "full")
            .where(~F.col("cur.avg_price").eqNullSafe(F.col("prev.avg_price")))
            .select("symbol", period))


# --- income statement -------------------------------------------------------------------------

def refresh_income_statement(spark: SparkSession, treasuries: DataFrame, logs: DataFrame, traces: DataFrame,
                             prices: DataFrame, store_dir: str, loaded_until=None) -> str:
    """One refresh run of the stored income statement at ``store_dir/income_statement``.

    Processes logs and transfers loaded after the previous run and up to
    ``loaded_until`` (an aware datetime or epoch microseconds; default:
    everything loaded). A late row rewrites its
    own account-month; a month whose price changed is rewritten for every
    treasury. Returns the path of the statement table, a versioned table
    read with ``coffer.streaming.store.read_current``.
    """
    sink = f"{store_dir}/income_statement"
    run = _start_run(spark, treasuries, store_dir)
    until = _micros(loaded_until)
    cutoff = _new_cutoff(until, _loaded_between(logs, run.after, until), _loaded_between(traces, run.after, until))

    months, parts = set(), []
    for name, decode, rows, keys in (("_inflows", ledger.treasury_inflows, traces, TRACE_KEYS),
                                     ("_sales", ledger.decode_sales, logs, SALE_KEYS),
                                     ("_expenses", ledger.decode_expenses, logs, SALE_KEYS)):
        facts, path = _new_facts(run, decode, rows, treasuries, cutoff), f"{store_dir}/{name}"
        months |= set(store.append_unseen(spark, facts, path, keys))
        if run.outdated is not None:
            stored = spark.read.schema(facts.schema).parquet(path)
            months |= set(store.months_of(stored.join(run.outdated, ["account_id", REGISTRATION], "left_semi")))
        parts.append(_stored_facts(run, facts, path))
    changed = _changed_prices(spark, monthly_price(prices), f"{store_dir}/_month_prices", "month", run)
    months = sorted(months | set(store.months_of(changed)))
    if months:
        statement = inc.income_statement(*[part.where(F.col(store.MONTH).isin(months)) for part in parts], treasuries, prices)
        store.write_version(spark, statement, sink, emptied=months)
    _record_progress(spark, store_dir, run, cutoff)
    return sink


# --- balance sheet ----------------------------------------------------------------------------

def _first_affected_days(spark: SparkSession, treasuries: DataFrame, fact_days: list[DataFrame],
                         price_days: DataFrame, sheet: DataFrame | None, as_of: dt.date) -> DataFrame:
    """Per treasury, the first calendar day whose figures may change (account_id, symbol, start_date, d0).

    A treasury's first day may have been stored before the report date reached
    it, without its sales, so a calendar of one day starts again.
    """
    accounts = matching_keys(treasuries).select("account_id", "symbol", "start_date")
    earliest = None
    for facts in fact_days:
        per = facts.groupBy("account_id").agg(F.min("day").alias("_d"))
        earliest = per if earliest is None else earliest.unionByName(per)
    cand = accounts
    if earliest is not None:
        cand = cand.join(earliest.groupBy("account_id").agg(F.min("_d").alias("_fact_day")), "account_id", "left")
    else:
        cand = cand.withColumn("_fact_day", F.lit(None).cast("date"))
    per_symbol = price_days.groupBy("symbol").agg(F.min("day").alias("_price_day"))
    cand = cand.join(per_symbol, "symbol", "left")
    if sheet is not None:
        stored = sheet.groupBy("account_id").agg(F.max("day").alias("_stored_until"))
        cand = cand.join(stored, "account_id", "left")
    else:
        cand = cand.withColumn("_stored_until", F.lit(None).cast("date"))
    first_day_only = (F.col("_stored_until") == F.col("start_date")) & (F.col("start_date") <= F.lit(as_of))
    extend = F.when(first_day_only | F.col("_stored_until").isNull(), F.col("start_date")).otherwise(F.date_add("_stored_until", 1))
    d0 = F.greatest(F.col("start_date"), F.least(F.col("_fact_day"), F.col("_price_day"), extend))
    return cand.select("account_id", "symbol", "start_date", d0.alias("d0"))


def refresh_balance_sheet(spark: SparkSession, treasuries: DataFrame, balances: DataFrame, logs: DataFrame,
                          prices: DataFrame, store_dir: str, as_of=None, loaded_until=None) -> str:
    """One refresh run of the stored daily balance sheet at ``store_dir/balance_sheet``.

    Processes balance changes and logs loaded after the previous run and up
    to ``loaded_until``, and extends every calendar to ``as_of`` (default:
    the last priced day). For each treasury the first affected day d0 is the
    earliest of: the first day of a new fact, the first day whose price
    changed, and the day after its stored calendar. Days from d0 on are
    recomputed from the stored facts, seeded with the stored figures of day
    d0 - 1 (carried balance, cumulative units, carried USD price and market
    cap) and the 29 days before d0 for the rolling window; earlier days are
    left as stored. Returns the path of the balance-sheet table, a versioned
    table read with ``coffer.streaming.store.read_current``.
    """
    as_of = resolve_as_of(prices, as_of)
    sink = f"{store_dir}/balance_sheet"
    changes_path, sales_path = f"{store_dir}/_changes", f"{store_dir}/_sales"
    run = _start_run(spark, treasuries, store_dir)
    until = _micros(loaded_until)
    cutoff = _new_cutoff(until, _loaded_between(balances, run.after, until), _loaded_between(logs, run.after, until))

    changes = _new_facts(run, ledger.treasury_balance_changes, balances, treasuries, cutoff)
    sales = _new_facts(run, ledger.decode_sales, logs, treasuries, cutoff)
    store.append_unseen(spark, changes, changes_path, CHANGE_KEYS)
    store.append_unseen(spark, sales, sales_path, SALE_KEYS)
    price_days = _changed_prices(spark, daily_price(prices), f"{store_dir}/_day_prices", "day", run)

    sheet, emptied = store.read_current(spark, sink), []
    if sheet is not None and run.outdated is not None:
        emptied = store.months_of(sheet.join(run.outdated, "account_id", "left_semi"))
        sheet = sheet.join(run.outdated, "account_id", "left_anti")
    starts = _first_affected_days(spark, treasuries, [changes, sales], price_days, sheet, as_of)
    starts = starts.where(F.col("d0") <= F.greatest(F.col("start_date"), F.lit(as_of))).checkpoint()
    first = starts.agg(F.min("d0")).first()[0]
    if first is not None or emptied:
        _rewrite_from(spark, starts, first or as_of, as_of, sheet, _stored_facts(run, changes, changes_path),
                      _stored_facts(run, sales, sales_path), prices, sink, emptied)
    _record_progress(spark, store_dir, run, cutoff)
    return sink


def _rewrite_from(spark, starts, first, as_of, sheet, changes, sales, prices, sink, emptied) -> None:
    window_start = first - dt.timedelta(days=bs.ROLLING_DAYS - 1)
    lo_month = dt.date(window_start.year, window_start.month, 1)

    # Calendar rows from 29 days before d0 (for the rolling window) to the report date.
    spine = (starts.withColumn("day", F.explode(F.sequence(
                F.greatest(F.col("start_date"), F.date_sub(F.col("d0"), bs.ROLLING_DAYS - 1)),
                F.greatest(F.col("start_date"), F.lit(as_of))))))

    recent = F.col(store.MONTH) >= F.lit(lo_month)
    closing = (changes.where(recent).join(starts.select("account_id", "d0"), "account_id")
               .where(F.col("day") >= F.col("d0")))
    last = F.max_by("current_bal", F.struct("block_timestamp", "block_number", "balance_change_id"))
    closing = closing.groupBy("account_id", "day").agg(last.alias("closing_bal"))
    daily = (bs.daily_sales(sales.where(recent & (F.col("day") <= F.lit(as_of))))
             .select("account_id", "day", "sale_value_coins", "unique_units", F.lit(True).alias("_has_sales")))

    frame = (spine.join(closing, ["account_id", "day"], "left")
             .join(daily, ["account_id", "day"], "left")
             .join(daily_price(prices), ["symbol", "day"], "left"))
    if sheet is not None:
        seed = (sheet.select("account_id", "day", F.col("_balance").alias("_seed_balance"),
                             F.col("cumulative_units").alias("_seed_units"),
                             F.col("avg_price_last_30_days_usd").alias("_seed_p"),
                             F.col("market_cap").alias("_seed_m"))
                .join(starts.select("account_id", "d0"), "account_id")
                .where(F.col("day") == F.date_sub(F.col("d0"), 1))
                .drop("day", "d0"))
        frame = frame.join(seed, "account_id", "left")
    else:
        frame = frame.withColumns({"_seed_balance": F.lit(None).cast("double"),
                                   "_seed_units": F.lit(None).cast("long"),
                                   "_seed_p": F.lit(None).cast("double"), "_seed_m": F.lit(None).cast("double")})

    w = Window.partitionBy("account_id").orderBy("day")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fresh = F.col("day") >= F.col("d0")
    units = F.coalesce(F.col("unique_units"), F.lit(0)).cast("long")
    value = F.when(F.col("_has_sales"), F.col("sale_value_coins")).otherwise(F.lit(0.0))
    frame = (frame.withColumns({"unique_units": units, "_ratio": F.try_divide(value, units)})
             .withColumns({
                 "_balance": F.coalesce(F.last("closing_bal", ignorenulls=True).over(run), F.col("_seed_balance")),
                 "avg_price_last_30_days": F.avg("_ratio").over(w.rowsBetween(1 - bs.ROLLING_DAYS, 0)),
                 "cumulative_units": (F.coalesce(F.col("_seed_units"), F.lit(0))
                                      + F.sum(F.when(fresh, F.col("unique_units")).otherwise(0)).over(run))
                 .cast("long")})
             .withColumns({"_p": F.when(fresh, F.col("avg_price_last_30_days") * F.col("avg_price"))})
             .withColumns({"_m": F.col("_p") * F.col("cumulative_units")})
             .withColumns({"avg_price_last_30_days_usd":
                           F.coalesce(F.last("_p", ignorenulls=True).over(run), F.col("_seed_p")),
                           "market_cap": F.coalesce(F.last("_m", ignorenulls=True).over(run), F.col("_seed_m"))})
             .where(fresh)
             .select("account_id", "day", (F.col("_balance") * F.col("avg_price")).alias("assets"),
                     "avg_price_last_30_days_usd", "cumulative_units",
                     (-F.col("market_cap")).alias("equity"), "market_cap", "_balance",
                     month_start("day").alias(store.MONTH)))

    if sheet is not None:
        affected_months = frame.select(store.MONTH)
        if emptied:
            affected_months = affected_months.union(spark.createDataFrame([(m,) for m in emptied], f"{store.MONTH} date"))
        kept = (sheet.join(affected_months.distinct(), store.MONTH, "left_semi")
                .join(starts.select("account_id", "d0"), "account_id", "left")
                .where(F.col("d0").isNull() | (F.col("day") < F.col("d0")))
                .select(*frame.columns))
        frame = frame.unionByName(kept)
    store.write_version(spark, frame, sink, emptied)
