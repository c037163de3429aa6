"""When treasuries fall silent.

A treasury's events are reduced to runs: stretches of time without a gap of
more than ``days`` * 24 hours. Silences lie between runs. Merging runs gives the
same result in any order and any number of times, so late, repeated and
replayed logs need no special care: a log inside a run changes nothing, one
inside a silence shortens, splits or ends it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from coffer.functions.calendar import utc_date
from coffer.sources.registry import matching_keys


def _gap(days: int):
    return F.make_dt_interval(hours=F.lit(24 * days))


def activity_days(logs: DataFrame, treasuries: DataFrame) -> DataFrame:
    """First and last event of each day, per treasury (its own logs and its auction's) and, without an account, of all logs.

    Columns: account_id, first_event, last_event.
    """
    span = [F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event")]
    contracts = (logs.groupBy("contract_address", utc_date("block_timestamp").alias("day"))
                 .agg(F.min("block_timestamp").alias("first_event"), F.max("block_timestamp").alias("last_event")))
    addresses = (matching_keys(treasuries)
                 .select("account_id", F.explode(F.array("treasury_address", "auction_address")).alias("contract_address"))
                 .distinct())
    everything = contracts.groupBy("day").agg(*span).select(F.lit(None).cast("long").alias("account_id"), "first_event", "last_event")
    return contracts.join(addresses, "contract_address").select(*everything.columns).unionByName(everything)


def merge_runs(spans: DataFrame, days: int) -> DataFrame:
    """Join the spans of each account that are at most ``days`` apart. Columns: account_id, first_event, last_event."""
    in_order = Window.partitionBy("account_id").orderBy("first_event", "last_event")
    reached = F.max("last_event").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("_new", F.when(F.col("first_event") <= reached + _gap(days), 0).otherwise(1))
            .withColumn("_run", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("account_id", "_run")
            .agg(F.min("first_event").alias("first_event"), F.max("last_event").alias("last_event"))
            .drop("_run"))


def silences(runs: DataFrame, days: int) -> DataFrame:
    """One row per silence; the one after a treasury's last event counts once any log is more than ``days`` younger.

    Columns: account_id, silent_since, alert_at, resumed_at (NULL while it lasts).
    """
    latest = runs.select(F.max("last_event")).scalar()
    resumed = F.lead("first_event").over(Window.partitionBy("account_id").orderBy("first_event"))
    alert = F.col("last_event") + _gap(days)
    return (runs.where("account_id IS NOT NULL").withColumns({"resumed_at": resumed, "alert_at": alert, "_latest": latest})
            .where("resumed_at IS NOT NULL OR alert_at < _latest")
            .select("account_id", F.col("last_event").alias("silent_since"), "alert_at", "resumed_at"))
