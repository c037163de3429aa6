"""The table of staking rates, kept current from saved replies by the batch and the streaming job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from coffer.functions.calendar import month_start, utc_date
from coffer.sources import rates as rt
from coffer.streaming import store


def upsert_replies(replies: DataFrame, out_dir: str) -> int:
    """Fold saved replies into ``out_dir/rates`` and return how many of them are errors.

    Observations are stored once per (reply, instant), and the months they
    touch are rewritten from all stored replies, so an older reply arriving
    late never overrides a newer one. Observations with unreadable times go to
    ``out_dir/rates_quarantine``, error replies to ``out_dir/error_replies``.
    The same replies again change none of these tables.
    """
    spark = replies.sparkSession
    found = rt.reply_observations(replies).persist()
    unreadable = found.where(F.col("obs_time").isNull()).drop("obs_time")
    store.append_unseen(spark, unreadable.withColumn(store.MONTH, month_start(utc_date("fetched_at"))),
                        f"{out_dir}/rates_quarantine", ["reply_id", "time"])
    observations = (found.where(F.col("obs_time").isNotNull()).drop("time")
                    .withColumn(store.MONTH, month_start(utc_date("obs_time"))))
    store.append_unseen(spark, observations, f"{out_dir}/_observations", ["reply_id", "obs_time"])
    months = store.months_of(observations)
    found.unpersist()
    if months:
        newest = rt.newest_observations(store.read_months(spark, f"{out_dir}/_observations", months))
        store.write_version(spark, newest.withColumn(store.MONTH, month_start(utc_date("obs_time"))), f"{out_dir}/rates")
    errors = replies.where(F.col("result").isNull()).select(
        "reply_id", "fetched_at", "error.message", month_start(utc_date("fetched_at")).alias(store.MONTH))
    store.append_unseen(spark, errors, f"{out_dir}/error_replies", ["reply_id"])
    return errors.select("reply_id").distinct().count()


def read_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current rate table: obs_time, apr_instant, reply_id."""
    rates = store.read_current(spark, f"{out_dir}/rates")
    if rates is None:
        return spark.createDataFrame([], "obs_time timestamp, apr_instant double, reply_id bigint")
    return rates.select("obs_time", "apr_instant", "reply_id")
