"""Saved replies of a staking-rate service.

Each reply holds a page of observations, newest first; replies overlap and a
later reply may revise a rate. Flattening keeps one observation per instant,
taken from the newest reply (latest ``fetched_at``, then larger
``reply_id``), which is an order-independent aggregate: replaying or
reordering replies gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from coffer.functions.calendar import utc_date

# Observation time formats the service has used, both in UTC.
TIME_FORMATS = {
    r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3} UTC\z": "yyyy-MM-dd HH:mm:ss.SSS z",
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z": "yyyy-MM-dd'T'HH:mm:ssX",
}


def parse_obs_time(text: Column) -> Column:
    """The UTC instant of an observation time text, NULL when unreadable."""
    return F.coalesce(*[F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(fmt))) for shape, fmt in TIME_FORMATS.items()])


def reply_observations(replies: DataFrame) -> DataFrame:
    """One row per observation of every non-error reply, with its parsed time.

    Columns: reply_id, fetched_at, time (text), obs_time, apr_instant.
    """
    return (replies.where(F.col("result").isNotNull())
            .select("reply_id", "fetched_at", F.inline(F.col("result.rows")))
            .withColumn("obs_time", parse_obs_time(F.col("time"))))


def newest_observations(observations: DataFrame) -> DataFrame:
    """One row per instant from the newest reply holding it."""
    newest = F.max_by(F.struct("apr_instant", "reply_id"), F.struct("fetched_at", "reply_id"))
    return (observations.where(F.col("obs_time").isNotNull())
            .groupBy("obs_time").agg(newest.alias("_w"))
            .select("obs_time", F.col("_w.apr_instant").alias("apr_instant"),
                    F.col("_w.reply_id").alias("reply_id")))


def ingest_rate_replies(replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Observations table (obs_time, apr_instant, reply_id) and the quarantined unreadable times."""
    obs = reply_observations(replies)
    quarantined = obs.where(F.col("obs_time").isNull()).drop("obs_time")
    return newest_observations(obs), quarantined


def daily_rates(observations: DataFrame) -> DataFrame:
    """One staking rate per UTC day: mean of the day's non-NULL observations.

    Columns: day, apr (percent), apr_decimal, apr_daily (apr / 100 / 365), n_obs.
    Days without observations give no row.
    """
    return (observations.where(F.col("apr_instant").isNotNull())
            .groupBy(utc_date("obs_time").alias("day"))
            .agg(F.avg("apr_instant").alias("apr"), F.count(F.lit(1)).alias("n_obs"))
            .select("day", "apr",
                    (F.col("apr") / 100).alias("apr_decimal"),
                    (F.col("apr") / 100 / 365).alias("apr_daily"),
                    "n_obs"))
