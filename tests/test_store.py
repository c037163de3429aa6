"""The append-only versioned store used by the streaming and refresh jobs."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from coffer.streaming import store
from coffer.workspace import fresh_dir

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def _rows(df):
    return sorted((r.k, r.month, r.x) for r in df.collect())


def test_latest_version_wins_per_month(spark):
    path = fresh_dir(spark, "store-test")
    schema = "k int, month date, x double"
    store.write_version(spark, spark.createDataFrame([(1, JAN, 1.0), (1, FEB, 2.0)], schema), path)
    store.write_version(spark, spark.createDataFrame([(1, FEB, 5.0), (2, FEB, 6.0)], schema), path)
    assert _rows(store.read_current(spark, path)) == [(1, JAN, 1.0), (1, FEB, 5.0), (2, FEB, 6.0)]
    assert store.next_seq(spark, path) == 2


def test_unlisted_version_is_ignored(spark):
    path = fresh_dir(spark, "store-test")
    schema = "k int, month date, x double"
    store.write_version(spark, spark.createDataFrame([(1, JAN, 1.0)], schema), path)
    # A version folder whose manifest entry was never written, as after a failure mid-write.
    spark.createDataFrame([(1, JAN, 9.0)], schema).write.partitionBy("month").parquet(f"{path}/v=000000000001_dead")
    assert _rows(store.read_current(spark, path)) == [(1, JAN, 1.0)]


def test_append_unseen_skips_known_keys(spark):
    path = fresh_dir(spark, "store-test")
    schema = "k int, month date, x double"
    batch = spark.createDataFrame([(1, JAN, 1.0), (1, JAN, 1.0), (2, FEB, 2.0)], schema)
    store.append_unseen(spark, batch, path, ["k"])
    store.append_unseen(spark, batch, path, ["k"])
    assert _rows(spark.read.parquet(path)) == [(1, JAN, 1.0), (2, FEB, 2.0)]


def test_months_can_lose_their_rows(spark):
    path = fresh_dir(spark, "store-test")
    schema = "k int, month date, x double"
    store.write_version(spark, spark.createDataFrame([(1, JAN, 1.0), (1, FEB, 2.0)], schema), path)
    store.write_version(spark, spark.createDataFrame([(1, FEB, 3.0)], schema), path, emptied=[JAN, FEB])
    assert _rows(store.read_current(spark, path)) == [(1, FEB, 3.0)]


def test_only_months_of_new_facts_are_read(spark):
    path = fresh_dir(spark, "store-test")
    schema = "k int, month date, x double"
    store.append_unseen(spark, spark.createDataFrame([(1, JAN, 1.0), (2, FEB, 2.0)], schema), path, ["k"])
    plan = store.read_months(spark, path, [FEB])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_unreadable_table_is_not_taken_for_an_empty_one(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_text("made-up text that is no Parquet file")
    with pytest.raises(Exception):
        store.read_table(spark, str(tmp_path))


def _many_tasks(spark):
    """Forty rows of two months, each month spread over eight tasks."""
    return spark.range(40, numPartitions=8).selectExpr("id AS k", "add_months(DATE'2024-01-01', int(id % 2)) AS month", "1D AS x")


def test_facts_of_a_month_share_a_file(spark):
    path = fresh_dir(spark, "store-test")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert store.append_unseen(spark, _many_tasks(spark), path, ["k"]) == [JAN, FEB]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.read.parquet(path).count() == 40
    assert len(glob.glob(f"{path}/month=*/*.parquet")) == 2


def test_results_of_a_month_share_a_file(spark):
    path = fresh_dir(spark, "store-test")
    store.write_version(spark, _many_tasks(spark), path)
    assert store.read_current(spark, path).count() == 40
    assert len(glob.glob(f"{path}/v=*/month=*/*.parquet")) == 2
