"""Readers for the raw ledger tables.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a directory of
part files). Readers apply the declared schema, so Spark scans only these
columns and pushes later filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from coffer.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_treasuries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "treasuries")


def read_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_logs")


def read_coin_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "coin_balances")


def read_value_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "value_traces")


def read_hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_prices")


def read_rate_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rate_replies")


def read_stake_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stake_scenarios")
