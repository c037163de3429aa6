"""The treasury registry.

Registry entries are typed by hand and their letter case differs from the
fact tables, which store addresses and topics in lower case. Matching always
lower-cases the registry side only, so the fact columns stay untouched and
their scans keep any pushed filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from coffer.functions.identifiers import ADDRESS_RE, TOPIC_RE

REGISTRY_COLUMNS = ["account_id", "name", "treasury_address", "auction_address",
                    "sale_topic", "expense_topic", "symbol", "start_date"]


def matching_keys(treasuries: DataFrame) -> DataFrame:
    """Registry with addresses and signatures lower-cased for equality matching."""
    return treasuries.select(
        "account_id",
        F.lower("treasury_address").alias("treasury_address"),
        F.lower("auction_address").alias("auction_address"),
        F.lower("sale_topic").alias("sale_topic"),
        F.lower("expense_topic").alias("expense_topic"),
        "symbol",
        "start_date",
    )


def _shape_ok(col: str, pattern: str):
    return F.coalesce(F.col(col).rlike(pattern), F.lit(False))


def quarantine_reason(treasuries: DataFrame):
    """Why a registry row is malformed, or NULL when it is usable."""
    return (F.when(~_shape_ok("treasury_address", ADDRESS_RE), F.lit("malformed treasury_address"))
            .when(F.col("auction_address").isNotNull() & ~_shape_ok("auction_address", ADDRESS_RE),
                  F.lit("malformed auction_address"))
            .when(~_shape_ok("sale_topic", TOPIC_RE), F.lit("malformed sale_topic"))
            .when(~_shape_ok("expense_topic", TOPIC_RE), F.lit("malformed expense_topic")))


def register_treasuries(treasuries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the registry into normalised entries and quarantined ones.

    Normalised: name trimmed at both ends, addresses and signatures
    lower-cased, symbol and start date as given. Quarantined rows keep their
    original values plus a ``reason``.
    """
    tagged = treasuries.withColumn("reason", quarantine_reason(treasuries))
    valid = (tagged.where(F.col("reason").isNull())
             .select("account_id",
                     F.regexp_replace("name", r"^\s+|\s+\z", "").alias("name"),
                     F.lower("treasury_address").alias("treasury_address"),
                     F.lower("auction_address").alias("auction_address"),
                     F.lower("sale_topic").alias("sale_topic"),
                     F.lower("expense_topic").alias("expense_topic"),
                     "symbol", "start_date"))
    quarantined = tagged.where(F.col("reason").isNotNull())
    return valid, quarantined


def write_registry(treasuries: DataFrame, out_dir: str) -> str:
    """Write the normalised registry and its quarantine as new tables under ``out_dir``.

    Returns the path of the registry table. Existing tables are never replaced.
    """
    valid, quarantined = register_treasuries(treasuries)
    registry_path = f"{out_dir}/treasuries"
    valid.write.parquet(registry_path)
    quarantined.write.parquet(f"{out_dir}/treasuries_quarantine")
    return registry_path
