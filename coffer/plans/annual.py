"""Yearly accounts of every treasury, with totals per coin and over all treasuries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from coffer.functions.calendar import utc_date

INCOME = ["total_revenue_usd", "auction_revenue_usd", "expenses_usd", "net_income_usd"]
AMOUNTS = ["opening_assets", "closing_assets", *INCOME, "realised_gain_usd"]


def treasury_years(assets: DataFrame, statement: DataFrame, gains: DataFrame) -> DataFrame:
    """One row per account and calendar year found in the daily assets, the monthly statement or the realised gains.

    Each source is summed by year before they meet. Opening assets are the
    closing ones of the year before, NULL if that year is missing.
    """
    by_year = lambda df, day, *sums: df.groupBy("account_id", F.year(day).alias("year")).agg(*sums)
    parts = [
        by_year(assets, F.col("day"), F.max_by("assets", "day").alias("closing_assets")),
        by_year(statement, F.col("month"), *[F.sum(c).alias(c) for c in INCOME]),
        by_year(gains, utc_date("block_timestamp"), F.sum("gain_usd").alias("realised_gain_usd")),
    ]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    years = merged.groupBy("account_id", "year").agg(*[F.sum(c).alias(c) for c in AMOUNTS[1:]])
    just_before = Window.partitionBy("account_id").orderBy("year").rangeBetween(-1, -1)
    return years.withColumn("opening_assets", F.sum("closing_assets").over(just_before))


def annual_accounts(assets: DataFrame, statement: DataFrame, gains: DataFrame, treasuries: DataFrame) -> DataFrame:
    """Accounts per year at the levels 'treasury', 'symbol' and 'all', summed in one pass.

    Sums skip NULLs and are NULL if nothing is left. Columns: level, year,
    symbol (NULL at level 'all'), account_id (NULL above level 'treasury'),
    n_treasuries and the amounts in ``AMOUNTS``.
    """
    rows = treasury_years(assets, statement, gains).join(treasuries.select("account_id", "symbol"), "account_id")
    keys = [F.col("year"), F.col("symbol"), F.col("account_id")]
    level = F.when(F.grouping("symbol") == 1, "all").when(F.grouping("account_id") == 1, "symbol").otherwise("treasury")
    return (rows.groupingSets([keys, keys[:2], keys[:1]], *keys)
            .agg(level.alias("level"), F.count(F.lit(1)).alias("n_treasuries"), *[F.sum(c).alias(c) for c in AMOUNTS])
            .select("level", "year", "symbol", "account_id", "n_treasuries", *AMOUNTS))
