"""Pro-forma statements and revenue analysis.

The resampled USD income statement (month-end labels) is joined with the
monthly staking yield of each scenario; only months present on both sides
survive, so by-source totals cover the statement's range while the headline
staking yield covers every accrual day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from coffer.operators.stats import describe_columns, equal_width_histogram, max_and_mean_of_rest

KEYS = ["account_id", "scenario_id"]
HISTOGRAM_BINS = 20


def pro_forma_income(resampled: DataFrame, yields: DataFrame) -> DataFrame:
    """Monthly statement with staking yield added, per treasury, scenario and method."""
    return (resampled.join(yields, ["account_id", "month"])
            .select("account_id", "scenario_id", "month", "total_revenue_usd", "auction_revenue_usd",
                    "expenses_usd", "net_income_usd", "simple_interest", "staking_revenue")
            .withColumns({"simulated_rev_simple_interest": F.col("total_revenue_usd") + F.col("simple_interest"),
                          "simulated_rev_compound_interest": F.col("total_revenue_usd") + F.col("staking_revenue")})
            .withColumns({"simple_interest_net_income": F.col("simulated_rev_simple_interest") + F.col("expenses_usd"),
                          "compound_interest_net_income":
                              F.col("simulated_rev_compound_interest") + F.col("expenses_usd")}))


def net_income_uplift(pro_forma: DataFrame) -> DataFrame:
    """Pro-forma minus actual net income, in USD and as a fraction of |actual| (0 read as 1)."""
    base = F.abs(F.when(F.col("net_income_usd") == 0, F.lit(1.0)).otherwise(F.col("net_income_usd")))
    cols = {}
    for m in ("simple", "compound"):
        cols[f"{m}_interest_income_diff"] = F.col(f"{m}_interest_net_income") - F.col("net_income_usd")
    out = pro_forma.withColumns(cols)
    out = out.withColumns({f"{m}_interest_percent_chg": F.col(f"{m}_interest_income_diff") / base
                           for m in ("simple", "compound")})
    return out.select(*KEYS, "month", "net_income_usd", "simple_interest_net_income",
                      "compound_interest_net_income", "simple_interest_income_diff",
                      "compound_interest_income_diff", "simple_interest_percent_chg",
                      "compound_interest_percent_chg")


def revenue_sources_monthly(pro_forma: DataFrame) -> DataFrame:
    """Monthly auction revenue, compound staking revenue and other income (total minus auction)."""
    return pro_forma.select(*KEYS, "month", "auction_revenue_usd", "staking_revenue",
                            (F.col("total_revenue_usd") - F.col("auction_revenue_usd")).alias("other_income_usd"))


def staking_beats_auctions(sources: DataFrame) -> DataFrame:
    """Months where staking revenue is strictly above auction revenue."""
    return (sources.where(F.col("staking_revenue") > F.col("auction_revenue_usd"))
            .select(*KEYS, "month", "auction_revenue_usd", "staking_revenue"))


def revenue_totals(sources: DataFrame) -> DataFrame:
    """Lifetime totals per treasury and scenario, one row per source: auction, staking, other."""
    sums = sources.groupBy(*KEYS).agg(F.sum("auction_revenue_usd").alias("auction"),
                                      F.sum("staking_revenue").alias("staking"),
                                      F.sum("other_income_usd").alias("other"))
    return sums.unpivot(KEYS, ["auction", "staking", "other"], "source", "amount")


def revenue_share(totals: DataFrame) -> DataFrame:
    """Auction and staking shares of their combined total (NULL when that total is 0)."""
    both = totals.where(F.col("source").isin("auction", "staking"))
    total = F.sum("amount").over(Window.partitionBy(*KEYS))
    return both.select(*KEYS, "source", "amount", F.try_divide(F.col("amount"), total).alias("share"))


def describe_revenue(pro_forma: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of monthly auction and staking revenue."""
    return describe_columns(pro_forma, KEYS, ["auction_revenue_usd", "staking_revenue"])


def auction_revenue_histogram(pro_forma: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of monthly auction revenue per treasury and scenario."""
    return equal_width_histogram(pro_forma, KEYS, "auction_revenue_usd", bins)


def max_excluded_mean(uplift: DataFrame) -> DataFrame:
    """Largest monthly compound percent change and the mean of the other months."""
    return max_and_mean_of_rest(uplift, KEYS, "compound_interest_percent_chg")


def uplift_outlier_replaced(uplift: DataFrame) -> DataFrame:
    """Compound percent change with every month at the maximum replaced by the mean of the rest."""
    whole = Window.partitionBy(*KEYS)
    x = F.col("compound_interest_percent_chg")
    return (uplift.select(*KEYS, "month", "compound_interest_percent_chg")
            .withColumn("_mx", F.max(x).over(whole))
            .withColumn("_rest", F.avg(F.when(x != F.col("_mx"), x)).over(whole))
            .withColumn("replaced", x >= F.col("_mx"))
            .select(*KEYS, "month",
                    F.when(F.col("replaced"), F.col("_rest")).otherwise(x).alias("compound_interest_percent_chg"),
                    "replaced"))


def staking_analysis(kpis: DataFrame, totals: DataFrame, shares: DataFrame) -> DataFrame:
    """One headline row per treasury and scenario: compound yield, final return, lifetime
    totals by source and the auction and staking shares."""
    wide_totals = (totals.groupBy(*KEYS).pivot("source", ["auction", "staking", "other"]).agg(F.first("amount"))
                   .withColumnsRenamed({"auction": "auction_total", "staking": "staking_total",
                                        "other": "other_total"}))
    wide_shares = (shares.groupBy(*KEYS).pivot("source", ["auction", "staking"]).agg(F.first("share"))
                   .withColumnsRenamed({"auction": "auction_share", "staking": "staking_share"}))
    return (kpis.select(*KEYS, "cumulative_compound_interest", "final_compound_return")
            .join(wide_totals, KEYS, "left")
            .join(wide_shares, KEYS, "left")
            .select(*KEYS, "cumulative_compound_interest", "final_compound_return", "auction_total",
                    "staking_total", "other_total", "auction_share", "staking_share"))
