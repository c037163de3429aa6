"""Sketch-based estimates for very busy treasuries.

Both estimates are mergeable sketches computed as partial aggregates, so a
treasury or month holding a large share of all rows is reduced on every
map task before anything is shuffled, and the result does not depend on row
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# The distinct-count sketch (HyperLogLog) has 2 ** 14 bins: a relative standard deviation of 0.8%.
DISTINCT_LOG_BINS = 14
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_units(sales: DataFrame, log_bins: int = DISTINCT_LOG_BINS) -> DataFrame:
    """Estimated distinct units sold per treasury and day (days with at least one sale).

    A sketch takes a few bytes per unit until it is full, so the many quiet
    days need little memory. Columns: account_id, day, approx_units.
    """
    # A sketch that was never merged estimates from the order of its rows; one merged with itself does not.
    merged = F.hll_union("_units", "_units")
    return (sales.groupBy("account_id", "day").agg(F.hll_sketch_agg("unit_id", F.lit(log_bins)).alias("_units"))
            .select("account_id", "day", F.hll_sketch_estimate(merged).alias("approx_units")))


def approx_revenue_quantiles(statement: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of monthly USD auction revenue across treasuries, per month.

    Columns: month, n (exact count), q25, q50, q75; each quartile is a value
    of the month's set.
    """
    x = F.col("auction_revenue_usd")
    q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
    return (statement.where(x.isNotNull())
            .groupBy("month")
            .agg(F.count(x).alias("n"), q.alias("_q"))
            .select("month", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))
