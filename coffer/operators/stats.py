"""Per-group statistics: summaries, histograms, outlier handling.

All of them aggregate per group on the executors; percentiles are exact
(``percentile`` interpolates linearly between order statistics at p(n-1)).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def describe_columns(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                     metric_col: str = "metric") -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column, one row per (key, column).

    Columns are unpivoted first so one aggregation covers all of them.
    NULLs are skipped; std is NULL below two values.
    """
    long = df.unpivot(list(keys), list(cols), metric_col, "_x")
    q = F.percentile(F.col("_x"), [0.25, 0.5, 0.75])
    return (long.groupBy(*keys, metric_col)
            .agg(F.count("_x").alias("n"),
                 F.avg("_x").alias("mean"),
                 F.stddev_samp("_x").alias("std"),
                 F.min("_x").alias("min"),
                 q.alias("_q"),
                 F.max("_x").alias("max"))
            .select(*keys, metric_col, "n", "mean", "std", "min",
                    F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75"), "max"))


def equal_width_histogram(df: DataFrame, keys: Sequence[str], col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of ``col`` per key, all bins kept.

    Bins span min to max of the key's non-NULL values (value +- 0.5 when all
    are equal). Bin k holds lo + (k-1)w <= x < lo + kw, the maximum falls in
    the last bin. Output: keys, bin, bin_lo, bin_hi, n.
    """
    per_key = Window.partitionBy(*keys)
    same = F.min("_x").over(per_key) == F.max("_x").over(per_key)
    half = F.when(same, F.lit(0.5)).otherwise(F.lit(0.0))
    vals = (df.select(*keys, F.col(col).alias("_x")).where(F.col("_x").isNotNull())
            .withColumns({"_lo": F.min("_x").over(per_key) - half, "_hi": F.max("_x").over(per_key) + half})
            .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins)))
    # Next to a huge value the half is lost and the width is zero; all values are then the maximum.
    place = F.try_divide(F.col("_x") - F.col("_lo"), F.col("_w"))
    guess = F.least(F.greatest(F.floor(place) + 1, F.lit(1)), F.lit(bins))
    # Correct the arithmetic guess against the bin edges themselves.
    fixed = (F.when(F.col("_x") >= F.col("_hi"), F.lit(bins))
             .when(F.col("_x") < _lower_edge(F.col("_k")), F.col("_k") - 1)
             .when((F.col("_k") < bins) & (F.col("_x") >= _lower_edge(F.col("_k") + 1)), F.col("_k") + 1)
             .otherwise(F.col("_k")))
    counts = F.array(*[F.count(F.when(F.col("_bin") == k, F.lit(1))) for k in range(1, bins + 1)])
    return (vals.withColumn("_k", guess.cast("int"))
            .withColumn("_bin", F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))
            .groupBy(*keys, "_lo", "_w").agg(counts.alias("_counts"))
            .select(*keys, "_lo", "_w", F.posexplode("_counts").alias("_at", "n"))
            .select(*keys, (F.col("_at") + 1).alias("bin"),
                    (F.col("_lo") + F.col("_at") * F.col("_w")).alias("bin_lo"),
                    (F.col("_lo") + (F.col("_at") + 1) * F.col("_w")).alias("bin_hi"), "n"))


def _lower_edge(k):
    """Lower edge of bin ``k`` given the bin bounds columns."""
    return F.col("_lo") + (k - F.lit(1)) * F.col("_w")


def max_and_mean_of_rest(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Per key, the maximum of ``col`` and the mean of the values unequal to it.

    Every value tied at the maximum is excluded, so the mean is NULL when all
    values are equal.
    """
    w = Window.partitionBy(*keys)
    return (df.select(*keys, col)
            .withColumn("_mx", F.max(col).over(w))
            .groupBy(*keys)
            .agg(F.max("_mx").alias("max_value"),
                 F.avg(F.when(F.col(col) != F.col("_mx"), F.col(col))).alias("mean_excluding_max")))
