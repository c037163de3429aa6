"""Ordering and per-group top-n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def newest_first(df: DataFrame, keys: Sequence[str], period: str) -> DataFrame:
    """Order a statement by key, newest period first (for final output only)."""
    return df.orderBy(*keys, F.col(period).desc())


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``, numbered from 1.

    ``row_number() <= n`` lets Spark insert a per-partition group limit
    before the shuffle, so a large group is cut to ``n`` rows early.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))
