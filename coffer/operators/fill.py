"""Carrying values forward along a per-key time order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def forward_fill(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """Replace NULLs in ``cols`` by the latest earlier non-NULL value of the same key.

    Leading NULLs stay NULL. The window is partitioned by ``keys``, so each
    key's series is filled independently on whichever executor holds it.
    """
    run = (Window.partitionBy(*keys).orderBy(order)
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({c: F.last(c, ignorenulls=True).over(run) for c in cols})
