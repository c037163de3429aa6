"""Lasting changes in the level of a treasury's holdings: its history split into periods around a steady balance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Costs that differ by less than this share of all variation are tied.
TIE = 1e-12
PERIODS = "array<struct<first: int, last: int, mean_balance: double>>"


def steady_periods(balances: np.ndarray, share: float) -> list[int]:
    """Where each period starts, so that variation within periods plus ``share`` of all variation per period is least.

    The best split of each beginning of the series follows from the best splits
    of shorter ones. Ties go to the fewest periods, then to the earliest
    starts. A best split never cuts a run of equal balances, so only days of
    change are tried.
    """
    edges = np.concatenate([[0], np.flatnonzero(np.diff(balances)) + 1, [len(balances)]])
    centred = balances - balances.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])[edges]
    squares = np.concatenate([[0.0], np.cumsum(centred ** 2)])[edges]
    total = squares[-1]
    if len(edges) == 2 or total <= 0:
        return [0]
    costs, counts, previous = np.zeros(len(edges)), np.zeros(len(edges), int), np.zeros(len(edges), int)

    def starts(end: int) -> list[int]:
        found = []
        while end:
            end = previous[end]
            found.append(int(edges[end]))
        return found[::-1]

    for end in range(1, len(edges)):
        within = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (edges[end] - edges[:end])
        candidates = costs[:end] + np.maximum(within, 0.0) + share * total
        best = np.flatnonzero(candidates <= candidates.min() + TIE * total)
        best = best[counts[best] == counts[best].min()]
        chosen = best[0] if len(best) == 1 else min(best, key=lambda i: starts(i) + [int(edges[i])])
        costs[end], counts[end], previous[end] = candidates[chosen], counts[chosen] + 1, chosen
    return starts(len(edges) - 1)


def holding_level_shifts(balances: DataFrame, share: float = 0.05) -> DataFrame:
    """Periods of each account in the filled daily ``balances``, from its first known balance on.

    An account has one balance per calendar day, so each is split as one
    array. Columns: account_id, start_day, end_day, mean_balance.
    """
    series = (balances.where("balance is not null").groupBy("account_id")
              .agg(F.min("day").alias("first_day"), F.sort_array(F.collect_list(F.struct("day", "balance"))).alias("days")))

    def split(histories: pd.Series) -> pd.Series:
        periods = []
        for history in histories:
            values = np.asarray(history, float)
            edges = steady_periods(values, share) + [len(values)]
            periods.append([(a, b - 1, float(values[a:b].mean())) for a, b in zip(edges, edges[1:])])
        return pd.Series(periods)

    return (series.select("account_id", "first_day", F.explode(F.pandas_udf(split, PERIODS)("days.balance")).alias("p"))
            .select("account_id", F.date_add("first_day", F.col("p.first")).alias("start_day"),
                    F.date_add("first_day", F.col("p.last")).alias("end_day"), "p.mean_balance"))
