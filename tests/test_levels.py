"""Steady periods of holdings against a search through all splits, and planted changes."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from coffer.plans.levels import holding_level_shifts, steady_periods


def plain_search(balances, share):
    variation = lambda part: float(((part - part.mean()) ** 2).sum())
    total = variation(balances)
    best = []
    for count in range(len(balances)):
        for cuts in combinations(range(1, len(balances)), count):
            edges = [0, *cuts, len(balances)]
            cost = sum(variation(balances[a:b]) for a, b in zip(edges, edges[1:])) + share * total * (count + 1)
            best.append((round(cost / max(total, 1e-9), 9), count, edges[:-1]))
    return min(best)[2]


def test_best_of_all_splits():
    draw = np.random.default_rng(3)
    for _ in range(150):
        balances = draw.choice([0.0, 1.0, 2.0, 5.0, 9.5], draw.integers(1, 11))
        share = draw.choice([0.02, 0.05, 0.2, 0.5])
        assert steady_periods(balances, share) == plain_search(balances, share)
        assert steady_periods(balances * 1e7, share) == steady_periods(balances, share)


def test_planted_levels_are_found(spark):
    draw = np.random.default_rng(4)
    values = np.concatenate([np.full(200, 10.0), np.full(300, 40.0), np.full(100, 5.0)]) + draw.normal(0, 1, 600)
    start = dt.date(2022, 1, 1)
    day = lambda i: start + dt.timedelta(days=i)
    rows = [(1, day(i), float(v)) for i, v in enumerate(values)] + [(2, day(i), 7.0) for i in range(30)]
    rows += [(1, day(-1), None), (3, day(0), None)]
    found = holding_level_shifts(spark.createDataFrame(rows, "account_id long, day date, balance double")).orderBy("account_id", "start_day").collect()
    assert [tuple(r)[:3] for r in found] == [(1, day(0), day(199)), (1, day(200), day(499)), (1, day(500), day(599)), (2, day(0), day(29))]
    assert [r["mean_balance"] for r in found] == pytest.approx([10, 40, 5, 7], abs=0.3)
