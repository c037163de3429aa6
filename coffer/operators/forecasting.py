"""Seasonal smoothing of monthly amounts, with ranges taken from back-tested errors."""

from __future__ import annotations

from itertools import product

import numpy as np

SEASON = 12
#: How fast the level and the seasonal pattern follow new months; a pattern rate of 0 means no season.
LEVEL_RATES = (0.03, 0.06, 0.12, 0.25, 0.5)
PATTERN_RATES = (0.0, 0.1, 0.3)


def forecast_months(units: np.ndarray, prices: np.ndarray, months: int, coverage: float) -> np.ndarray:
    """The next ``months`` amounts of a monthly series, oldest first, as rows of (value, low, high).

    An amount is a number of units times the month's price. Units are smoothed
    and valued at the last price. Every pair of rates forecasts every past
    month from each month before it, up to ``months`` ahead and at the price
    known then. The pair with the smallest errors gives the values, and its
    errors, price moves included, give the range that held the share
    ``coverage`` of them. All of this happens on a scale that is linear near
    zero and logarithmic beyond, so that a few huge months do not decide. A
    single month gives no range (NaN).
    """
    sizes = np.abs(units[units != 0])
    typical = np.median(sizes) if len(sizes) else 1.0
    level_rate, pattern_rate = np.array(list(product(LEVEL_RATES, PATTERN_RATES))).T
    scaled = np.arcsinh(units / typical)
    level, pattern = np.full(len(level_rate), scaled[0]), np.zeros((SEASON, len(level_rate)))
    ahead = np.arange(1, months + 1)
    errors = []
    for t, value in enumerate(scaled):
        season = pattern[t % SEASON]
        # A young series follows its plain mean until the rate takes over.
        level = level + np.maximum(level_rate, 1 / (t + 1)) * (value - season - level)
        pattern[t % SEASON] = season + pattern_rate * (value - level - season)
        outlook = level + pattern[(t + ahead) % SEASON]
        later = slice(t + 1, t + 1 + months)
        known = np.arcsinh(units[later] * prices[later] / prices[t] / typical)
        errors.append(known[:, None] - outlook[:len(known)])
    errors = np.concatenate(errors)
    best = np.argmin(np.abs(errors).mean(axis=0)) if len(errors) else 0
    value = outlook[:, best]
    low, high = np.full((2, months), np.nan)
    if len(errors):
        # A short history rarely shows its extremes, so its range reaches further out.
        tail = max(((len(units) + 1) * (1 - coverage) / 2 - 1) / len(units), 0.0)
        below, above = np.quantile(errors[:, best], [tail, 1 - tail])
        low, high = value + min(below, 0.0), value + max(above, 0.0)
    return np.sinh(np.column_stack([value, low, high])) * typical * prices[-1]
