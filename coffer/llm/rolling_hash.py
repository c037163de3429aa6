"""Hashes of all strings of a given size within a text."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=64)
def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def rolling_hashes(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size a 64-bit hash of every string of that many bytes in ``data``, from sums of a polynomial."""
    n = 1 << len(data).bit_length()  # few sizes, so that the powers are kept
    powers, inverses = _powers(_BASE, n)[:len(data)], _powers(pow(_BASE, -1, 1 << 64), n)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers, dtype=np.uint64)))
    hashes = []
    for size in sizes:
        h = (sums[size:] - sums[:-size]) * inverses[:len(data) - size + 1]
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        hashes.append(h ^ (h >> np.uint64(29)))
    return hashes
