"""Sorted suffixes and their common prefixes against plain sorting."""

import random

import numpy as np
import pytest

from coffer.llm import suffix_sort


def plainly_sorted(texts):
    joined = [c for text in texts for c in [*(b + 2 for b in text), 1]] + [0]
    order = sorted(range(len(joined)), key=lambda i: joined[i:], reverse=True)
    shared = []
    for a, b in zip(order, order[1:]):
        n = 0
        while joined[a + n] == joined[b + n]:
            n += 1
        shared.append(n)
    return order, shared


@pytest.mark.parametrize("queue_bytes, names_in_memory", [(1 << 20, 1 << 20), (100, 0)])
def test_order_and_shared_prefixes(monkeypatch, queue_bytes, names_in_memory):
    """Random texts, copies, runs of one character and no text; with small limits everything is induced from disk."""
    monkeypatch.setattr(suffix_sort, "QUEUE_MEMORY", queue_bytes)
    monkeypatch.setattr(suffix_sort, "MEMORY_NAMES", names_in_memory)
    rng = random.Random(3)
    cases = [[], [b""], [b"a" * 90], [b"ab" * 40, b"ba" * 40]]
    for _ in range(150):
        letters = rng.choice([1, 2, 4, 256])
        texts = [bytes(rng.randrange(letters) for _ in range(rng.randrange(80))) for _ in range(rng.randrange(1, 5))]
        cases.append(texts + texts[:rng.randrange(2)])
    for texts in cases:
        found = list(suffix_sort.sorted_suffixes(texts, limit=20))
        order, shared = plainly_sorted(texts)
        assert np.concatenate([at for at, _ in found]).tolist() == order
        assert np.minimum(np.concatenate([s for _, s in found])[1:], 20).tolist() == np.minimum(shared, 20).tolist()
