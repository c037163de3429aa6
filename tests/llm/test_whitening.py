"""Principal components by bidiagonalisation against a dense eigenvalue solver on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from coffer.llm import jobs, whitening


def made_up(kind):
    draw = np.random.default_rng(1)
    if kind == "plain":
        return draw.integers(-400, 400, (300, 20)) + 100_000
    if kind == "steep":  # deviations from thousands down to one, in mixed directions
        scales = 5000.0 * 0.6 ** np.arange(30)
        return np.round((draw.standard_normal((400, 30)) * scales) @ np.linalg.qr(draw.standard_normal((30, 30)))[0]).astype(int)
    if kind == "flat":  # constant and repeated columns: only two directions vary
        a, b = draw.integers(0, 100, (2, 50))
        return np.column_stack([a, b, a, np.full(50, 7), a + b])
    if kind == "equal":  # every direction has the same deviation
        return np.concatenate([np.eye(6, dtype=int) * 10, -np.eye(6, dtype=int) * 10])
    return np.array([[3, 4]] * 5)  # no variance at all


def as_table(spark, x):
    return spark.createDataFrame([(i, row.tolist(), "clash") for i, row in enumerate(x)],
                                 "vector_id long, vector array<long>, whitened string").repartition(3).cache()


@pytest.mark.parametrize("kind", ["plain", "steep", "flat", "equal", "none"])
def test_components_equal_those_of_a_dense_solver(spark, kind):
    x = made_up(kind)
    table, n, size = as_table(spark, x), len(x), x.shape[1]
    model = whitening.fit_whitening(table, 4)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    k = min(4, int((values > 1e-9 * max(values[0], 1)).sum()))
    assert model.n == n and model.sums.tolist() == x.sum(axis=0).tolist() and model.components.shape == (size, k)
    assert np.allclose(model.deviations ** 2, values[:k], rtol=1e-10)
    assert np.allclose(model.explained, values[:k] / max(values.sum(), 1e-9), rtol=1e-10)
    if kind != "equal":
        assert np.allclose(np.abs(model.components.T @ vectors[:, :k]), np.eye(k), atol=1e-9)
    assert whitening.identity_error(table, model) < 1e-9

    rows = {r["vector_id"]: r for r in whitening.whiten(table, model).collect()}
    for i, row in enumerate(x.tolist()):
        assert rows[i]["deviation"] == sum((n * e - int(s)) ** 2 for e, s in zip(row, x.sum(axis=0)))
        assert np.allclose(rows[i]["whitened"], centred[i] @ model.components / model.deviations, atol=1e-9)


def test_exact_deviation_beyond_long(spark):
    x = np.array([[10 ** 12, 0], [-10 ** 12, 1]])
    table = as_table(spark, x)
    found = whitening.whiten(table, whitening.fit_whitening(table, 1)).collect()
    assert {int(r["deviation"]) for r in found} == {4 * 10 ** 24 + 1}


def test_few_components_need_few_steps_of_a_long_vector(spark, monkeypatch):
    draw = np.random.default_rng(5)
    x = np.round((draw.standard_normal((200, 3)) * [9e4, 5e4, 2e4]) @ draw.standard_normal((3, 60)) + draw.standard_normal((200, 60))).astype(int)
    table, calls, products = as_table(spark, x), [], whitening._products
    monkeypatch.setattr(whitening, "_products", lambda *a: calls.append(1) or products(*a))
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(whitening.fit_whitening(table, 3).deviations ** 2, values[:3], rtol=1e-10)
    assert len(calls) < 40


def test_vectors_with_missing_entries_are_left_out(spark):
    rows = [(1, [0.5, -0.25]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0]), (6, [1.0]), (7, [])]
    kept = jobs.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert [tuple(r) for r in kept] == [(1, [100_512, 99_744])]
    assert whitening.fit_whitening(spark.createDataFrame([], "vector_id long, vector array<long>"), 2) is None
