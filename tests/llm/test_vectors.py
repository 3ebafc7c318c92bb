"""Whitening against numpy, on vectors made up for the test."""

import numpy as np
import pytest

from gavel.llm import whitening

COLUMNS = "vec_id long, embedding array<float>, x string, n string"


def symmetric(values, seed=1):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    matrix = turn @ np.diag(values) @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 50), np.r_[np.ones(20) + 1e-12 * np.arange(20), np.arange(20)], [5, 5, 5, 1 + 1e-9, 1, 1 - 1e-9, 0.1, 0.1], np.full(5, 1e-30),
    np.zeros(3), [3.0], np.r_[1e12, np.ones(9)]])
def test_eigenvectors_reach_double_precision(values):
    matrix = symmetric(np.asarray(values, float))
    found, vectors = whitening.eigenpairs(matrix)
    size = np.abs(matrix).max() or 1
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1], atol=1e-14 * size * len(matrix), rtol=0)
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * size * len(matrix)


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(400, 6)) * [5, 4, 3, 2, 1, 1]).round(1)
    rows = [(i, v.tolist(), "a", "b") for i, v in enumerate(np.r_[good, good[:50]])]
    odd = [None, [], [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0] * 3]
    table = spark.createDataFrame(rows + [(1000 + i, v, None, None) for i, v in enumerate(odd)], COLUMNS)
    got = sorted(whitening.whiten(table).collect())
    x = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - fit.mean(axis=0)) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    white = np.array([r.whitened for r in got]).reshape(-1, 4)
    assert np.allclose(white * np.sign(white[0]), want * np.sign(want[0]), atol=1e-9)
    assert [r.deviation for r in got[::4]] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose([r.explained for r in got[:4]], values[:-5:-1] / values.sum()) and got[0].n == len(fit) and got[0].identity_error < 1e-9


def test_vectors_without_spread(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "", ""), (1, [1.0, 2.0], "", ""), (None, [3.0, 4.0], "", "")], COLUMNS)
    assert sorted((r.vec_id or 0, r.component, round(abs(r.whitened), 9)) for r in whitening.whiten(table).collect()) == [(0, 1, 1), (1, 1, 1), (1, 1, 1)]
    assert whitening.whiten(table.limit(1)).count() == whitening.whiten(table.limit(0)).count() == 0


def test_huge_deviations_are_exact_or_null(spark):
    table = spark.createDataFrame([(1, [2.0 ** 22], "", ""), (2, [0.0], "", ""), (3, [2.0 ** 26], "", "")], COLUMNS)
    x = [2 ** 30, 0, 2 ** 34]
    want = [(3 * v - sum(x)) ** 2 for v in x]
    got = {r.vec_id: r.deviation for r in whitening.whiten(table).collect()}
    assert got == {i + 1: v if v < 2 ** 63 else None for i, v in enumerate(want)}
