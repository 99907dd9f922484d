"""Whitening against plain numpy, and on rows that can't be whitened."""

import numpy as np
import pytest

from touchline.llm import spectral, whitening

SCHEMA = "vec_id long, embedding array<double>, deviation string, whitened int, n int"


@pytest.mark.parametrize("spectrum", [np.arange(1.0, 25), np.repeat([5.0, 3.0, 3.0, 1.0], 6), np.logspace(0, -14, 24), np.eye(24)[0],
                                      np.array([-1.0, 0, 1] * 8), np.zeros(24)], ids=["plain", "repeated", "graded", "one", "around-zero", "none"])
def test_components_are_eigenvectors_whatever_the_spectrum(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((24, 24)))
    matrix = turn @ np.diag(spectrum) @ turn.T
    values, vectors = spectral.eigenvectors(matrix)
    assert np.allclose(values, np.sort(spectrum)[::-1], atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13) and np.allclose(vectors.T @ vectors, np.eye(24), atol=1e-13)


def rows_of(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1, 2) for i, v in enumerate(vectors)], SCHEMA)


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) + 40
    odd = [None, [], [1.0, 2.0], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    docs = rows_of(spark, [*x.tolist(), x[0].tolist(), *odd]).repartition(5)
    model = whitening.fit_whitening(docs, components=4)
    got = whitening.whiten(docs, model)
    assert got.columns == ["vec_id", "embedding", "n", "deviation", "whitened"]
    got = got.orderBy("vec_id").collect()
    grid = np.floor(64 * np.concatenate([x, x[:1]])).astype(np.int64)
    n, sums = len(grid), grid.sum(0)
    assert [r["vec_id"] for r in got] == list(range(301)) and [int(r["deviation"]) for r in got] == ((n * grid - sums) ** 2).sum(1).tolist()
    values, axes = np.linalg.eigh(np.cov(grid.T, bias=True))
    want = (grid - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs([r["whitened"] for r in got]), np.abs(want), atol=1e-9)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum()) and model.identity_error < 1e-12


def test_deviations_stay_exact_beyond_64_bits():
    grid = np.array([[3.0, -5.0 * 2 ** 33], [0.0, 2.0 ** 33]])
    model = whitening.Whitening(7_000_000_001, np.zeros(2), np.array([11.0, -3.0]), np.zeros((2, 0)), np.zeros(0))
    assert model.deviations(grid) == [sum((model.n * int(a) - r) ** 2 for a, r in zip(row, (11, -3))) for row in grid]


def test_vectors_without_variance_have_no_components(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        docs = rows_of(spark, vectors)
        got = whitening.whiten(docs, whitening.fit_whitening(docs)).collect()
        assert [(r["deviation"], r["whitened"]) for r in got] == [(0, [])] * len([v for v in vectors if v])
