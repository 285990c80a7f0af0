import numpy as np
import pytest

from marketlens.llm.whitening import (Moments, fit_whitening, inverse_iteration, leading_values, tridiagonal, whiten)

SCHEMA = "vec_id long, embedding array<float>, component string"


def made_up_vectors(rows=700, size=12):
    """Made-up vectors with very different spreads, two of them equal."""
    draw = np.random.default_rng(3)
    spread = np.array([9, 3, 3, *np.geomspace(2, 0.2, size - 3)])
    turn = np.linalg.qr(draw.standard_normal((size, size)))[0]
    return (draw.standard_normal((rows, size)) * spread @ turn).astype(np.float32)


@pytest.mark.parametrize("wanted", [5, 32])
def test_whitened_vectors_equal_a_plain_decomposition(spark, wanted):
    vectors = made_up_vectors()
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, None), (5001, [None] * 12, None), (5002, [float("nan")] * 12, None), (5003, [], None),
           (5004, [1.0] * 11 + [float("-inf")], None), (5005, [1.0], None)]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(7), wanted).toPandas()
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    n, width = len(x), min(wanted, 12)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :width] / np.sqrt(values[::-1][:width])
    got = found.pivot(index="vec_id", columns="component", values="whitened")
    assert list(got.index) == list(range(n)) and list(got.columns) == list(range(1, width + 1))
    signs = np.sign((got.to_numpy() * white).sum(axis=0))
    assert np.abs(got.to_numpy() * signs - white).max() < 1e-6
    deviation = np.square(n * x - x.sum(axis=0)).sum(axis=1)
    assert (found.deviation == deviation[found.vec_id]).all() and (found.n == n).all()
    share = found.drop_duplicates("component").set_index("component").explained
    assert np.allclose(share, values[::-1][:width] / values.sum())
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9


def test_eigenvectors_of_equal_values_are_orthogonal():
    draw = np.random.default_rng(1)
    turn = np.linalg.qr(draw.standard_normal((40, 40)))[0]
    matrix = turn @ np.diag([5.0] * 6 + [5 - 1e-9] * 4 + [1.0] * 20 + [0.0] * 10) @ turn.T
    diagonal, off, basis = tridiagonal(matrix)
    values = leading_values(diagonal, off, 30)
    assert np.allclose(values, [5] * 10 + [1] * 20)
    vectors = basis @ inverse_iteration(diagonal, off, values)
    assert np.abs(vectors.T @ vectors - np.eye(30)).max() < 1e-10
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-8


def test_tables_without_variance(spark):
    same = [(i, [1.5, 2.0], None) for i in range(5)]
    for rows in ([], [(1, None, None)], same, same[:1]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    line = whiten(spark.createDataFrame([*same, (9, [2.5, 2.0], None), (None, [2.5, 2.0], None)], SCHEMA)).collect()
    assert {r.component for r in line} == {1} and len(line) == 7


def test_large_entries_add_up_exactly(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.standard_normal((50, 2)) * [3e6, 1e6]).astype(np.float32)
    found = whiten(spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(vectors)], SCHEMA))
    assert found.first().identity_error < 1e-9
    values = np.linalg.eigvalsh(np.cov(np.floor(64 * vectors.astype(float)).T, bias=True))
    assert np.isclose(found.where("component = 1").first().explained, values[1] / values.sum(), rtol=1e-12)


def test_fit_leaves_out_empty_components():
    assert len(fit_whitening(Moments(3, [0] * 3, np.diag([4.0, 0, 1]))).eigenvalues) == 2
