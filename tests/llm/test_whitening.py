"""Exact polynomials, roots and components, and whitened vectors against numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from farelake.llm import characteristic as C
from farelake.llm.whitening import fit_whitening, identity_error, whiten


def exact_polynomial(matrix: np.ndarray) -> list[int]:
    chosen = C.primes(C.coefficient_bound(matrix).bit_length() // 30 + 1)
    return C.combine({p: C.polynomial_modulo(matrix, p) for p in chosen})


def test_primes_are_the_largest():
    assert C.primes(3) == [2147483647, 2147483629, 2147483587]
    assert C.primes(6, 30) == [29, 23, 19, 17, 13, 11]


def test_polynomial_equals_one_by_traces():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 9):
        rows = rng.integers(-50, 50, (size + 2, size)).astype(object)
        rows[:, size // 2] = 0
        matrix = rows.T @ rows
        # Faddeev and LeVerrier's method, in whole numbers.
        expected, power = [1], np.zeros((size, size), dtype=object)
        for k in range(1, size + 1):
            power = matrix @ power + expected[-1] * np.eye(size, dtype=int).astype(object)
            expected.append(-int(np.trace(matrix @ power)) // k)
        assert exact_polynomial(matrix) == expected[::-1]


@pytest.mark.parametrize("values", [[9, 9, 9, 4, 0, 0], [7], [0, 0], [5, 5, 5], [10**9, 10**9 - 1, 3, 1]])
def test_repeated_near_and_zero_roots(values):
    polynomial = [1]
    for v in values:
        polynomial = [a - v * b for a, b in zip([0, *polynomial], [*polynomial, 0])]
    roots, bits = C.largest_roots(polynomial, 4)
    expected = sorted((v for v in values if v), reverse=True)[:4]
    assert [r / 2**bits for r in roots] == pytest.approx(expected, rel=1e-15)


def test_components_of_repeated_roots_are_at_right_angles():
    matrix = np.array([[6, 2, 2, 0], [2, 6, 2, 0], [2, 2, 6, 0], [0, 0, 0, 4]], dtype=object)
    roots, bits = C.largest_roots(exact_polynomial(matrix), 4)
    found = np.zeros((0, 4))
    for root in roots:
        found = np.vstack([found, C.null_vector(matrix, root, bits, found)])
    assert np.allclose(found @ found.T, np.eye(4), atol=1e-14)
    assert np.allclose(found @ matrix.astype(float) @ found.T, np.diag([10, 4, 4, 4]), atol=1e-13)


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(5)
    rows = rng.standard_normal((700, 12)) * np.linspace(0.1, 3, 12) + 5
    rows[:, 4] = 2 * rows[:, 3]
    # Rows that take no part, repeated rows and a short one; made up for the test.
    odd = [(-1, None), (-2, [1.0, None]), (-3, [float("nan")] * 12), (-4, [float("-inf")] * 12)]
    own = [(i, r.tolist()) for i, r in enumerate(rows)] + [(5, rows[5].tolist()), (900, rows[6, :11].tolist())]
    vectors = spark.createDataFrame(own + odd, "vec_id long, embedding array<double>").repartition(3)
    fitted = fit_whitening(vectors, 6)
    x = np.zeros((len(own), 12), dtype=np.int64)
    for k, (_, r) in enumerate(own):
        x[k, : len(r)] = np.floor(64 * np.array(r))
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fitted.n == len(own)
    assert fitted.variances == pytest.approx(variances[::-1][:6], rel=1e-12)
    assert fitted.explained == pytest.approx(variances[::-1][:6] / variances.sum(), rel=1e-12)
    assert np.abs(np.abs((fitted.components * axes.T[::-1][:6]).sum(axis=1)) - 1).max() < 1e-12
    whitened = whiten(vectors, fitted)
    found = sorted(tuple(r) for r in whitened.collect())
    n, sums = len(own), x.sum(axis=0)
    expected = sorted((i, int(((n * r - sums) ** 2).sum()), ((r - sums / n) @ fitted.components.T / np.sqrt(fitted.variances)).tolist()) for (i, _), r in zip(own, x))
    assert [f[:2] for f in found] == [e[:2] for e in expected]
    assert np.allclose([f[2] for f in found], [e[2] for e in expected], atol=1e-10)
    assert identity_error(whitened) < 1e-10


def test_large_entries_stay_exact(spark):
    rows = [(1, [2.0**40, 1.0]), (2, [2.0**40 + 1, 3.0]), (3, [0.0, 0.0])]
    fitted = fit_whitening(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    x = [[int(64 * v) for v in r] for _, r in rows]
    sums = [sum(c) for c in zip(*x)]
    found = {r.vec_id: int(r.deviation) for r in whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), fitted).collect()}
    assert found == {i: sum((3 * v - s) ** 2 for v, s in zip(r, sums)) for (i, _), r in zip(rows, x)}
    assert math.isclose(fitted.explained.sum(), 1, rel_tol=1e-12)


def test_no_variance_has_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0])] * 4, [(1, [])]):
        vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        fitted = fit_whitening(vectors)
        assert len(fitted.components) == 0 and fitted.n == len(rows)
        found = whiten(vectors, fitted)
        assert [r.whitened for r in found.collect()] == [[]] * len(rows)
        assert identity_error(found) == 0
