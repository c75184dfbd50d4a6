"""Whitening against exact sums and a plain eigenvalue routine, on vectors made up for these tests."""

from fractions import Fraction

import numpy as np
import pytest

from churnlab.llm import exact_spectrum
from churnlab.llm.whitening import exact_product, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_whitening_equals_a_direct_computation(spark):
    rng = np.random.default_rng(13)
    x = (rng.normal(size=(700, 9)) @ rng.normal(size=(9, 9)) + 5).astype(np.float32)
    x[:, 4] = 0.25  # a dimension without variance
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [(3, x[3].tolist(), "x"), (None, x[4].tolist(), "x")]
    odd = [(900, None, "x"), (901, [float("nan")] * 9, "x"), (902, [None] * 9, "x"), (903, [float("inf")] * 9, "x"), (904, [1.0], "x"), (905, [], "x")]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), components=20).collect()
    assert sorted((r.vec_id is None, r.vec_id) for r in got) == sorted((i is None, i) for i, *_ in rows)

    whole = np.floor(64 * np.array([v for _, v, _ in rows])).astype(np.int64) + 1_000_000
    n, sums = len(whole), whole.sum(axis=0)
    deviation = {i: int(((n * v - sums) ** 2).sum()) for (i, *_), v in zip(rows, whole)}
    covariance = np.cov(whole.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values)
    want = (whole - sums / n) @ axes[:, order[:8]] / np.sqrt(values[order[:8]])
    found = np.array([[*r.whitened[:8]] for r in sorted(got, key=lambda r: (r.vec_id is None, r.vec_id or 0))])
    by_id = np.array(sorted(range(n), key=lambda i: (rows[i][0] is None, rows[i][0] or 0)))
    signs = np.sign((found * want[by_id]).sum(axis=0))
    assert np.abs(found * signs - want[by_id]).max() < 1e-9
    for r in got:
        assert r.n == n and r.deviation == deviation[r.vec_id] and len(r.whitened) == 9 and r.whitened[8] is None
        assert r.explained == pytest.approx([*values[order[:8]] / values.sum(), 0.0]) and r.identity_error < 1e-9


def test_whitening_without_vectors_or_variance(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "x") for i in range(3)], SCHEMA)
    assert {(tuple(r.whitened), tuple(r.explained), r.deviation) for r in whiten(same).collect()} == {((None, None), (0.0, 0.0), 0)}
    assert whiten(same.limit(0)).count() == 0


def test_polynomial_and_roots_are_exact():
    rng = np.random.default_rng(14)
    for d in (1, 2, 5, 8):
        half = rng.integers(-(10 ** 6), 10 ** 6, (d, d)).astype(object)
        half[:, -1] = half[:, 0]  # makes the matrix singular
        matrix = half.T @ half
        polynomial = exact_spectrum.characteristic_polynomial(matrix)
        for x in range(d + 1):  # the determinant by elimination of fractions
            rows, value = [[Fraction(int(x * (i == j) - matrix[i, j])) for j in range(d)] for i in range(d)], Fraction(1)
            for j in range(d):
                pivot = next((i for i in range(j, d) if rows[i][j]), None)
                if pivot is None:
                    value = Fraction(0)
                    break
                value *= rows[pivot][j] * (-1 if pivot != j else 1)
                rows[j], rows[pivot] = rows[pivot], rows[j]
                rows[j + 1:] = [[a - r[j] / rows[j][j] * b for a, b in zip(r, rows[j])] for r in rows[j + 1:]]
            assert sum(c * x ** i for i, c in enumerate(polynomial)) == value


def test_repeated_roots_give_a_right_angled_basis():
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], dtype=object)
    matrix = turn @ np.diag([7, 7, 7, 2]).astype(object) @ turn
    roots, vectors = exact_spectrum.leading_components(matrix, 4)
    assert [float(r) for r in roots] == [28, 28, 28, 8]
    assert np.abs(vectors.T @ vectors - np.eye(4)).max() < 1e-14
    assert np.abs(matrix.astype(float) @ vectors - vectors * [28, 28, 28, 8]).max() < 1e-12


def test_products_of_large_numbers_stay_exact():
    for size in (10, 10 ** 9, 10 ** 15):
        a = np.array([[size, -3], [size + 1, size - 7]])
        assert (exact_product(a, a).astype(object) == a.astype(object) @ a.astype(object)).all()
