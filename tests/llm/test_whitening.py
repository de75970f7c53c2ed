import math
from fractions import Fraction

import numpy as np
from demandcast.llm import whitening

SCHEMA = "x string, vec_id long, embedding array<float>, n long, component int"


def result(spark, vectors, **options):
    rows = [("x", i, v, 1, 2) for i, v in vectors]
    return whitening.whitened(spark.createDataFrame(rows, SCHEMA), **options).collect()


def test_coordinates_equal_a_plain_decomposition(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(0, 1, (300, 7)) * [5, 3, 2, 1, 0.5, 0.3, 0.1] + 2).astype(np.float32)
    odd = [(900, None), (901, [1.0] * 6 + [None]), (902, [math.nan] * 7), (903, [math.inf] * 7), (904, [1.0]), (905, [])]
    rows = [*enumerate(x.tolist()), *odd, *((1000 + i, x[5].tolist()) for i in range(200)), (None, x[7].tolist())]
    found = result(spark, rows)
    assert len(found) == 4 * 501 and {r.n for r in found} == {300}

    whole = np.floor(x.astype(float) * 256)
    values, vectors = np.linalg.eigh(np.cov(whole.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    plain = (whole - whole.mean(0)) @ vectors / np.sqrt(values)
    got = np.zeros((300, 4))
    sums = whole.astype(int).sum(0)
    for r in found:
        row = 5 if r.vec_id is not None and r.vec_id >= 1000 else 7 if r.vec_id is None else r.vec_id
        got[row, r.component - 1] = r.whitened
        assert r.deviation == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(whole[row], sums))
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-12 and r.identity_error < 1e-12
    for k in range(4):
        assert min(abs(got[:, k] - plain[:, k]).max(), abs(got[:, k] + plain[:, k]).max()) < 1e-9


def test_equal_variances_still_give_independent_coordinates(spark):
    corners = [[float(a), float(b), float(c)] for a in (-1, 1) for b in (-1, 1) for c in (-1, 1)]
    found = result(spark, list(enumerate(corners)))
    x = np.zeros((8, 3))
    for r in found:
        x[r.vec_id, r.component - 1] = r.whitened
    assert len(found) == 24 and abs(x.T @ x / 8 - np.eye(3)).max() < 1e-12


def test_tables_without_variance_have_no_components(spark):
    assert result(spark, []) == []
    assert result(spark, [(1, None)]) == []
    assert result(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []
    assert len(result(spark, [(1, [1.0, 2.0]), (2, [1.0, 3.0])])) == 2


def test_huge_entries(spark):
    found = result(spark, [(1, [1e12, 0.0]), (2, [-1e12, 0.0]), (3, [0.0, 1e30])])
    assert [r.deviation for r in found] == [None] * 6 and all(r.identity_error < 1e-9 for r in found)


def test_polynomial_and_roots_are_exact(spark):
    rng = np.random.default_rng(4)
    a = rng.integers(-9, 10, (5, 5))
    m = (a @ a.T).astype(object) * 10**20
    polynomial = whitening.characteristic_polynomial(spark, m)
    for at in range(-3, 4):  # a polynomial of degree 5 is fixed by six values
        rows = [[Fraction(at * (i == j)) - int(m[i, j]) for j in range(5)] for i in range(5)]
        det = Fraction(1)
        for k in range(5):
            pivot = next(i for i in range(k, 5) if rows[i][k])
            if pivot != k:
                rows[k], rows[pivot], det = rows[pivot], rows[k], -det
            det *= rows[k][k]
            for i in range(k + 1, 5):
                rows[i] = [x - rows[i][k] / rows[k][k] * y for x, y in zip(rows[i], rows[k])]
        assert det == sum(c * at**k for k, c in enumerate(polynomial))
    assert whitening.largest_roots([36, -60, 37, -10, 1], 5) == [3, 3, 2, 2]  # (x-2)^2 (x-3)^2
    assert whitening.largest_roots([0, 0, -7, 1], 3) == [7]
