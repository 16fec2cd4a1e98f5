"""Whitening against an eigenvalue decomposition of the whole covariance matrix."""

import math

import numpy as np
import pytest

from tillroll.llm.whitening import squared_distance, whitened


def expected(rows, k=4):
    good = [(i, [math.floor(256 * c) for c in v]) for i, v in rows
            if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    fit = np.array(sorted({tuple(x) for _, x in good}))
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    out = {}
    for i, x in good:
        deviation = sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        for c in range(1, k + 1):
            out[i, c] = (n, deviation, abs((x - sums / n) @ axes[:, -c]) / values[-c] ** 0.5, values[-c] / values.sum())
    return out


def test_equals_eigenvectors(spark):
    """Made-up vectors with strong and weak directions, a constant and a repeated column, copies and unusable rows."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6)) * [9, 1, 1, 1, 1, 0.1]
    vectors = np.column_stack((base, base[:, 0], np.full(700, 0.3))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist()) for i in range(300)]
    rows += [(2000, None), (2001, [1.0] * 7 + [None]), (2002, [float("nan")] * 8), (2003, [float("-inf")] * 8)]
    frame = spark.createDataFrame(rows, "id long, vector array<float>").repartition(4).selectExpr("*", "1 as x", "2 as n")
    result = whitened(frame).collect()
    want = expected(rows)
    assert len(result) == len(want)
    for row in result:
        n, deviation, value, share = want[row.id, row.component]
        assert (row.n, row.deviation) == (n, deviation)
        assert abs(row.whitened) == pytest.approx(value, abs=1e-9) and row.explained == pytest.approx(share, rel=1e-9)
        assert row.identity_error < 1e-9
    # Either sign will do, but the same one for all rows of a component.
    whole = np.array([[r.whitened for r in sorted(result) if r.component == c and r.id < 700] for c in (1, 2, 3, 4)])
    assert np.abs(np.corrcoef(whole) - np.eye(4)).max() < 1e-9


def test_few_vectors(spark):
    schema = "id long, vector array<float>"
    assert whitened(spark.createDataFrame([], schema)).collect() == []
    assert whitened(spark.createDataFrame([(1, None), (2, [None])], schema)).collect() == []
    assert whitened(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema)).collect() == []
    two = whitened(spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0])], schema)).collect()
    assert [(r.id, r.component, r.n, r.deviation) for r in sorted(two)] == [(1, 1, 2, 256 ** 2), (2, 1, 2, 256 ** 2)]
    assert sorted(round(r.whitened, 9) for r in two) == [-1, 1]


def test_large_sums_stay_exact():
    x, sums = np.array([[3, -5]]), np.array([7, 11])
    assert squared_distance(x, 10 ** 9, sums) == [(3 * 10 ** 9 - 7) ** 2 + (5 * 10 ** 9 + 11) ** 2]
