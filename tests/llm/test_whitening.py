from __future__ import annotations

import math
import random

import numpy as np
import pytest

from starmart.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int"


def embeddings(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS key", "1 AS copies", "2 AS n").repartition(5)


def whole_numbers(rows):
    return [(i, [math.floor(64 * x) + 1_000_000 for x in v]) for i, v, _ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]


@pytest.mark.parametrize("by_rows", [False, True])
def test_whitened_rows_equal_a_direct_fit(spark, by_rows):
    rng = random.Random(13)
    rows = []
    for i in range(300):
        shared = rng.gauss(0, 1)
        rows.append((i, [shared * j / 6 + rng.gauss(0, 0.3 + j / 9) for j in range(6)], 0))
    # A third of the rows hold one vector; others have no id or no usable vector.
    rows += [(i, rows[0][1], 0) for i in range(300, 450)] + [(None, rows[1][1], 0), rows[2]]
    rows += [(500, None, 0), (501, [None] * 6, 0), (502, [math.nan] * 6, 0), (503, [math.inf] * 6, 0)]
    usable = whole_numbers(rows)
    fit = [v for _, v in usable] if by_rows else sorted({tuple(v) for _, v in usable})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    variances, vectors = np.linalg.eigh(np.cov(np.array(fit, float).T, bias=True))
    variances, vectors = variances[::-1], vectors[:, ::-1]

    found = whiten(embeddings(spark, rows), components=4, by_rows=by_rows).collect()
    assert sorted(str(r.vec_id) for r in found) == sorted(str(i) for i, _ in usable)
    by_id = dict(usable)
    got = np.array([r.whitened for r in found])
    expected = (np.array([by_id[r.vec_id] for r in found], float) - np.array(sums) / n) @ vectors[:, :4]
    expected /= np.sqrt(variances[:4])
    assert np.allclose(got, expected * np.sign((got * expected).sum(axis=0)), atol=1e-7)
    for r in found:
        assert (r.n, r.deviation) == (n, sum((n * x - s) ** 2 for x, s in zip(by_id[r.vec_id], sums)))
        assert np.allclose(r.explained, variances[:4] / variances.sum()) and r.identity_error < 1e-9


def test_tables_without_variance(spark):
    assert whiten(embeddings(spark, [])).count() == 0
    assert whiten(embeddings(spark, [(1, None, 0)])).count() == 0
    found = whiten(embeddings(spark, [(1, [0.5, 0.25], 0)] * 3)).collect()
    assert [(r.vec_id, r.n, r.deviation, r.whitened) for r in found] == [(1, 1, 0, [])] * 3
    # Components that always move together leave one direction with variance.
    line = whiten(embeddings(spark, [(i, [float(i)] * 3, 0) for i in range(5)])).collect()
    assert {len(r.whitened) for r in line} == {1} and line[0].identity_error < 1e-9


def test_large_components(spark):
    rows = [(1, [2.0 ** 20], 0), (2, [-(2.0 ** 20)], 0), (3, [2.0 ** 39], 0), (4, [2.0 ** 60], 0)]
    found = {r.vec_id: r.deviation for r in whiten(embeddings(spark, rows)).collect()}
    assert found == {1: None, 2: None, 3: None}
    small = whiten(embeddings(spark, rows[:2])).collect()
    assert {r.deviation for r in small} == {(2 * 2 ** 26) ** 2}
