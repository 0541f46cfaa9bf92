from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from starmart.llm import vector_search
from starmart.llm.vector_search import top_matches

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, k):
    """All scores of every query, as exact integers, sorted."""
    usable = [(n, i, [math.floor(256 * x) for x in v]) for n, (i, v, _) in enumerate(rows)
              if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for n, i, v in usable:
        if i is not None and i % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, u)), j is None, j or 0) for m, j, u in usable if m != n)
            found += [(i, rank, None if none else j, -s) for rank, (s, none, j) in enumerate(scores[:k], 1)]
    return sorted(found, key=repr)


def embeddings(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS place", "'x' AS score").repartition(5)


def search(spark, rows, k=5):
    found = top_matches(embeddings(spark, rows), F.col("id") % 50 == 0, k)
    return sorted((tuple(r) for r in found.collect()), key=repr)


@pytest.mark.parametrize("cells", [1 << 22, 160])
def test_matches_equal_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(vector_search, "BLOCK_CELLS", cells)
    monkeypatch.setattr(vector_search, "LEAST_BLOCKS", 3)
    rng = random.Random(11)
    rows = [(i, [rng.gauss(0, 0.1) for _ in range(8)], 0) for i in range(400)]
    # One vector held by a third of the rows, so that most scores are tied.
    rows += [(i, [0.25] * 8, 0) for i in range(400, 600)]
    rows += [(50, None, 0), (100, [0.1, None] * 4, 0), (700, [float("nan")] * 8, 0), (750, [math.inf] * 8, 0),
             (None, [0.25] * 8, 0), (None, [0.5] * 8, 0), (701, [0.5, 0.5], 0), (702, [], 0)]
    rng.shuffle(rows)
    assert search(spark, rows) == brute_force(rows, 5)


def test_large_components_keep_exact_scores(spark):
    one = 1 / 256
    rows = [(0, [2.0 ** 17, one], 0), (1, [2.0 ** 26, one], 0), (2, [2.0 ** 26, 2 * one], 0), (3, [-1.0, 0.0], 0)]
    assert search(spark, rows) == brute_force(rows, 5)


def test_few_or_no_rows(spark):
    assert search(spark, []) == []
    assert search(spark, [(50, [1.0], 0)]) == []
    assert search(spark, [(50, [0.0], 0), (100, [0.0], 0)]) == [(100, 1, 50, 0), (50, 1, 100, 0)]
    again = [(50, [1.0], 0)] * 3
    assert search(spark, again) == brute_force(again, 5)
