"""Learned, approximate and text-normalising queries against exact answers."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pandas as pd
import pytest
from starmart.plans import analytics, approx
from starmart.sources.staging import Staging
from tests.conftest import sf


def _ratings(folder: str):
    return duckdb.sql(f"SELECT DISTINCT * FROM '{sf(folder)}/ratings.parquet'").fetchall()


@pytest.fixture(scope="module")
def split_truth():
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ratings AS SELECT * FROM '{sf('sf0.01')}/ratings.parquet'")
    base = dict(con.execute("""
      WITH r AS (SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 1 AND 5
                 AND rated_at IS NOT NULL),
      tr AS (SELECT * FROM r WHERE rated_at < TIMESTAMP '2004-01-01'),
      te AS (SELECT * FROM r WHERE rated_at >= TIMESTAMP '2004-01-01'
             AND user_id IN (SELECT user_id FROM tr) AND movie_id IN (SELECT movie_id FROM tr)),
      mm AS (SELECT movie_id, avg(rating) AS m FROM tr GROUP BY 1)
      SELECT te.id, mm.m FROM te JOIN mm USING (movie_id)""").fetchall())
    truth = dict(con.execute("SELECT DISTINCT id, rating FROM ratings").fetchall())
    return base, truth


def test_approximations_within_bounds(spark):
    st = Staging.read(spark, sf("sf0.01"))
    rows = _ratings("sf0.01")
    raters = defaultdict(set)
    per_user, per_movie = Counter(), Counter()
    for _, u, m, _, _ in rows:
        raters[m].add(u)
        per_user[u] += 1
        per_movie[m] += 1
    for r in approx.approx_distinct_raters_per_movie(st).collect():
        exact = len({u for u in raters[r.movie_id] if u is not None})
        assert abs(r.raters_estimate - exact) <= max(2, 0.05 * exact)
    counts = np.array(list(per_user.values()))
    for r in approx.approx_ratings_per_user_quantiles(st).collect():
        assert r.value in set(counts)
        assert abs(np.mean(counts <= r.value) - r.q) <= 0.01
    n = len(rows)
    got = {r.movie_id: r.ratings_estimate for r in approx.approx_heavy_hitter_movies(st).collect()}
    assert {m for m, c in per_movie.items() if c >= 0.01 * n} <= set(got)
    assert not {m for m, c in per_movie.items() if c < 0.009 * n} & set(got)
    assert all(abs(got[m] - per_movie[m]) <= 0.001 * n for m in got)


def test_stratified_sample(spark):
    st = Staging.read(spark, sf("sf0.01"))
    a = approx.ratings_stratified_sample(st).collect()
    b = approx.ratings_stratified_sample(st).collect()
    assert sorted(a) == sorted(b)
    assert len({r.id for r in a}) == len(a)
    population = Counter(r[4].year for r in _ratings("sf0.01") if r[4] is not None)
    got = Counter(r.year for r in a)
    for year, n in population.items():
        assert abs(got[year] - 0.01 * n) <= 4 * (n * 0.01 * 0.99) ** 0.5


def test_tag_variants_match_python_normalisation(spark):
    tags = duckdb.sql(f"SELECT DISTINCT * FROM '{sf('odd')}/tags.parquet' "
                      f"WHERE tags IS NOT NULL").fetchall()
    groups = defaultdict(lambda: (set(), set(), set()))
    for i, _, m, text, _ in tags:
        key = " ".join(unicodedata.normalize("NFKC", text).casefold().split())
        if key:
            v, ids, movies = groups[key]
            v.add(text)
            ids.add(i)
            if m is not None:
                movies.add(m)
    want = {k: (len(v), len(i), len(m)) for k, (v, i, m) in groups.items()}
    got = {r.tag_key: (r.variants, r.uses, r.movies)
           for r in analytics.tag_variants(Staging.read(spark, sf("odd"))).collect()}
    assert got == want


def test_heavy_hitters_with_many_copies(spark):
    """The odd tables hold several percent of repeated rows; counts stay within 0.001 N."""
    st = Staging.read(spark, sf("odd"))
    rows = _ratings("odd")
    n = len(rows)
    per_movie = Counter(r[2] for r in rows)
    got = {r.movie_id: r.ratings_estimate for r in approx.approx_heavy_hitter_movies(st).collect()}
    assert {m for m, c in per_movie.items() if c >= 0.01 * n} <= set(got)
    assert not {m for m, c in per_movie.items() if c < 0.009 * n} & set(got)
    assert all(abs(got[m] - per_movie[m]) <= 0.001 * n for m in got)
