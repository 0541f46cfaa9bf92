"""Recommendations by taste: rules, held-out hits, and the picks from a shared ranking."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import duckdb

from starmart.operators.places import first_free_places, items_at
from starmart.plans.recommendations import q_club_recommendations, recommend_by_taste
from tests.conftest import sf

RATED, GENRES = "user_id long, movie_id long", "movie_id long, genre_id long"


def test_free_places_match_a_walk_down_the_list(spark):
    rng = random.Random(5)
    taken = {u: rng.sample(range(1, 30), rng.randint(0, 25)) for u in range(40)}
    owners = spark.createDataFrame([(u,) for u in taken], "u long")
    rows = spark.createDataFrame([(u, p) for u, places in taken.items() for p in places], "u long, place long")
    ranking = spark.createDataFrame([(p, p * 100) for p in range(1, 31)], "place long, item long")
    got = defaultdict(list)
    for r in items_at(first_free_places(owners, rows, "u", 10), ranking, ["place"], "u").orderBy("rank").collect():
        got[r.u].append((r.rank, r["item"]))
    for u, places in taken.items():
        free = [p for p in range(1, 31) if p not in places][:10]
        assert got[u] == [(k + 1, p * 100) for k, p in enumerate(free)]


def test_tastes_beat_one_list_for_all(spark):
    rows = duckdb.sql(f"""SELECT DISTINCT user_id, movie_id, rating, rated_at < '2005-01-01' AS past
                          FROM '{sf("sf0.01")}/club_ratings.parquet'
                          WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL""").fetchall()
    seen = defaultdict(set)
    for user, movie, _, past in rows:
        if past:
            seen[user].add(movie)
    counts = Counter(m for _, m, _, past in rows if past)
    liked = {(u, m) for u, m, rating, past in rows if not past and (rating or 0) >= 4}
    popular = sorted(counts, key=lambda m: (-counts[m], m))
    baseline = sum((u, m) in liked for u in seen for m in [m for m in popular if m not in seen[u]][:10])

    got = defaultdict(dict)
    for r in q_club_recommendations(spark, sf("sf0.01")).collect():
        assert r.rank not in got[r.user_id]
        got[r.user_id][r.rank] = r.movie_id
    assert set(got) == set(seen)
    for user, picks in got.items():
        assert sorted(picks) == list(range(1, 11)) and len(set(picks.values())) == 10
        assert not seen[user] & set(picks.values()) and set(picks.values()) <= set(counts)
    hits = sum((u, m) in liked for u, picks in got.items() for m in picks.values())
    assert hits >= 1.4 * baseline


def test_few_movies_missing_genres_and_nulls(spark):
    ratings = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 1), (3, 3), (None, 4), (4, None)], RATED)
    no_genres = spark.createDataFrame([], GENRES)
    for genres in (no_genres, spark.createDataFrame([(1, 7), (1, 7), (2, None), (None, 7), (9, 8)], GENRES)):
        got = {(r.user_id, r.movie_id) for r in recommend_by_taste(ratings, genres).collect()}
        assert got == {(1, 3), (2, 2), (2, 3), (3, 1), (3, 2)}
    assert recommend_by_taste(ratings.limit(0), no_genres).count() == 0
