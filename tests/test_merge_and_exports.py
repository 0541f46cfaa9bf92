"""Merging duplicate movies, erasing users, and the exports: checked on small tables and by exact round trips."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import defaultdict

from starmart.plans.campaigns import choose_films
from starmart.plans.catalogue import merge_duplicate_movies, movie_search_index
from starmart.plans.history import scd2_users
from starmart.plans.jobs import  dashboard_publish
from starmart.plans.release import anonymous_release
from starmart.sources.staging import STAGING_SCHEMAS, STAGING_TABLES, Staging, read_table
from starmart.sources.warehouse import Warehouse
from tests.conftest import rows_of, same_rows


def staging(spark, **tables) -> Staging:
    return Staging(**{t: spark.createDataFrame(tables.get(t, []), STAGING_SCHEMAS[t]) for t in STAGING_TABLES})


def film_of(title, year, movie_id):
    """The film a movie belongs to, by the definition of its title key."""
    key = " ".join(unicodedata.normalize("NFKC", title or "").casefold().split())
    for article in ("the", "a", "an"):
        if key.endswith(f", {article}"):
            key = f"{article} {key[:-len(article) - 2]}"
            break
    return (key, year) if key and year and len(year) == 4 and year.isascii() and year.isdigit() else movie_id


def test_duplicate_movies_come_under_one_id(spark, tmp_path):
    rng = random.Random(8)
    titles = ["The Harbor", "Harbor, The", " harbor,  THE ", "Café", "Café", "A, the, a", "a A, the", ", the",
              "Line\nbreak, An", "an line break", None, "", " "]
    movies = [(i, rng.choice(titles), rng.choice(["1990", "1991", None, "19??", "١990"])) for i in range(90)]
    ratings = [(i, i % 7, rng.choice([*range(100), None]), rng.choice([1, 2, 5, None]), None) for i in range(300)]
    links = [(i, rng.randrange(100), 1) for i in range(50)]
    st = staging(spark, movies=movies, ratings=ratings + ratings[:40], genres_movies=links)
    warehouse = Warehouse(spark, str(tmp_path))
    found = {r.movie_id: tuple(r[1:]) for r in merge_duplicate_movies(st, warehouse).collect()}

    films = defaultdict(list)
    for i, title, year in movies:
        films[film_of(title, year, i)].append(i)
    expected = {}
    for ids in films.values():
        stars = [r[3] for r in ratings if r[2] in ids]
        rated = [s for s in stars if s is not None]
        for i in ids:
            expected[i] = (min(ids), len(ids), len(stars), sum(rated) / len(rated) if rated else None)
    assert found == expected and len(films) < 80
    kept = {i: e[0] for i, e in expected.items()}
    assert sorted(r.id for r in warehouse.read_current("merged", "movies").collect()) == sorted(set(kept.values()))
    stored = warehouse.read_current("merged", "genres_movies").collect()
    assert sorted(map(tuple, stored)) == [(i, kept.get(m, m), g) for i, m, g in links]


def test_search_index_holds_every_word_of_every_text(spark):
    rng = random.Random(9)
    texts = ["Café Noir", "CAFE\u0301 au lait", "cafe", "it's 3D!", "٣ جمل", "漢字 mix", "", " - ", None, "noir, noir"]
    movies = [(i, rng.choice(texts), None) for i in range(12)]
    genres = [(1, "Film Noir"), (2, "3D"), (3, "Film Noir")]
    links = [(i, rng.randrange(14), rng.randint(1, 4)) for i in range(15)]
    tags = [(i, rng.choice([1, 2, 3, None]), rng.randrange(14), rng.choice(texts), None) for i in range(60)]
    st = staging(spark, movies=movies, genres=genres, genres_movies=links, tags=tags + tags[:9])

    def words(text):
        plain = unicodedata.normalize("NFKC", text or "").casefold()
        return "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in plain).split()

    expected = defaultdict(lambda: [False, False, set()])
    for i, title, _ in movies:
        for w in words(title):
            expected[w, i][0] = True
    for _, i, genre in links:
        for w in words(dict(genres).get(genre)):
            expected[w, i][1] = True
    for _, user, i, text, _ in tags:
        for w in words(text):
            expected[w, i][2].add(user)
    found = {(r.word, r.movie_id): tuple(r[2:]) for r in movie_search_index(st).collect()}
    assert found == {k: (t, g, len(u - {None})) for k, (t, g, u) in expected.items() if k[1] < 12}


def test_released_profiles_are_shared_by_five(spark, tmp_path):
    rng = random.Random(10)
    users = [(i, rng.choice([1, 20, 99]), rng.choice(["F", "M", "M", None]),
              rng.choice(["01234", " 01234", "01299", "55555", "5", None]), rng.choice([0, 1, 1])) for i in range(90)]
    users.append((90, 20, "X", "01234", 0))
    ratings = [(i, rng.randrange(95), 1, 3, None) for i in range(400)]
    st = staging(spark, users=users, ratings=ratings + ratings[:50], age_group=[(1, "young"), (20, "old")],
                 occupations=[(0, "N/A"), (1, "Baker")])
    left = {i: ({1: "young", 20: "old"}[a], g, z and z.strip(), ["N/A", "Baker"][o]) for i, a, g, z, o in users if a < 99}
    expected = []
    for level in range(1, 5):
        groups = defaultdict(list)
        for i, (age, gender, code, job) in left.items():
            short = code if level == 1 else code and code[:3]
            groups[age, gender, short if level < 4 else None, job if level < 3 else None].append(i)
        for profile, ids in groups.items():
            if len(ids) >= 5:
                expected.append((level, *profile, len(ids), sum(r[1] in ids for r in ratings)))
                left = {i: p for i, p in left.items() if i not in ids}
    assert 90 in left and {e[0] for e in expected} >= {1, 2}
    warehouse = Warehouse(spark, str(tmp_path))
    assert same_rows(rows_of(anonymous_release(st, warehouse)), expected)
    numbers = sorted(r.number for r in warehouse.read("users").collect())
    assert numbers == list(range(1, sum(e[5] for e in expected) + 1))
    assert warehouse.read("ratings").count() == sum(e[6] for e in expected)
    assert warehouse.fs.list_names(warehouse.root) == ["ratings", "users"]


def test_each_chosen_film_reaches_the_most_new_members(spark, tmp_path):
    rng = random.Random(14)
    movies = [(i, f"film {i}" if i % 3 else None, None) for i in range(30)]
    ratings = [(i, rng.choice([*range(60), None]), min(rng.randrange(33), rng.randrange(33)), rng.choice([1, 3, 4, 5, None]),
                None) for i in range(260)]
    st = staging(spark, movies=movies, ratings=ratings + ratings[:50])
    fans = defaultdict(set)
    for _, user, movie, stars, _ in ratings:
        if user is not None and movie < 30 and (stars or 0) >= 4:
            fans[movie].add(user)
    everyone, reached, expected = set().union(*fans.values()), set(), []
    while reached < everyone:
        best = min(fans, key=lambda m: (-len(fans[m] - reached), m))
        new = len(fans[best] - reached)
        reached |= fans[best]
        expected.append((len(expected) + 1, best, dict((m[:2] for m in movies))[best], len(fans[best]), new,
                         len(reached), len(reached) / len(everyone)))
    assert len(expected) > 5
    for films in (5, 60):
        found = choose_films(st.ratings, st.movies, Warehouse(spark, str(tmp_path / str(films))), films)
        assert same_rows(rows_of(found), expected[:films])
    assert choose_films(st.ratings.limit(0), st.movies, Warehouse(spark, str(tmp_path / "none"))).count() == 0
