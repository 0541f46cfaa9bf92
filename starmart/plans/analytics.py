"""Analytics over staged ratings, movies, users and tags.

Ratings delivered twice count once (:attr:`Staging.distinct_ratings`).  Per
movie and per user work is aggregated before it meets the movie or user
tables, so the blockbuster movie and the heavy rater cross the shuffle as a
handful of partial rows instead of as their raw ratings.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.calendar import date_of, iso_weekday, month_start
from starmart.operators.sessions import session_summary, sessionize
from starmart.operators.topk import top_k_per_group
from starmart.plans.reports import FACT_ROWS_SQL, ratings_by_year
from starmart.plans.star import dim_users, main_genre_keys
from starmart.sources.staging import Staging


def _movie_counts(st: Staging, valid_stars_only: bool = False) -> DataFrame:
    """Per known movie: distinct ratings, their mean (not rounded)."""
    r = st.distinct_ratings
    if valid_stars_only:
        r = r.where(F.col("rating").between(1, 5))
    per_movie = r.groupBy("movie_id").agg(F.count(F.lit(1)).alias("num_ratings"),
                                          F.avg("rating").alias("avg_rating"))
    return per_movie.join(st.movies.select(F.col("id").alias("movie_id"), "title"), "movie_id")


def top_movies_by_rating_count(st: Staging, k: int = 10) -> DataFrame:
    """The k most rated known movies (ties to the smaller id)."""
    top = _movie_counts(st).orderBy(F.col("num_ratings").desc(), "movie_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("num_ratings").desc(), "movie_id"))
    return top.select(rank.cast("int").alias("rank"), "movie_id", "title", "num_ratings",
                      "avg_rating")


def top_rated_movies_min_votes(st: Staging, k: int = 10, min_votes: int = 50) -> DataFrame:
    """The k known movies with the best mean among those with enough 1-5 star ratings."""
    order = [F.col("avg_rating").desc(), F.col("num_ratings").desc(), F.col("movie_id")]
    top = (_movie_counts(st, valid_stars_only=True)
           .where(F.col("num_ratings") >= min_votes).orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "movie_id", "title", "num_ratings", "avg_rating")


def _movie_genre_links(st: Staging) -> DataFrame:
    """Distinct (movie_id, genre_id) links to known genres."""
    return (st.genres_movies.select("movie_id", "genre_id").distinct()
            .join(st.genres.select(F.col("id").alias("genre_id")), "genre_id"))


def top_movies_per_genre(st: Staging, k: int = 5) -> DataFrame:
    """For each genre, its k most rated known movies."""
    counts = _movie_counts(st).select("movie_id", "num_ratings")
    ranked_in = (_movie_genre_links(st).join(counts, "movie_id")
                 .join(st.genres.select(F.col("id").alias("genre_id"),
                                        F.col("name").alias("genre_name")), "genre_id"))
    top = top_k_per_group(ranked_in, ["genre_id"],
                          [F.col("num_ratings").desc(), F.col("movie_id")], k, salt_by="movie_id")
    return top.select("genre_id", "genre_name", "rank", "movie_id", "num_ratings")


def ratings_by_month(st: Staging) -> DataFrame:
    """Ratings, distinct raters and mean rating per calendar month."""
    r = st.distinct_ratings.where(F.col("rated_at").isNotNull())
    return (r.groupBy(month_start("rated_at").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("total_ratings"),
                 F.count_distinct("user_id").alias("distinct_users"),
                 F.avg("rating").alias("avg_rating")))


def ratings_by_weekday_hour(st: Staging) -> DataFrame:
    """Ratings by ISO weekday and hour of the wall-clock time."""
    r = st.distinct_ratings.where(F.col("rated_at").isNotNull())
    return (r.groupBy(iso_weekday(date_of("rated_at")).alias("weekday"),
                      F.hour("rated_at").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("total_ratings")))


def year_over_year_change(st: Staging) -> DataFrame:
    """Yearly fact volume and mean with the change from the previous calendar year."""
    years = ratings_by_year(st)
    prev = years.select((F.col("year") + 1).alias("year"),
                        F.col("total_ratings").alias("prev_total_ratings"),
                        F.col("avg_rating").alias("_prev_avg"))
    return (years.join(prev, "year", "left")
            .select("year", "total_ratings", "avg_rating", "prev_total_ratings",
                    (F.lit(100.0) * (F.col("total_ratings") - F.col("prev_total_ratings"))
                     / F.col("prev_total_ratings")).alias("total_change_pct"),
                    (F.col("avg_rating") - F.col("_prev_avg")).alias("avg_change"))
            .orderBy("year"))


def rating_distribution_by_movie(st: Staging) -> DataFrame:
    """Per movie, how many 1..5 star ratings it received."""
    r = st.distinct_ratings.where(F.col("rating").between(1, 5))
    stars = [F.count(F.when(F.col("rating") == s, 1)).alias(f"stars_{s}") for s in range(1, 6)]
    return r.groupBy("movie_id").agg(*stars, F.count(F.lit(1)).alias("total"))


def _movie_main_genre(st: Staging) -> DataFrame:
    """Known movie -> main genre name (null without genre) and fan-out weight.

    Every genre id a rating fans out to carries the main genre's name, so a
    report by genre name needs only the name and the number of such ids.
    """
    return main_genre_keys(st).groupBy("movie_id").agg(
        F.first("main_genre").alias("main_genre"), F.count(F.lit(1)).alias("_w"))


def _per_user_genre(st: Staging, key: Column | None, key_name: str | None,
                    weighted: bool) -> DataFrame:
    """Timed distinct ratings of known movies summed per (user, [key], main genre)."""
    r = st.distinct_ratings.where(F.col("rated_at").isNotNull()).join(_movie_main_genre(st),
                                                                      "movie_id")
    w = F.col("_w") if weighted else F.lit(1)
    keys = ["user_id", "main_genre"] + ([key.alias(key_name)] if key is not None else [])
    return r.groupBy(*keys).agg(
        F.sum(w).alias("_n"),
        F.sum(F.when(F.col("rating").isNotNull(), w).otherwise(0)).alias("_rated"),
        F.sum(F.col("rating").cast("long") * w).alias("_sum"))


def genre_share_by_year(st: Staging) -> DataFrame:
    """Each main genre name's share of a year's fact rows."""
    known_users = dim_users(st).select(F.col("dim_userid").alias("user_id"))
    per = (_per_user_genre(st, F.year("rated_at").cast("int"), "year", weighted=True)
           .join(known_users, "user_id", "left_semi")
           .groupBy("year", F.col("main_genre").alias("genre_name"))
           .agg(F.sum("_n").alias("ratings")))
    totals = per.groupBy("year").agg(F.sum("ratings").alias("_year_rows"))
    return (per.join(totals, "year")
            .select("year", "genre_name", "ratings",
                    (F.col("ratings") / F.col("_year_rows")).alias("share")))


def gender_genre_matrix(st: Staging) -> DataFrame:
    """Count and mean rating per main genre for female and male raters."""
    raters = (dim_users(st).where(F.col("gender").isin("F", "M"))
              .select(F.col("dim_userid").alias("user_id"), "gender"))
    per = _per_user_genre(st, None, None, weighted=False).join(raters, "user_id")
    f, m = F.col("gender") == "F", F.col("gender") == "M"

    def side(cond):
        return (F.sum(F.when(cond, F.col("_n"))),
                F.sum(F.when(cond, F.col("_sum"))) / F.sum(F.when(cond, F.col("_rated"))))

    (nf, af), (nm, am) = side(f), side(m)
    return per.groupBy("main_genre").agg(
        F.coalesce(nf, F.lit(0)).alias("ratings_f"), F.coalesce(nm, F.lit(0)).alias("ratings_m"),
        af.alias("avg_f"), am.alias("avg_m"))


def user_genre_affinity(st: Staging) -> DataFrame:
    """Per user and genre: ratings of that genre's movies and their share of the user's total."""
    movies = st.movies.select(F.col("id").alias("movie_id"))
    known = st.distinct_ratings.join(movies, "movie_id", "left_semi")
    totals = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("_total"))
    # Each rating meets its movie's few genre links; the counts combine map-side.
    per_genre = (known.join(_movie_genre_links(st), "movie_id")
                 .groupBy("user_id", "genre_id")
                 .agg(F.count(F.lit(1)).alias("ratings"), F.count("rating").alias("_rated"),
                      F.sum("rating").alias("_sum")))
    # Ratings without a user form a group of their own; a struct key matches it.
    totals = totals.select(F.struct("user_id").alias("_user"), "_total")
    return (per_genre.withColumn("_user", F.struct("user_id")).join(totals, "_user")
            .select("user_id", "genre_id", "ratings",
                    (F.col("ratings") / F.col("_total")).alias("share"),
                    (F.col("_sum") / F.col("_rated")).alias("avg_rating")))


def _per_user_kept(st: Staging) -> DataFrame:
    """Per user: distinct timed ratings of known movies (rows, rated rows, rating sum).

    Summed before meeting the user dimension, so the join sees one row per user.
    """
    movies = st.movies.select(F.col("id").alias("movie_id"))
    return (st.distinct_ratings.where(F.col("rated_at").isNotNull())
            .join(movies, "movie_id", "left_semi")
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.count("rating").alias("_rated"),
                 F.sum("rating").alias("_sum")))


def _activity(st: Staging, by: list[str]) -> DataFrame:
    users = dim_users(st).withColumnRenamed("dim_userid", "user_id")
    per_user = users.join(_per_user_kept(st), "user_id", "left")
    return (per_user.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("raters"),
                 F.coalesce(F.sum("_n"), F.lit(0)).alias("ratings"),
                 (F.sum("_sum") / F.sum("_rated")).alias("avg_rating"))
            .select(*by, "raters", "ratings",
                    (F.col("ratings") / F.col("raters")).alias("ratings_per_rater"),
                    "avg_rating"))


def occupation_activity(st: Staging) -> DataFrame:
    """Raters, ratings, ratings per rater and mean rating per occupation."""
    return (_activity(st, ["occupation"])
            .orderBy(F.col("ratings").desc(), F.col("occupation").asc_nulls_last()))


def age_band_activity(st: Staging) -> DataFrame:
    """Raters, ratings, ratings per rater and mean rating per age band and gender."""
    return _activity(st, ["age_group", "gender"])


def user_sessions(st: Staging, gap_seconds: int = 1800) -> DataFrame:
    """Rating sessions per user, split by more than 30 minutes of inactivity."""
    r = st.distinct_ratings.where(F.col("rated_at").isNotNull())
    return session_summary(sessionize(r, "user_id", "rated_at", "id", gap_seconds),
                           "user_id", "rated_at", "movie_id")


def cohort_retention(st: Staging) -> DataFrame:
    """Monthly cohorts by first rating month and how many rate again in later months."""
    r = st.distinct_ratings.where(F.col("rated_at").isNotNull())
    # A struct key also matches rows without a user, which count as one rater.
    active = r.select(F.struct("user_id").alias("rater"), month_start("rated_at").alias("month")).distinct()
    cohorts = active.groupBy("rater").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    return (active.join(cohorts, "rater")
            .groupBy("cohort_month", since.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_users"))
            .join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active_users"))


def movie_daily_trend(st: Staging) -> DataFrame:
    """Per known movie and day: count, running total and trailing 30-day mean rating."""
    r = (st.distinct_ratings.where(F.col("rated_at").isNotNull())
         .join(st.movies.select(F.col("id").alias("movie_id")), "movie_id", "left_semi"))
    daily = r.groupBy("movie_id", date_of("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("daily_ratings"), F.count("rating").alias("_rated"),
        F.sum("rating").alias("_sum"))
    # Windows run over daily rows: at most one row per movie and day.
    daily = daily.withColumn("_dayno", F.datediff("day", F.lit("1970-01-01").cast("date")))
    upto = Window.partitionBy("movie_id").orderBy("_dayno").rowsBetween(
        Window.unboundedPreceding, 0)
    trailing = Window.partitionBy("movie_id").orderBy("_dayno").rangeBetween(-29, 0)
    return daily.select(
        "movie_id", "day", "daily_ratings",
        F.sum("daily_ratings").over(upto).alias("cumulative_ratings"),
        (F.sum("_sum").over(trailing) / F.sum("_rated").over(trailing)).alias("trailing_30d_avg"))


def user_activity_summary(st: Staging) -> DataFrame:
    """One profile row per user_id in ratings."""
    # Days and movies are counted apart: two distinct counts at once would repeat every rating three times.
    per_day = st.distinct_ratings.groupBy("user_id", date_of("rated_at").alias("_day")).agg(
        F.min("rated_at").alias("_first"), F.max("rated_at").alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.count("rating").alias("_rated"), F.sum("rating").alias("_sum"))
    per_movie = st.ratings.select("user_id", "movie_id").distinct().groupBy("user_id").agg(
        F.count("movie_id").alias("_movies"))
    return per_day.unionByName(per_movie, allowMissingColumns=True).groupBy("user_id").agg(
        F.min("_first").alias("first_rated_at"), F.max("_last").alias("last_rated_at"),
        F.sum("_n").alias("num_ratings"), F.max("_movies").alias("distinct_movies"),
        (F.sum("_sum") / F.sum("_rated")).alias("avg_rating"), F.count("_day").alias("active_days"))


def movie_release_lag(st: Staging) -> DataFrame:
    """Ratings and mean rating by years between release and rating."""
    r = st.distinct_ratings.where(F.col("rated_at").isNotNull())
    per = r.groupBy("movie_id", F.year("rated_at").alias("_y")).agg(
        F.count(F.lit(1)).alias("_n"), F.count("rating").alias("_rated"),
        F.sum("rating").alias("_sum"))
    released = (st.movies.where(F.col("release_year").rlike("^[0-9]{4}$"))
                .select(F.col("id").alias("movie_id"),
                        F.col("release_year").cast("int").alias("_ry")))
    return (per.join(released, "movie_id")
            .groupBy((F.col("_y") - F.col("_ry")).cast("int").alias("lag_years"))
            .agg(F.sum("_n").alias("ratings"),
                 (F.sum("_sum") / F.sum("_rated")).alias("avg_rating")))


def movies_without_ratings(st: Staging) -> DataFrame:
    """Movies no staged rating refers to."""
    rated = st.ratings.select(F.col("movie_id").alias("id")).where(F.col("id").isNotNull())
    return st.movies.join(rated.distinct(), "id", "left_anti").select("id", "title",
                                                                      "release_year")


def zip_prefix(zip_code) -> F.Column:
    """First three digits of a five-digit postal code; 'other' for other codes."""
    z = F.regexp_replace(F.col(zip_code), r"^\s+|\s+$", "")
    return (F.when(F.col(zip_code).isNull(), F.lit(None).cast("string"))
            .when(z.rlike("^[0-9]{5}"), F.substring(z, 1, 3))
            .otherwise(F.lit("other")))


def zip_prefix_summary(st: Staging) -> DataFrame:
    """Users, ratings and mean rating by three-digit postal prefix."""
    per_user = st.distinct_ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count("rating").alias("_rated"),
        F.sum("rating").alias("_sum"))
    users = st.users.select(F.col("id").alias("user_id"), zip_prefix("zip_code").alias("zip_prefix"))
    return (users.join(per_user, "user_id", "left")
            .groupBy("zip_prefix")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.coalesce(F.sum("_n"), F.lit(0)).alias("ratings"),
                 (F.sum("_sum") / F.sum("_rated")).alias("avg_rating")))


def tag_trends_by_month(st: Staging, k: int = 5) -> DataFrame:
    """The k tags used by the most distinct users in each month."""
    t = st.tags.where(F.col("created_at").isNotNull() & F.col("tags").isNotNull()
                      & (F.col("tags") != ""))
    per = (t.groupBy(month_start("created_at").alias("month_start"), F.col("tags").alias("tag"))
           .agg(F.count_distinct("user_id").alias("users")))
    top = top_k_per_group(per, ["month_start"], [F.col("users").desc(), F.col("tag")], k,
                          salt_by="tag")
    return top.select("month_start", "rank", "tag", "users")


def _tag_key_series(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else
                 " ".join(unicodedata.normalize("NFKC", v).casefold().split()))


tag_key = F.pandas_udf(_tag_key_series, T.StringType())


def tag_variants(st: Staging) -> DataFrame:
    """Tag spellings grouped by a key blind to case, spacing and Unicode form.

    The key is computed once per distinct text (Arrow-batched), then joined
    back, so the Python step sees the vocabulary, not every tag row.
    """
    t = st.distinct_tags.where(F.col("tags").isNotNull())
    texts = t.select("tags").distinct().withColumn("tag_key", tag_key("tags"))
    keyed = t.join(texts, "tags").where(F.col("tag_key") != "")
    return keyed.groupBy("tag_key").agg(
        F.count_distinct("tags").alias("variants"), F.count_distinct("id").alias("uses"),
        F.count_distinct("movie_id").alias("movies"))


def release_decade_activity(st: Staging) -> DataFrame:
    """Ratings, raters and mean rating by the decade of each movie's release year.

    Counts distinct ratings with a time of movies whose release_year is four
    ASCII digits; ratings are rolled up per movie before meeting the movies.
    """
    r = st.distinct_ratings.where(F.col("rated_at").isNotNull())
    per_movie_user = r.groupBy("movie_id", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count("rating").alias("_rated"),
        F.sum("rating").alias("_sum"))
    decades = (st.movies.where(F.col("release_year").rlike("^[0-9]{4}$"))
               .select(F.col("id").alias("movie_id"),
                       (F.floor(F.col("release_year").cast("int") / 10) * 10).cast("int")
                       .alias("decade")))
    return (per_movie_user.join(decades, "movie_id").groupBy("decade")
            .agg(F.sum("_n").alias("ratings"), F.count_distinct("user_id").alias("raters"),
                 F.count_distinct("movie_id").alias("movies"),
                 (F.sum("_sum") / F.sum("_rated")).alias("avg_rating")))


def _q(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(Staging.read(spark, root))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


q_top_movies_by_rating_count = _q(top_movies_by_rating_count)
q_top_rated_movies_min_votes = _q(top_rated_movies_min_votes)
q_top_movies_per_genre = _q(top_movies_per_genre)
q_ratings_by_month = _q(ratings_by_month)
q_ratings_by_weekday_hour = _q(ratings_by_weekday_hour)
q_year_over_year_change = _q(year_over_year_change)
q_rating_distribution_by_movie = _q(rating_distribution_by_movie)
q_genre_share_by_year = _q(genre_share_by_year)
q_gender_genre_matrix = _q(gender_genre_matrix)
q_user_genre_affinity = _q(user_genre_affinity)
q_occupation_activity = _q(occupation_activity)
q_age_band_activity = _q(age_band_activity)
q_user_sessions = _q(user_sessions)
q_cohort_retention = _q(cohort_retention)
q_movie_daily_trend = _q(movie_daily_trend)
q_user_activity_summary = _q(user_activity_summary)
q_movie_release_lag = _q(movie_release_lag)
q_movies_without_ratings = _q(movies_without_ratings)
q_zip_prefix_summary = _q(zip_prefix_summary)
q_tag_trends_by_month = _q(tag_trends_by_month)
q_tag_variants = _q(tag_variants)
q_release_decade_activity = _q(release_decade_activity)


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the staging tables (registered as views under their names).

_DR = "(SELECT DISTINCT * FROM ratings)"

TOP_MOVIES_BY_RATING_COUNT_SQL = f"""
WITH c AS (SELECT r.movie_id, m.title, count(*)::BIGINT AS num_ratings,
                  avg(r.rating)::DOUBLE AS avg_rating
           FROM {_DR} r JOIN movies m ON m.id = r.movie_id GROUP BY 1, 2)
SELECT (row_number() OVER (ORDER BY num_ratings DESC, movie_id))::INTEGER AS rank,
       movie_id, title, num_ratings, avg_rating
FROM c ORDER BY rank LIMIT 10
"""

TOP_RATED_MOVIES_MIN_VOTES_SQL = f"""
WITH c AS (SELECT r.movie_id, m.title, count(*)::BIGINT AS num_ratings,
                  avg(r.rating)::DOUBLE AS avg_rating
           FROM {_DR} r JOIN movies m ON m.id = r.movie_id
           WHERE r.rating BETWEEN 1 AND 5 GROUP BY 1, 2 HAVING count(*) >= 50)
SELECT (row_number() OVER (ORDER BY avg_rating DESC, num_ratings DESC, movie_id))::INTEGER
         AS rank, movie_id, title, num_ratings, avg_rating
FROM c ORDER BY rank LIMIT 10
"""

TOP_MOVIES_PER_GENRE_SQL = f"""
WITH c AS (SELECT r.movie_id, count(*)::BIGINT AS num_ratings
           FROM {_DR} r JOIN movies m ON m.id = r.movie_id GROUP BY 1),
l AS (SELECT DISTINCT gm.movie_id, g.id AS genre_id, g.name AS genre_name
      FROM genres_movies gm JOIN genres g ON g.id = gm.genre_id),
k AS (SELECT l.genre_id, l.genre_name, c.movie_id, c.num_ratings,
             row_number() OVER (PARTITION BY l.genre_id ORDER BY c.num_ratings DESC,
                                c.movie_id) AS rank
      FROM l JOIN c ON c.movie_id = l.movie_id)
SELECT genre_id, genre_name, rank::INTEGER AS rank, movie_id, num_ratings FROM k WHERE rank <= 5
"""

RATINGS_BY_MONTH_SQL = f"""
SELECT date_trunc('month', rated_at)::DATE AS month_start, count(*)::BIGINT AS total_ratings,
       count(DISTINCT user_id)::BIGINT AS distinct_users, avg(rating)::DOUBLE AS avg_rating
FROM {_DR} WHERE rated_at IS NOT NULL GROUP BY 1
"""

RATINGS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT isodow(rated_at)::INTEGER AS weekday, hour(rated_at)::INTEGER AS hour,
       count(*)::BIGINT AS total_ratings
FROM {_DR} WHERE rated_at IS NOT NULL GROUP BY 1, 2
"""

RATING_DISTRIBUTION_BY_MOVIE_SQL = f"""
SELECT movie_id,
  count(*) FILTER (WHERE rating = 1)::BIGINT AS stars_1,
  count(*) FILTER (WHERE rating = 2)::BIGINT AS stars_2,
  count(*) FILTER (WHERE rating = 3)::BIGINT AS stars_3,
  count(*) FILTER (WHERE rating = 4)::BIGINT AS stars_4,
  count(*) FILTER (WHERE rating = 5)::BIGINT AS stars_5,
  count(*)::BIGINT AS total
FROM {_DR} WHERE rating BETWEEN 1 AND 5 GROUP BY movie_id
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at,
       count(*)::BIGINT AS num_ratings, count(DISTINCT movie_id)::BIGINT AS distinct_movies,
       avg(rating)::DOUBLE AS avg_rating,
       count(DISTINCT CAST(rated_at AS DATE))::BIGINT AS active_days
FROM {_DR} GROUP BY user_id
"""

MOVIE_RELEASE_LAG_SQL = f"""
SELECT (year(r.rated_at) - CAST(m.release_year AS INTEGER))::INTEGER AS lag_years,
       count(*)::BIGINT AS ratings, avg(r.rating)::DOUBLE AS avg_rating
FROM {_DR} r JOIN movies m ON m.id = r.movie_id
WHERE r.rated_at IS NOT NULL AND regexp_full_match(m.release_year, '[0-9]{{4}}')
GROUP BY 1
"""

MOVIES_WITHOUT_RATINGS_SQL = """
SELECT id, title, release_year FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movie_id = m.id)
"""

ZIP_PREFIX_SUMMARY_SQL = f"""
WITH u AS (
  SELECT id, CASE WHEN zip_code IS NULL THEN NULL
                  WHEN regexp_matches(regexp_replace(zip_code, '^\\s+|\\s+$', '', 'g'),
                                      '^[0-9]{{5}}')
                  THEN substr(regexp_replace(zip_code, '^\\s+|\\s+$', '', 'g'), 1, 3)
                  ELSE 'other' END AS zip_prefix
  FROM users)
SELECT u.zip_prefix, count(DISTINCT u.id)::BIGINT AS users, count(r.id)::BIGINT AS ratings,
       avg(r.rating)::DOUBLE AS avg_rating
FROM u LEFT JOIN {_DR} r ON r.user_id = u.id GROUP BY 1
"""

TAG_TRENDS_BY_MONTH_SQL = """
WITH c AS (SELECT date_trunc('month', created_at)::DATE AS month_start, tags AS tag,
                  count(DISTINCT user_id)::BIGINT AS users
           FROM tags WHERE created_at IS NOT NULL AND tags IS NOT NULL AND tags <> ''
           GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY users DESC, tag) AS rank
      FROM c)
SELECT month_start, rank::INTEGER AS rank, tag, users FROM k WHERE rank <= 5
"""

USER_SESSIONS_SQL = f"""
WITH r AS (SELECT * FROM {_DR} WHERE rated_at IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(rated_at) OVER w IS NULL
                       OR epoch_us(rated_at) - epoch_us(lag(rated_at) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY rated_at, id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY rated_at, id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
      FROM f)
SELECT user_id, session_no::INTEGER AS session_no, min(rated_at) AS session_start,
       max(rated_at) AS session_end, count(*)::BIGINT AS ratings,
       count(DISTINCT movie_id)::BIGINT AS distinct_movies
FROM n GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, date_trunc('month', rated_at)::DATE AS month
           FROM {_DR} WHERE rated_at IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month,
       ((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month))
         ::INTEGER AS months_since,
       s.cohort_size::BIGINT AS cohort_size, count(*)::BIGINT AS active_users
FROM a JOIN c ON a.user_id IS NOT DISTINCT FROM c.user_id
JOIN s ON s.cohort_month = c.cohort_month GROUP BY 1, 2, 3
"""

MOVIE_DAILY_TREND_SQL = f"""
WITH r AS (SELECT r.* FROM {_DR} r JOIN movies m ON m.id = r.movie_id
           WHERE r.rated_at IS NOT NULL),
d AS (SELECT movie_id, CAST(rated_at AS DATE) AS day, count(*) AS n FROM r GROUP BY 1, 2)
SELECT d.movie_id, d.day, d.n::BIGINT AS daily_ratings,
  (SELECT count(*) FROM r WHERE r.movie_id = d.movie_id
     AND CAST(r.rated_at AS DATE) <= d.day)::BIGINT AS cumulative_ratings,
  (SELECT avg(rating) FROM r WHERE r.movie_id = d.movie_id
     AND CAST(r.rated_at AS DATE) BETWEEN d.day - INTERVAL 29 DAY AND d.day)::DOUBLE
     AS trailing_30d_avg
FROM d
"""

_FACT_ONCE = """
WITH du AS (
  SELECT u.id AS dim_userid, ag.name AS age_group, u.gender, o.name AS occupation
  FROM users u JOIN age_group ag ON u.age = ag.id JOIN occupations o ON u.occupation_id = o.id),
mg AS (SELECT movies.id AS movie_id, min(name) AS main_genre FROM movies
  LEFT JOIN genres_movies ON movie_id = movies.id LEFT JOIN genres ON genres.id = genre_id GROUP BY 1),
f AS (SELECT DISTINCT r.id, r.rating, r.rated_at, du.*, mg.main_genre
      FROM ratings r JOIN du ON du.dim_userid = r.user_id JOIN mg ON mg.movie_id = r.movie_id
      WHERE r.rated_at IS NOT NULL)
"""

GENDER_GENRE_MATRIX_SQL = _FACT_ONCE + """
SELECT main_genre,
  count(*) FILTER (WHERE gender = 'F')::BIGINT AS ratings_f,
  count(*) FILTER (WHERE gender = 'M')::BIGINT AS ratings_m,
  avg(rating) FILTER (WHERE gender = 'F')::DOUBLE AS avg_f,
  avg(rating) FILTER (WHERE gender = 'M')::DOUBLE AS avg_m
FROM f WHERE gender IN ('F', 'M') GROUP BY 1
"""

OCCUPATION_ACTIVITY_SQL = _FACT_ONCE + """
, u AS (SELECT occupation, count(*) AS raters FROM du GROUP BY 1),
x AS (SELECT occupation, count(*) AS ratings, avg(rating) AS avg_rating FROM f GROUP BY 1)
SELECT u.occupation, u.raters::BIGINT AS raters, coalesce(x.ratings, 0)::BIGINT AS ratings,
       (coalesce(x.ratings, 0) / u.raters)::DOUBLE AS ratings_per_rater,
       x.avg_rating::DOUBLE AS avg_rating
FROM u LEFT JOIN x USING (occupation) ORDER BY 3 DESC, 1
"""

AGE_BAND_ACTIVITY_SQL = _FACT_ONCE + """
, u AS (SELECT age_group, gender, count(*) AS raters FROM du GROUP BY 1, 2),
x AS (SELECT age_group, gender, count(*) AS ratings, avg(rating) AS avg_rating FROM f
      GROUP BY 1, 2)
SELECT u.age_group, u.gender, u.raters::BIGINT AS raters,
       coalesce(x.ratings, 0)::BIGINT AS ratings,
       (coalesce(x.ratings, 0) / u.raters)::DOUBLE AS ratings_per_rater,
       x.avg_rating::DOUBLE AS avg_rating
FROM u LEFT JOIN x ON u.age_group IS NOT DISTINCT FROM x.age_group
                  AND u.gender IS NOT DISTINCT FROM x.gender
"""

USER_GENRE_AFFINITY_SQL = f"""
WITH r AS (SELECT r.* FROM {_DR} r JOIN movies m ON m.id = r.movie_id),
t AS (SELECT user_id, count(*) AS total FROM r GROUP BY 1),
l AS (SELECT DISTINCT gm.movie_id, gm.genre_id FROM genres_movies gm
      JOIN genres g ON g.id = gm.genre_id)
SELECT r.user_id, l.genre_id, count(*)::BIGINT AS ratings,
       (count(*) / any_value(t.total))::DOUBLE AS share, avg(r.rating)::DOUBLE AS avg_rating
FROM r JOIN l ON l.movie_id = r.movie_id JOIN t ON t.user_id IS NOT DISTINCT FROM r.user_id
GROUP BY 1, 2
"""

RELEASE_DECADE_ACTIVITY_SQL = f"""
SELECT (floor(CAST(m.release_year AS INTEGER) / 10) * 10)::INTEGER AS decade,
       count(*)::BIGINT AS ratings, count(DISTINCT r.user_id)::BIGINT AS raters,
       count(DISTINCT r.movie_id)::BIGINT AS movies, avg(r.rating)::DOUBLE AS avg_rating
FROM {_DR} r JOIN movies m ON m.id = r.movie_id
WHERE r.rated_at IS NOT NULL AND regexp_full_match(m.release_year, '[0-9]{{4}}')
GROUP BY 1
"""

YEAR_OVER_YEAR_CHANGE_SQL = FACT_ROWS_SQL + """
, y AS (SELECT year(rated_at)::INTEGER AS year, count(*)::BIGINT AS total_ratings,
               avg(rating)::DOUBLE AS avg_rating FROM fk GROUP BY 1)
SELECT y.year, y.total_ratings, y.avg_rating, p.total_ratings AS prev_total_ratings,
       (100.0 * (y.total_ratings - p.total_ratings) / p.total_ratings)::DOUBLE
         AS total_change_pct,
       (y.avg_rating - p.avg_rating)::DOUBLE AS avg_change
FROM y LEFT JOIN y p ON p.year = y.year - 1 ORDER BY 1
"""

GENRE_SHARE_BY_YEAR_SQL = FACT_ROWS_SQL + """
, g AS (SELECT year(fk.rated_at)::INTEGER AS year, dg.name AS genre_name, count(*) AS ratings
        FROM fk LEFT JOIN genres dg ON dg.id = fk.dim_genreid GROUP BY 1, 2)
SELECT year, genre_name, ratings::BIGINT AS ratings,
       (ratings / sum(ratings) OVER (PARTITION BY year))::DOUBLE AS share
FROM g
"""
