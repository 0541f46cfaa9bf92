"""Dashboard reports over the ratings star.

Every report groups fact rows by dimension attributes.  The attributes they
use (AM/PM of the time member, calendar year of the date member, the user's
labels) are functions of the rating's own timestamp and user, so the
reports skip numbering the date, time and tag members.  A rating becomes as
many fact rows as there are genres named its movie's main genre, so each
rating is weighted by that fan-out, summed per user and report key, and
only those per-user totals meet the user dimension.

Each ``*_SQL`` constant states the same report in DuckDB SQL over the
staging tables (registered as views under their names), written in the
form of correlated subqueries; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import half_day
from starmart.plans.star import (DIM_MOVIES_SQL, DIM_USERS_SQL, FACT_RATINGS_SQL, dim_users,
                                 main_genre_keys)
from starmart.sources.staging import Staging


def _asc(c: str):
    return F.col(c).asc_nulls_last()


def movie_weights(st: Staging) -> DataFrame:
    """movie_id (known movies) -> fact rows each of its ratings becomes (the genre fan-out)."""
    return main_genre_keys(st).groupBy("movie_id").agg(F.count(F.lit(1)).alias("_w"))


def user_totals(st: Staging, key: Column, key_name: str) -> DataFrame:
    """Fact-row totals per (user_id, key): rows, rated rows and rating sum.

    Ratings are weighted by their movie's fan-out and summed per user and
    key before they meet the user dimension, so the user join sees one row
    per user and key instead of one per rating; the sums combine map-side.
    """
    r = st.distinct_ratings.where(F.col("rated_at").isNotNull())
    w = F.col("_w")
    return (r.join(movie_weights(st), "movie_id")
            .groupBy("user_id", key.alias(key_name))
            .agg(F.sum(w).alias("_n"),
                 F.sum(F.when(F.col("rating").isNotNull(), w).otherwise(0)).alias("_rated"),
                 F.sum(F.col("rating").cast("long") * w).alias("_sum")))


def _by_users(st: Staging, key: Column, key_name: str) -> DataFrame:
    users = dim_users(st).withColumnRenamed("dim_userid", "user_id")
    return user_totals(st, key, key_name).join(users, "user_id")


def _measures(with_avg: bool = True):
    out = [F.sum("_n").alias("total_ratings")]
    if with_avg:
        out.append((F.sum("_sum") / F.sum("_rated")).alias("avg_rating"))
    return out


def ratings_by_half_day_gender(st: Staging) -> DataFrame:
    """Fact rows by AM/PM of the rating time and the rater's gender."""
    totals = _by_users(st, half_day(F.hour("rated_at")), "time_period")
    return (totals.groupBy("time_period", "gender").agg(*_measures(with_avg=False))
            .orderBy(_asc("time_period"), _asc("gender")))


def ratings_by_age_occupation(st: Staging) -> DataFrame:
    """Fact rows and mean rating by age band and occupation, busiest first."""
    totals = _by_users(st, F.lit(0), "_all")
    return (totals.groupBy("age_group", "occupation").agg(*_measures())
            .orderBy(F.col("total_ratings").desc(), _asc("age_group"), _asc("occupation")))


def ratings_by_year(st: Staging) -> DataFrame:
    """Fact rows and mean rating per calendar year of the rating."""
    totals = _by_users(st, F.year("rated_at").cast("int"), "year")
    return totals.groupBy("year").agg(*_measures()).orderBy(_asc("year"))


def avg_rating_by_year(st: Staging) -> DataFrame:
    """Mean rating per calendar year of the rating."""
    return ratings_by_year(st).select("year", "avg_rating").orderBy(_asc("year"))


def rating_histogram_by_occupation(st: Staging) -> DataFrame:
    """Fact rows per occupation and star value (null stars form their own group)."""
    totals = _by_users(st, F.col("rating"), "rating")
    return (totals.groupBy("occupation", "rating")
            .agg(F.sum("_n").alias("rating_count"),
                 (F.sum("_sum") / F.sum("_rated")).alias("avg_rating"))
            .orderBy(_asc("occupation"), _asc("rating")))


REPORTS = {
    "ratings_by_half_day_gender": ratings_by_half_day_gender,
    "ratings_by_age_occupation": ratings_by_age_occupation,
    "ratings_by_year": ratings_by_year,
    "avg_rating_by_year": avg_rating_by_year,
    "rating_histogram_by_occupation": rating_histogram_by_occupation,
}


def q_ratings_by_half_day_gender(spark: SparkSession, root: str) -> DataFrame:
    return ratings_by_half_day_gender(Staging.read(spark, root))


def q_ratings_by_age_occupation(spark: SparkSession, root: str) -> DataFrame:
    return ratings_by_age_occupation(Staging.read(spark, root))


def q_ratings_by_year(spark: SparkSession, root: str) -> DataFrame:
    return ratings_by_year(Staging.read(spark, root))


def q_avg_rating_by_year(spark: SparkSession, root: str) -> DataFrame:
    return avg_rating_by_year(Staging.read(spark, root))


def q_rating_histogram_by_occupation(spark: SparkSession, root: str) -> DataFrame:
    return rating_histogram_by_occupation(Staging.read(spark, root))


# ------------------------------------------------------------ reference SQL

# The fact with the attributes of its user and its movie's main genre.
FACT_ROWS_SQL = f"""
WITH fk AS (
  SELECT fact_ratingid, rating_datetime AS rated_at, rating, dim_userid AS user_id, dim_movieid AS movie_id,
         dim_genreid, main_genre, age_group, gender, zip_code, occupation
  FROM ({FACT_RATINGS_SQL}) NATURAL JOIN ({DIM_USERS_SQL})
  NATURAL JOIN (SELECT dim_movieid, main_genre FROM ({DIM_MOVIES_SQL})))
"""

RATINGS_BY_HALF_DAY_GENDER_SQL = FACT_ROWS_SQL + """
SELECT CASE WHEN hour(rated_at) < 12 THEN 'AM' ELSE 'PM' END AS time_period, gender,
       count(*)::BIGINT AS total_ratings
FROM fk GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

RATINGS_BY_AGE_OCCUPATION_SQL = FACT_ROWS_SQL + """
SELECT age_group, occupation, count(*)::BIGINT AS total_ratings, avg(rating)::DOUBLE AS avg_rating
FROM fk GROUP BY 1, 2 ORDER BY 3 DESC, 1 NULLS LAST, 2 NULLS LAST
"""

RATINGS_BY_YEAR_SQL = FACT_ROWS_SQL + """
SELECT year(rated_at)::INTEGER AS year, count(*)::BIGINT AS total_ratings,
       avg(rating)::DOUBLE AS avg_rating
FROM fk GROUP BY 1 ORDER BY 1
"""

AVG_RATING_BY_YEAR_SQL = FACT_ROWS_SQL + """
SELECT year(rated_at)::INTEGER AS year, avg(rating)::DOUBLE AS avg_rating
FROM fk GROUP BY 1 ORDER BY 1
"""

RATING_HISTOGRAM_BY_OCCUPATION_SQL = FACT_ROWS_SQL + """
SELECT occupation, rating, count(*)::BIGINT AS rating_count, avg(rating)::DOUBLE AS avg_rating
FROM fk GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""
