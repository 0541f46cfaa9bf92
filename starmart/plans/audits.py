"""Audits of the staging tables: declared keys, references, profiles, rating rules.

The storage format enforces no primary or foreign key, so these jobs report
what the declarations promise and the data breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.quality import (column_profile, key_violations, orphans, rule_reasons,
                                        union_all)
from starmart.session import scratch_path
from starmart.sources.staging import FOREIGN_KEYS, STAGING_SCHEMAS, STAGING_TABLES, Staging
from starmart.sources.warehouse import Warehouse


def primary_key_audit(st: Staging) -> DataFrame:
    """Null or repeated values of every table's id, and repeated genre names."""
    audited = [(t, "id") for t in STAGING_TABLES] + [("genres", "name")]
    return union_all([
        key_violations(st.table(t), c).select(F.lit(t).alias("table_name"),
                                              F.lit(c).alias("key_column"), "key_value",
                                              "row_count")
        for t, c in audited])


def foreign_key_audit(st: Staging) -> DataFrame:
    """References to missing parents for the eight declared foreign keys."""
    return union_all([
        orphans(st.table(child), col, st.table(parent), pcol)
        .select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                "missing_value", "child_ids")
        for child, col, parent, pcol in FOREIGN_KEYS])


def staging_profile(st: Staging) -> DataFrame:
    """Rows, nulls and distinct values of every column of the eight staging tables."""
    return union_all([column_profile(st.table(t), t) for t in STAGING_TABLES])


def ratings_validation(st: Staging) -> tuple[DataFrame, DataFrame]:
    """(clean distinct ratings, quarantined distinct ratings with sorted rule names).

    Users and movies are reduced to their distinct ids and joined as flags,
    one join per side.
    """
    users = st.users.select(F.col("id").alias("user_id"), F.lit(True).alias("_known_user")) \
        .distinct()
    movies = st.movies.select(F.col("id").alias("movie_id"), F.lit(True).alias("_known_movie")) \
        .distinct()
    flagged = (st.distinct_ratings.join(users, "user_id", "left").join(movies, "movie_id", "left")
               .withColumn("reasons", rule_reasons({
                   "missing_time": F.col("rated_at").isNotNull(),
                   "rating_out_of_range": F.col("rating").isNull()
                   | F.col("rating").between(1, 5),
                   "unknown_user": F.col("_known_user").isNotNull(),
                   "unknown_movie": F.col("_known_movie").isNotNull(),
               })))
    cols = ["id", "user_id", "movie_id", "rating", "rated_at"]
    clean = flagged.where(F.size("reasons") == 0).select(*cols)
    quarantined = flagged.where(F.size("reasons") > 0).select(*cols, "reasons")
    return clean, quarantined


def store_ratings_validation(st: Staging, warehouse: Warehouse) -> DataFrame:
    """Store the clean and quarantined ratings as two tables; return the quarantine."""
    clean, quarantined = ratings_validation(st)
    warehouse.write("ratings_clean", clean)
    warehouse.write("ratings_quarantine", quarantined)
    return warehouse.read("ratings_quarantine")


def store_ratings_dedup(st: Staging, warehouse: Warehouse) -> DataFrame:
    """Store the staged ratings with re-delivered copies removed; return the stored table."""
    warehouse.write("ratings_dedup", st.distinct_ratings.select(
        "id", "user_id", "movie_id", "rating", "rated_at"))
    return warehouse.read("ratings_dedup")


# ------------------------------------------------------- (spark, root) queries

def q_primary_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return primary_key_audit(Staging.read(spark, root))


def q_foreign_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return foreign_key_audit(Staging.read(spark, root))


def q_staging_profile(spark: SparkSession, root: str) -> DataFrame:
    return staging_profile(Staging.read(spark, root))


def q_ratings_validation(spark: SparkSession, root: str) -> DataFrame:
    return store_ratings_validation(Staging.read(spark, root),
                                    Warehouse(spark, scratch_path(spark, "ratings_validation")))


def q_ratings_dedup(spark: SparkSession, root: str) -> DataFrame:
    return store_ratings_dedup(Staging.read(spark, root),
                               Warehouse(spark, scratch_path(spark, "ratings_dedup")))


# ------------------------------------------------------------ reference SQL

_TABLES = ["age_group", "genres", "movies", "genres_movies", "occupations", "users", "ratings",
           "tags"]

PRIMARY_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, "
     f"count(*)::BIGINT AS row_count FROM {t} GROUP BY id HAVING id IS NULL OR count(*) > 1"
     for t in _TABLES]
    + ["SELECT 'genres', 'name', name, count(*)::BIGINT FROM genres GROUP BY name "
       "HAVING name IS NULL OR count(*) > 1"])

_FKS = [("genres_movies", "movie_id", "movies"), ("genres_movies", "genre_id", "genres"),
        ("users", "age", "age_group"), ("users", "occupation_id", "occupations"),
        ("ratings", "user_id", "users"), ("ratings", "movie_id", "movies"),
        ("tags", "user_id", "users"), ("tags", "movie_id", "movies")]

FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, {col} AS missing_value, "
    f"count(DISTINCT id)::BIGINT AS child_ids FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL) "
    f"GROUP BY {col}" for c, col, p in _FKS)

RATINGS_VALIDATION_SQL = """
WITH r AS (SELECT DISTINCT * FROM ratings),
f AS (
  SELECT r.*, list_sort(list_filter([
      CASE WHEN rated_at IS NULL THEN 'missing_time' END,
      CASE WHEN rating IS NOT NULL AND rating NOT BETWEEN 1 AND 5
           THEN 'rating_out_of_range' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.id = r.user_id)
           THEN 'unknown_user' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM movies m WHERE m.id = r.movie_id)
           THEN 'unknown_movie' END], lambda x: x IS NOT NULL)) AS reasons
  FROM r)
SELECT id, user_id, movie_id, rating, rated_at, reasons FROM f WHERE len(reasons) > 0
"""

RATINGS_DEDUP_SQL = "SELECT DISTINCT id, user_id, movie_id, rating, rated_at FROM ratings"

STAGING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS row_count, "
    f"(count(*) - count({c}))::BIGINT AS null_count, "
    f"count(DISTINCT {c})::BIGINT AS distinct_count FROM {t}"
    for t in _TABLES for c in STAGING_SCHEMAS[t].fieldNames())
