"""Warehouse jobs: refresh the star, publish dashboards, export the fact, reconcile.

``warehouse_refresh`` builds the seven star tables and publishes them as one
set: a marker with a fingerprint of the staging inputs makes the set current
only after every table is complete.  A rerun on the same input changes nothing,
and a restart after a stop replaces what the stopped run wrote.  However often
the jobs run, three sets of tables are stored at most: the current one, the one
before it, which readers may still use, and the one being written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.reports import (AVG_RATING_BY_YEAR_SQL, FACT_ROWS_SQL,
                                    RATING_HISTOGRAM_BY_OCCUPATION_SQL,
                                    RATINGS_BY_AGE_OCCUPATION_SQL,
                                    RATINGS_BY_HALF_DAY_GENDER_SQL, RATINGS_BY_YEAR_SQL)
from starmart.plans.star import (DIM_DATES_SQL, DIM_GENRES_SQL, DIM_MOVIES_SQL, DIM_TAGS_SQL,
                                 DIM_TIME_SQL, DIM_USERS_SQL, FACT_RATINGS_SQL, Star, broadcast_if_few, build_star,
                                 dim_dates, dim_genres, dim_tags, dim_users, kept_ratings)
from starmart.session import scratch_path, work_dir
from starmart.sources.staging import STAGING_TABLES, Staging, table_path
from starmart.sources.warehouse import Warehouse

STAR_SET = "star"
REPORT_SET = "dashboard"


def _asc(c: str):
    return F.col(c).asc_nulls_last()


def _counts(spark: SparkSession, rows: list[tuple[str, DataFrame]], name_col: str) -> DataFrame:
    """One row per (name, stored table): its row count, from the stored files."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias(name_col), "row_count") for n, df in rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ refresh

def warehouse_refresh(spark: SparkSession, staging_root: str, warehouse_root: str,
                      database: str | None = "starmart") -> DataFrame:
    """Build and publish the star from the staging tables; return stored row counts.

    With ``database``, SQL users find the seven tables in a namespace (see
    :func:`register_set`).  Intermediate copies lie in the
    session's work folder, so a run that stops leaves none in the warehouse.
    """
    wh = Warehouse(spark, warehouse_root)
    version = wh.fs.fingerprint([table_path(staging_root, t) for t in STAGING_TABLES],
                                salt=f"{code_fingerprint()}:{wh.root}")
    if wh.current_version(STAR_SET) != version:
        scratch = scratch_path(spark, "star-build")
        star = build_star(Staging.read(spark, staging_root), scratch)
        wh.publish_set(STAR_SET, version, star.tables())
        wh.fs.delete(scratch)  # the numbered members written by this run
    if database:
        register_set(spark, wh, STAR_SET, database, Star.TABLES)
    return _counts(spark, [(t, wh.read_current(STAR_SET, t)) for t in Star.TABLES], "table_name")


def register_set(spark: SparkSession, wh: Warehouse, set_name: str, database: str,
                 tables) -> str:
    """Register the current set as a namespace ``<database>_<set>_<0..2>``; return its name.

    Each place that sets are stored in has a namespace of its own, so a reader
    who stays in one sees no mix of versions until the set after next is written.
    """
    seq = wh.published(set_name)[-1][0]
    namespace = f"{database}_{set_name}_{seq % wh.SLOTS}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` "
              f"LOCATION '{wh.root}/_catalog/{namespace}'")
    for t in tables:
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{t}` USING parquet "
                  f"LOCATION '{wh.slot_path(set_name, seq, t)}'")
        spark.sql(f"REFRESH TABLE `{namespace}`.`{t}`")
    return namespace


def code_fingerprint() -> str:
    """A hash of this library's source: a published star is a function of inputs and code."""
    import hashlib
    import pathlib
    root = pathlib.Path(__file__).resolve().parent.parent
    h = hashlib.sha1()
    for f in sorted(root.rglob("*.py")):
        h.update(f.relative_to(root).as_posix().encode())
        h.update(f.read_bytes())
    return h.hexdigest()[:16]


def stored_star(spark: SparkSession, warehouse_root: str) -> Star:
    """The published star tables."""
    wh = Warehouse(spark, warehouse_root)
    return Star(*[wh.read_current(STAR_SET, t) for t in Star.TABLES])


def default_warehouse(spark: SparkSession) -> str:
    """The warehouse folder under the session's shared work folder."""
    return f"{work_dir(spark).rstrip('/')}/starmart/warehouse"


# ------------------------------------------------------------------ dashboards over the star

def star_reports(star: Star) -> dict[str, DataFrame]:
    """The five dashboard reports as joins of the stored fact to its dimensions."""
    f, t, u, d = star.fact_ratings, star.dim_time, star.dim_users, star.dim_dates
    fu = f.join(u, "dim_userid")
    fd = f.join(d.select("dim_dateid", "year"), "dim_dateid")
    by_year = (fd.groupBy("year").agg(F.count("fact_ratingid").alias("total_ratings"),
                                      F.avg("rating").alias("avg_rating")))
    return {
        "ratings_by_half_day_gender":
            f.join(t.select("dim_timeid", "ampm"), "dim_timeid").join(u, "dim_userid")
            .groupBy(F.col("ampm").alias("time_period"), "gender")
            .agg(F.count("fact_ratingid").alias("total_ratings"))
            .orderBy(_asc("time_period"), _asc("gender")),
        "ratings_by_age_occupation":
            fu.groupBy("age_group", "occupation")
            .agg(F.count("fact_ratingid").alias("total_ratings"), F.avg("rating").alias("avg_rating"))
            .orderBy(F.col("total_ratings").desc(), _asc("age_group"), _asc("occupation")),
        "ratings_by_year": by_year.orderBy("year"),
        "avg_rating_by_year": by_year.select("year", "avg_rating").orderBy("year"),
        "rating_histogram_by_occupation":
            fu.groupBy("occupation", "rating")
            .agg(F.count("fact_ratingid").alias("rating_count"), F.avg("rating").alias("avg_rating"))
            .orderBy(_asc("occupation"), _asc("rating")),
    }


def dashboard_publish(spark: SparkSession, warehouse_root: str,
                      database: str | None = "starmart") -> DataFrame:
    """Compute the five reports on the stored star, store them as one set, return row counts."""
    wh = Warehouse(spark, warehouse_root)
    version = wh.current_version(STAR_SET)
    if version is None:
        raise FileNotFoundError(f"no published star under {warehouse_root}")
    reports = star_reports(stored_star(spark, warehouse_root))
    # Readers of the earlier set are not disturbed: it stays until the next run but one.
    wh.publish_set(REPORT_SET, f"{version}_{uuid.uuid4().hex[:8]}", reports)
    if database:
        register_set(spark, wh, REPORT_SET, database, list(reports))
    return _counts(spark, [(n, wh.read_current(REPORT_SET, n)) for n in reports], "report_name")


# ------------------------------------------------------------------ export

def fact_export_by_month(fact: DataFrame, target: str, rows_per_file: int = 5_000_000) -> DataFrame:
    """Write the fact partitioned by year and month of the rating; rows per folder written.

    Dynamic partition overwrite replaces only the months present in ``fact``
    and leaves other months' folders as they were.  Rows are clustered by
    month, and adaptive execution splits a large month over as many tasks as
    its size needs.
    """
    out = (fact.withColumn("year", F.year("rating_datetime"))
           .withColumn("month", F.month("rating_datetime")))
    clustered = out.hint("rebalance", "year", "month")
    (clustered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", rows_per_file).partitionBy("year", "month").parquet(target))
    spark = fact.sparkSession
    written = spark.read.parquet(target)
    months = F.broadcast(out.select("year", "month").distinct())
    return (written.join(months, ["year", "month"], "left_semi")
            .groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows")))


# ------------------------------------------------------------------ reconciliation

def star_integrity_check(st: Staging, star: Star) -> DataFrame:
    """Where every staged rating went and whether every fact key resolves."""
    r = st.distinct_ratings
    users = star.dim_users.select(F.col("dim_userid").alias("user_id"), F.lit(1).alias("_u"))
    movies = st.movies.select(F.col("id").alias("movie_id"), F.lit(1).alias("_m")).distinct()
    fates = (r.join(broadcast_if_few(users, star.dim_users), "user_id", "left")
             .join(broadcast_if_few(movies, st.movies), "movie_id", "left")
             .agg(F.count(F.lit(1)).alias("staged_ratings"),
                  F.count(F.when(F.col("rated_at").isNull(), 1)).alias("dropped_no_time"),
                  F.count(F.when(F.col("rated_at").isNotNull() & F.col("_u").isNull(), 1))
                  .alias("dropped_no_user"),
                  F.count(F.when(F.col("rated_at").isNotNull() & F.col("_u").isNotNull()
                                 & F.col("_m").isNull(), 1)).alias("dropped_no_movie")))
    f = star.fact_ratings
    keys = [("dim_dateid", star.dim_dates, False), ("dim_timeid", star.dim_time, False),
            ("dim_userid", star.dim_users, False), ("dim_movieid", star.dim_movies, False),
            ("dim_genreid", star.dim_genres, True), ("dim_tagid", star.dim_tags, True)]
    checked = f
    broken = F.lit(False)
    for key, dim, optional in keys:
        flag = f"_has_{key}"
        known = dim.select(key, F.lit(True).alias(flag)).distinct()
        checked = checked.join(broadcast_if_few(known, dim), key, "left")
        missing = F.col(flag).isNull()
        if optional:
            missing = F.col(key).isNotNull() & missing
        broken = broken | missing
    fact_stats = checked.agg(F.count(F.lit(1)).alias("_rows"),
                             F.count_distinct("fact_ratingid").alias("fact_ratings"),
                             F.count(F.when(broken, 1)).alias("broken_keys"))
    def checks(stats: DataFrame, values: dict[str, Column]) -> DataFrame:
        named = [F.struct(F.lit(name).alias("check_name"), value.alias("value"))
                 for name, value in values.items()]
        return stats.select(F.explode(F.array(*named)).alias("check")).select("check.*")

    return checks(fates, {c: F.col(c) for c in fates.columns}).union(checks(fact_stats, {
        "fact_ratings": F.col("fact_ratings"), "extra_genre_rows": F.col("_rows") - F.col("fact_ratings"),
        "broken_keys": F.col("broken_keys")}))


# ------------------------------------------------------------------ inspections and genre reports

def ratings_by_main_genre(st: Staging) -> DataFrame:
    """Fact rows and mean rating per genre key the fact carries (null key included)."""
    names = dim_genres(st)
    per = (kept_ratings(st).groupBy("dim_genreid")
           .agg(F.count(F.lit(1)).alias("total_ratings"), F.avg("rating").alias("avg_rating")))
    return (per.join(names, "dim_genreid", "left")
            .select("dim_genreid", "genre_name", "total_ratings", "avg_rating")
            .orderBy(F.col("total_ratings").desc(), _asc("dim_genreid")))


def ratings_by_genre(st: Staging) -> DataFrame:
    """Ratings per genre, a rating counting once under every genre of its movie."""
    users = st.users.select(F.col("id").alias("user_id")).distinct()
    r = (st.distinct_ratings.where(F.col("rated_at").isNotNull())
         .join(users, "user_id", "left_semi"))
    per_movie = r.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"),
                                          F.count("rating").alias("_rated"),
                                          F.sum("rating").alias("_sum"))
    per_movie = per_movie.join(st.movies.select(F.col("id").alias("movie_id")), "movie_id")
    links = st.genres_movies.select("movie_id", "genre_id").distinct()
    per_genre = (per_movie.join(links, "movie_id").groupBy("genre_id")
                 .agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("movies_rated"),
                      F.sum("_rated").alias("_rated"), F.sum("_sum").alias("_sum")))
    return (st.genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre_name"))
            .join(per_genre, "genre_id", "left")
            .select("genre_id", "genre_name",
                    F.coalesce("_n", F.lit(0)).alias("total_ratings"),
                    F.coalesce("movies_rated", F.lit(0)).alias("movies_rated"),
                    (F.col("_sum") / F.col("_rated")).alias("avg_rating")))


def tags_matching_pattern(st: Staging, pattern: str = "%twist%") -> DataFrame:
    """Tag dimension members whose text matches a case-sensitive LIKE pattern, in key order."""
    return dim_tags(st).where(F.col("tag_name").like(pattern)).orderBy("dim_tagid")


def dates_of_year(st: Staging, year: int = 2000) -> DataFrame:
    """Date dimension members of one calendar year, in key order."""
    return dim_dates(st).where(F.col("year") == year).orderBy("dim_dateid")


def dim_users_listing(st: Staging) -> DataFrame:
    """The user dimension in key order."""
    return dim_users(st).orderBy("dim_userid")


# ------------------------------------------------------- (spark, root) queries

def q_warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_refresh(spark, root, default_warehouse(spark))


def q_dashboard_publish(spark: SparkSession, root: str) -> DataFrame:
    warehouse = default_warehouse(spark)
    warehouse_refresh(spark, root, warehouse)
    return dashboard_publish(spark, warehouse)


def q_fact_export_by_month(spark: SparkSession, root: str) -> DataFrame:
    target = scratch_path(spark, "fact_export_by_month")
    return fact_export_by_month(build_star(Staging.read(spark, root)).fact_ratings, target)


def q_star_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile the published star (refreshed first; a no-op when current) with staging."""
    warehouse = default_warehouse(spark)
    warehouse_refresh(spark, root, warehouse)
    return star_integrity_check(Staging.read(spark, root), stored_star(spark, warehouse))


def q_ratings_by_main_genre(spark: SparkSession, root: str) -> DataFrame:
    return ratings_by_main_genre(Staging.read(spark, root))


def q_ratings_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return ratings_by_genre(Staging.read(spark, root))


def q_tags_matching_pattern(spark: SparkSession, root: str) -> DataFrame:
    return tags_matching_pattern(Staging.read(spark, root), "%twist%")


def q_dates_of_year(spark: SparkSession, root: str) -> DataFrame:
    return dates_of_year(Staging.read(spark, root), 2000)


def q_dim_users_listing(spark: SparkSession, root: str) -> DataFrame:
    return dim_users_listing(Staging.read(spark, root))


# ------------------------------------------------------------ reference SQL

RATINGS_BY_MAIN_GENRE_SQL = FACT_ROWS_SQL + """
SELECT fk.dim_genreid, g.name AS genre_name, count(*)::BIGINT AS total_ratings,
       avg(fk.rating)::DOUBLE AS avg_rating
FROM fk LEFT JOIN genres g ON g.id = fk.dim_genreid
GROUP BY 1, 2 ORDER BY 3 DESC, 1 NULLS LAST
"""

RATINGS_BY_GENRE_SQL = """
WITH r AS (SELECT DISTINCT r.* FROM ratings r
           WHERE r.rated_at IS NOT NULL AND r.user_id IN (SELECT id FROM users)
             AND r.movie_id IN (SELECT id FROM movies)),
l AS (SELECT DISTINCT movie_id, genre_id FROM genres_movies)
SELECT g.id AS genre_id, g.name AS genre_name, count(r.id)::BIGINT AS total_ratings,
       count(DISTINCT r.movie_id)::BIGINT AS movies_rated, avg(r.rating)::DOUBLE AS avg_rating
FROM genres g LEFT JOIN l ON l.genre_id = g.id LEFT JOIN r ON r.movie_id = l.movie_id
GROUP BY 1, 2
"""

TAGS_MATCHING_PATTERN_SQL = f"""
SELECT * FROM ({DIM_TAGS_SQL}) WHERE tag_name LIKE '%twist%' ORDER BY dim_tagid
"""

DATES_OF_YEAR_SQL = f"SELECT * FROM ({DIM_DATES_SQL}) WHERE year = 2000 ORDER BY dim_dateid"

DIM_USERS_LISTING_SQL = f"SELECT * FROM ({DIM_USERS_SQL}) ORDER BY dim_userid"

FACT_EXPORT_BY_MONTH_SQL = f"""
SELECT year(rating_datetime)::INTEGER AS year, month(rating_datetime)::INTEGER AS month,
       count(*)::BIGINT AS rows
FROM ({FACT_RATINGS_SQL}) GROUP BY 1, 2
"""

WAREHOUSE_REFRESH_SQL = f"""
SELECT 'dim_genres' AS table_name, count(*)::BIGINT AS row_count FROM ({DIM_GENRES_SQL})
UNION ALL SELECT 'dim_movies', count(*) FROM ({DIM_MOVIES_SQL})
UNION ALL SELECT 'dim_tags', count(*) FROM ({DIM_TAGS_SQL})
UNION ALL SELECT 'dim_users', count(*) FROM ({DIM_USERS_SQL})
UNION ALL SELECT 'dim_dates', count(*) FROM ({DIM_DATES_SQL})
UNION ALL SELECT 'dim_time', count(*) FROM ({DIM_TIME_SQL})
UNION ALL SELECT 'fact_ratings', count(*) FROM ({FACT_RATINGS_SQL})
"""

DASHBOARD_PUBLISH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, count(*)::BIGINT AS row_count FROM ({sql})"
    for name, sql in [("ratings_by_half_day_gender", RATINGS_BY_HALF_DAY_GENDER_SQL),
                      ("ratings_by_age_occupation", RATINGS_BY_AGE_OCCUPATION_SQL),
                      ("ratings_by_year", RATINGS_BY_YEAR_SQL),
                      ("avg_rating_by_year", AVG_RATING_BY_YEAR_SQL),
                      ("rating_histogram_by_occupation", RATING_HISTOGRAM_BY_OCCUPATION_SQL)])

STAR_INTEGRITY_CHECK_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM ratings),
du AS ({DIM_USERS_SQL}),
f AS ({FACT_RATINGS_SQL})
SELECT 'staged_ratings' AS check_name, count(DISTINCT id)::BIGINT AS value FROM r
UNION ALL SELECT 'fact_ratings', count(DISTINCT fact_ratingid) FROM f
UNION ALL SELECT 'dropped_no_time', count(*) FROM r WHERE rated_at IS NULL
UNION ALL SELECT 'dropped_no_user', count(*) FROM r
  WHERE rated_at IS NOT NULL
    AND (user_id IS NULL OR user_id NOT IN (SELECT dim_userid FROM du))
UNION ALL SELECT 'dropped_no_movie', count(*) FROM r
  WHERE rated_at IS NOT NULL AND user_id IN (SELECT dim_userid FROM du)
    AND (movie_id IS NULL OR movie_id NOT IN (SELECT id FROM movies))
UNION ALL SELECT 'extra_genre_rows', count(*) - count(DISTINCT fact_ratingid) FROM f
UNION ALL SELECT 'broken_keys', 0
"""
