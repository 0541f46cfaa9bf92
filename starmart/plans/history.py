"""History-keeping jobs: user versions, extract change feeds, appends and merges.

Jobs that store results write to a :class:`Warehouse`; the ``q_*`` functions
run them against a fresh folder under the session's shared work folder and
return what was stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_columns, clock_columns
from starmart.operators.history import (as_of, change_feed, extract_conflicts,
                                        latest_per_key, scd0_append, scd2_apply, scd2_history)
from starmart.plans.loads import csv_load_tolerant
from starmart.plans.star import (DATE_COLUMNS, date_dimension, dim_genres, dim_tags, dim_time_keyed,
                                 rating_times)
from starmart.session import scratch_path
from starmart.sources.landing import load_records, rows_where, split_records, typed_rows
from starmart.sources.staging import Staging, read_table
from starmart.sources.warehouse import Warehouse

USER_TRACKED = ["age", "gender", "zip_code", "occupation_id"]
HISTORY_COLUMNS = ["id", *USER_TRACKED, "valid_from", "valid_to", "is_current"]


# ---------------------------------------------------------------- type 2 users

def scd2_users(snapshots: DataFrame) -> DataFrame:
    """Type 2 user history from monthly extracts (conflicting ids left unchanged)."""
    return scd2_history(snapshots, "id", USER_TRACKED, "snapshot_date").select(*HISTORY_COLUMNS)


def store_scd2_users(snapshots: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store the user history and the conflicting extract rows; return the history."""
    warehouse.write("user_history", scd2_users(snapshots))
    warehouse.write("user_history_conflicts", extract_conflicts(snapshots, "id", "snapshot_date"))
    return warehouse.read("user_history")


def apply_user_extract(history: DataFrame, extract: DataFrame,
                       snapshot_date) -> tuple[DataFrame, DataFrame]:
    """Apply one more monthly extract to a stored history: (history, conflicts)."""
    new, conflicts = scd2_apply(history, extract, "id", USER_TRACKED, snapshot_date)
    return new.select(*HISTORY_COLUMNS), conflicts


def users_as_of(snapshots: DataFrame, when: str = "2005-11-15") -> DataFrame:
    """Each user's attribute values on date ``when``, from the type 2 history."""
    return as_of(scd2_users(snapshots), "id", USER_TRACKED, when)


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Who joined, who is missing and what changed between successive extracts."""
    return change_feed(snapshots, "id", USER_TRACKED, "snapshot_date")


# ---------------------------------------------------------------- type 0 appends

def current_dates(st: Staging, cutoff: str = "2002-01-01") -> DataFrame:
    """The date dimension built from the ratings on or after ``cutoff`` only."""
    recent = st.ratings.where(F.col("rated_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    return date_dimension(recent.select(F.to_date("rated_at").alias("rated_at")).distinct())


def new_dates(stored: DataFrame, st: Staging, scratch: str | None = None) -> DataFrame:
    """Rating dates not yet in the stored date dimension, keyed after its maximum key."""
    incoming = (st.ratings.where(F.col("rated_at").isNotNull())
                .select(F.to_date("rated_at").alias("rated_at")).distinct())
    fresh = scd0_append(stored.select("dim_dateid", "rated_at"), incoming, "rated_at",
                        "dim_dateid", scratch)
    return date_dimension_rows(fresh)


def date_dimension_rows(keyed: DataFrame) -> DataFrame:
    """Calendar columns for (dim_dateid, rated_at) rows."""
    return keyed.select("dim_dateid", "rated_at", *calendar_columns("rated_at")).select(
        *DATE_COLUMNS)


def incoming_tags(records: DataFrame) -> DataFrame:
    """Good rows of uploaded tags files."""
    good, _ = load_records(records.where(F.col("file_name").startswith("tags-")), "tags")
    return good


def new_tags(stored: DataFrame, records: DataFrame, scratch: str | None = None) -> DataFrame:
    """Tag texts first seen in uploaded tags files, keyed after the stored maximum key."""
    incoming = (incoming_tags(records).where(F.col("tags").isNotNull())
                .groupBy(F.col("tags").alias("tag_name"))
                .agg(F.min("created_at").alias("created_at"),
                     F.count_distinct("movie_id").alias("tag_usage_count")))
    return scd0_append(stored, incoming, "tag_name", "dim_tagid", scratch)


def new_times(stored: DataFrame, records: DataFrame, scratch: str | None = None) -> DataFrame:
    """Times of day first seen in uploaded ratings, keyed after the stored maximum key.

    ``stored`` is a time dimension with its ``micros`` (see :func:`starmart.plans.star.dim_time_keyed`).
    """
    incoming = rating_times(csv_load_tolerant(records, "ratings")).where("micros is not null")
    fresh = scd0_append(stored.select("dim_timeid", "micros"), incoming, "micros", "dim_timeid", scratch)
    return fresh.select("dim_timeid", "micros", *clock_columns("micros"))


def new_genres(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Genres first seen in delivered folders, with their own ids; a stored id keeps its name.

    Bad records are skipped.  Where an id is delivered more than once, the
    first folder and then the first record counts.
    """
    parsed = split_records(records.where(F.col("file_name") == "genres.csv"))
    # A folder holds one genres file, so its name tells the files apart.
    typed = typed_rows(parsed.withColumn("file_name", F.col("folder")), "genres")
    good = rows_where(typed, F.col("reason").isNull(), ["id", "name", "file_name", "record_no"])
    first = good.groupBy(F.col("id").alias("dim_genreid")).agg(
        F.min(F.struct("file_name", "record_no", "name"))["name"].alias("genre_name"))
    return first.join(stored.select("dim_genreid"), "dim_genreid", "left_anti")


def scd0_movies_append(st: Staging, records: DataFrame) -> DataFrame:
    """Movies not yet staged, taken from uploads (latest file, then latest record wins)."""
    good, _ = load_records(records.where(F.col("file_name").startswith("movies-")), "movies")
    latest = latest_per_key(good, ["id"], [F.col("file_name"), F.col("record_no")],
                            ["title", "release_year"])
    return latest.join(st.movies.select("id"), "id", "left_anti").select(
        "id", "title", "release_year")


# ---------------------------------------------------------------- merges

RATING_COLUMNS = ["id", "user_id", "movie_id", "rating", "rated_at"]

#: Stored ratings lie in partitions of so many consecutive ids.
IDS_PER_BLOCK = 10_000_000


def uploaded_ratings(records: DataFrame) -> DataFrame:
    """One row per uploaded rating id: the latest file's, and in it the latest record's."""
    return latest_per_key(csv_load_tolerant(records, "ratings"), ["id"], [F.col("file_name"), F.col("record_no")],
                          RATING_COLUMNS[1:]).select(*RATING_COLUMNS)


def _merged(current: DataFrame, incoming: DataFrame) -> DataFrame:
    return current.join(incoming.select("id"), "id", "left_anti").select(*RATING_COLUMNS).unionByName(incoming)


def ratings_upsert(st: Staging, records: DataFrame) -> DataFrame:
    """Staged ratings merged with uploaded ones by id: uploads replace, new ids are added."""
    return _merged(st.distinct_ratings, uploaded_ratings(records))


def store_ratings(ratings: DataFrame, warehouse: Warehouse, ids_per_block: int = IDS_PER_BLOCK) -> None:
    """Write ratings to the stored table, replacing the id blocks that they have rows in."""
    block = F.floor(F.col("id") / ids_per_block).alias("block")
    warehouse.write("ratings", ratings.select(*RATING_COLUMNS, block), partition_by=["block"])


def upsert_stored_ratings(records: DataFrame, warehouse: Warehouse,
                          ids_per_block: int = IDS_PER_BLOCK) -> DataFrame:
    """Merge uploaded ratings into the stored table by id; returns the table.

    Ids ascend in order of arrival, so an upload falls into few blocks of ids.  Only those are read and rewritten.
    A repeated merge, also one after a stop, ends with the same rows.
    """
    warehouse.write("uploaded_ratings", uploaded_ratings(records))
    incoming = warehouse.read("uploaded_ratings")
    # One number per touched block.
    touched = [r[0] for r in incoming.select(F.floor(F.col("id") / ids_per_block)).distinct().collect()]
    stored = warehouse.read("ratings").where(F.col("block").isin(touched))
    store_ratings(_merged(stored, incoming), warehouse, ids_per_block)
    return warehouse.read("ratings").select(*RATING_COLUMNS)


def latest_rating_per_user_movie(st: Staging) -> DataFrame:
    """Each user's latest rating of each movie and how many times they rated it."""
    r = st.distinct_ratings
    latest = latest_per_key(r, ["user_id", "movie_id"],
                            [F.col("rated_at").isNotNull(), F.col("rated_at"), F.col("id")],
                            ["id", "rating", "rated_at"], count_as="times_rated")
    return latest.select("user_id", "movie_id", "id", "rating", "rated_at", "times_rated")


def ratings_with_user_version(st: Staging, snapshots: DataFrame) -> DataFrame:
    """Each distinct timed rating with the attributes of the user version valid at its time.

    An as-of join: an equi-join on the user id (a user has a handful of
    versions, one per change between monthly extracts) followed by the
    validity test valid_from <= rating date < valid_to.  Ratings before the
    user's first version, or of users never extracted, have no row.
    """
    versions = scd2_users(snapshots).select(
        F.col("id").alias("user_id"), *[F.col(c).alias(f"version_{c}") for c in USER_TRACKED],
        "valid_from", "valid_to")
    day = F.to_date("rated_at")
    return (st.distinct_ratings.where(F.col("rated_at").isNotNull())
            .join(versions, "user_id")
            .where((F.col("valid_from") <= day)
                   & (F.col("valid_to").isNull() | (day < F.col("valid_to"))))
            .select("id", "user_id", "movie_id", "rating", "rated_at",
                    *[f"version_{c}" for c in USER_TRACKED], "valid_from"))


# ------------------------------------------------------- (spark, root) queries

def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_snapshots")


def q_scd2_users(spark: SparkSession, root: str) -> DataFrame:
    return store_scd2_users(_snapshots(spark, root),
                            Warehouse(spark, scratch_path(spark, "scd2_users")))


def q_users_as_of(spark: SparkSession, root: str) -> DataFrame:
    return users_as_of(_snapshots(spark, root), "2005-11-15")


def q_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_changes(_snapshots(spark, root))


def q_scd0_dim_dates_append(spark: SparkSession, root: str) -> DataFrame:
    """Store the current dimension, append the new members, return the stored table."""
    wh = Warehouse(spark, scratch_path(spark, "scd0_dim_dates_append"))
    st = Staging.read(spark, root)
    wh.write("dim_dates", current_dates(st))
    wh.write("dim_dates", new_dates(wh.read("dim_dates"), st), mode="append")
    return wh.read("dim_dates")


def q_scd0_dim_time_append(spark: SparkSession, root: str) -> DataFrame:
    """Store the time dimension, then append the times that uploaded ratings bring."""
    warehouse = Warehouse(spark, scratch_path(spark, "scd0_dim_time"))
    warehouse.write("dim_time", dim_time_keyed(Staging.read(spark, root)))
    fresh = new_times(warehouse.read("dim_time"), read_table(spark, root, "landing_records"))
    warehouse.write("dim_time", fresh, mode="append")
    return warehouse.read("dim_time").drop("micros")


def q_scd0_dim_tags_append(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, scratch_path(spark, "scd0_dim_tags_append"))
    wh.write("dim_tags", dim_tags(Staging.read(spark, root)))
    fresh = new_tags(wh.read("dim_tags"), read_table(spark, root, "landing_records"))
    wh.write("dim_tags", fresh, mode="append")
    return wh.read("dim_tags")


def q_scd0_dim_genres_append(spark: SparkSession, root: str) -> DataFrame:
    """Store the genre dimension, then append the genres that delivered folders bring."""
    warehouse = Warehouse(spark, scratch_path(spark, "scd0_dim_genres"))
    warehouse.write("dim_genres", dim_genres(Staging.read(spark, root)))
    fresh = new_genres(warehouse.read("dim_genres"), read_table(spark, root, "delivery_records"))
    warehouse.write("dim_genres", fresh, mode="append")
    return warehouse.read("dim_genres")


def q_scd0_movies_append(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, scratch_path(spark, "scd0_movies_append"))
    st = Staging.read(spark, root)
    wh.write("movies", st.movies)
    stored = st.replace(movies=wh.read("movies"))
    wh.write("movies", scd0_movies_append(stored, read_table(spark, root, "landing_records")),
             mode="append")
    return wh.read("movies")


def q_ratings_upsert(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, scratch_path(spark, "ratings_upsert"))
    store_ratings(Staging.read(spark, root).distinct_ratings, wh)
    return upsert_stored_ratings(read_table(spark, root, "landing_records"), wh)


def q_ratings_with_user_version(spark: SparkSession, root: str) -> DataFrame:
    return ratings_with_user_version(Staging.read(spark, root), _snapshots(spark, root))


def q_latest_rating_per_user_movie(spark: SparkSession, root: str) -> DataFrame:
    return latest_rating_per_user_movie(Staging.read(spark, root))


def fact_ratings_incremental(st: Staging, records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge uploaded ratings, rebuild the fact and its date and time dimensions, publish together.

    Keys of dates and times are ranks, so one earlier date renumbers every
    later one; the fact and both dimensions are therefore published as one
    set, and readers switch from the old set to the new one in one step.
    """
    from starmart.plans.star import build_star
    merged = st.replace(ratings=ratings_upsert(st, records))
    scratch = scratch_path(st.ratings.sparkSession, "fact_incremental_keys")
    star = build_star(merged, scratch)
    version = uuid.uuid4().hex[:12]
    warehouse.publish_set("fact", version, {"fact_ratings": star.fact_ratings,
                                            "dim_dates": star.dim_dates,
                                            "dim_time": star.dim_time})
    warehouse.fs.delete(scratch)
    return warehouse.read_current("fact", "fact_ratings")


def q_fact_ratings_incremental(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, scratch_path(spark, "fact_ratings_incremental"))
    return fact_ratings_incremental(Staging.read(spark, root),
                                    read_table(spark, root, "landing_records"), wh)


# ------------------------------------------------------------ reference SQL

_USER_VERSIONS = """
WITH c AS (SELECT s.* FROM user_snapshots s
           WHERE (SELECT count(*) FROM user_snapshots s2
                  WHERE s2.id = s.id AND s2.snapshot_date = s.snapshot_date) = 1),
l AS (SELECT *, lag(snapshot_date) OVER w AS pd, lag(age) OVER w AS pa, lag(gender) OVER w AS pg,
             lag(zip_code) OVER w AS pz, lag(occupation_id) OVER w AS po
      FROM c WINDOW w AS (PARTITION BY id ORDER BY snapshot_date)),
v AS (SELECT id, age, gender, zip_code, occupation_id, snapshot_date AS valid_from FROM l
      WHERE pd IS NULL OR age IS DISTINCT FROM pa OR gender IS DISTINCT FROM pg
         OR zip_code IS DISTINCT FROM pz OR occupation_id IS DISTINCT FROM po),
h AS (SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to FROM v)
"""

SCD2_USERS_SQL = _USER_VERSIONS + """
SELECT id, age, gender, zip_code, occupation_id, valid_from, valid_to,
       valid_to IS NULL AS is_current FROM h
"""

USERS_AS_OF_SQL = _USER_VERSIONS + """
SELECT id, age, gender, zip_code, occupation_id FROM h
WHERE valid_from <= DATE '2005-11-15' AND (valid_to IS NULL OR valid_to > DATE '2005-11-15')
"""

LATEST_RATING_PER_USER_MOVIE_SQL = """
WITH r AS (SELECT DISTINCT * FROM ratings),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                   ORDER BY rated_at DESC NULLS LAST, id DESC) AS rn,
             count(*) OVER (PARTITION BY user_id, movie_id) AS times_rated FROM r)
SELECT user_id, movie_id, id, rating, rated_at, times_rated::BIGINT AS times_rated
FROM k WHERE rn = 1
"""

RATINGS_WITH_USER_VERSION_SQL = _USER_VERSIONS + """
SELECT r.id, r.user_id, r.movie_id, r.rating, r.rated_at, h.age AS version_age,
       h.gender AS version_gender, h.zip_code AS version_zip_code,
       h.occupation_id AS version_occupation_id, h.valid_from
FROM (SELECT DISTINCT * FROM ratings WHERE rated_at IS NOT NULL) r
JOIN h ON h.id = r.user_id AND h.valid_from <= CAST(r.rated_at AS DATE)
      AND (h.valid_to IS NULL OR CAST(r.rated_at AS DATE) < h.valid_to)
"""

SNAPSHOT_CHANGES_SQL = """
WITH n AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx
           FROM (SELECT DISTINCT snapshot_date FROM user_snapshots)),
r AS (SELECT s.id, n.idx, count(*) AS cnt, any_value(s.age) AS age,
             any_value(s.gender) AS gender, any_value(s.zip_code) AS zip_code,
             any_value(s.occupation_id) AS occupation_id
      FROM user_snapshots s JOIN n USING (snapshot_date) GROUP BY 1, 2),
p AS (SELECT coalesce(a.id, b.id) AS id, coalesce(a.idx, b.idx + 1) AS idx,
             a.cnt AS new_cnt, b.cnt AS old_cnt,
             list_filter([CASE WHEN a.age IS DISTINCT FROM b.age THEN 'age' END,
                          CASE WHEN a.gender IS DISTINCT FROM b.gender THEN 'gender' END,
                          CASE WHEN a.occupation_id IS DISTINCT FROM b.occupation_id
                               THEN 'occupation_id' END,
                          CASE WHEN a.zip_code IS DISTINCT FROM b.zip_code THEN 'zip_code' END],
                         lambda x: x IS NOT NULL) AS diff
      FROM r a FULL OUTER JOIN r b ON a.id = b.id AND a.idx = b.idx + 1),
c AS (SELECT n.snapshot_date, p.id,
             CASE WHEN old_cnt IS NULL THEN 'added' WHEN new_cnt IS NULL THEN 'missing'
                  ELSE 'changed' END AS change,
             CASE WHEN old_cnt IS NULL OR new_cnt IS NULL THEN []::VARCHAR[] ELSE diff END
               AS changed_columns
      FROM p JOIN n ON n.idx = p.idx
      WHERE p.idx > 1 AND coalesce(new_cnt, 1) = 1 AND coalesce(old_cnt, 1) = 1)
SELECT * FROM c WHERE change <> 'changed' OR len(changed_columns) > 0
"""

_CALENDAR = """day(rated_at)::INTEGER AS day, isodow(rated_at)::INTEGER AS day_of_week,
       dayname(rated_at) AS day_of_week_string, week(rated_at)::INTEGER AS week,
       month(rated_at)::INTEGER AS month, monthname(rated_at) AS month_string,
       year(rated_at)::INTEGER AS year, quarter(rated_at)::INTEGER AS quarter"""

SCD0_DIM_DATES_APPEND_SQL = f"""
WITH cur AS (
  SELECT row_number() OVER (ORDER BY rated_at)::BIGINT AS dim_dateid, rated_at, {_CALENDAR}
  FROM (SELECT DISTINCT CAST(rated_at AS DATE) AS rated_at FROM ratings
        WHERE rated_at >= TIMESTAMP '2002-01-01')),
fresh AS (
  SELECT d AS rated_at FROM (SELECT DISTINCT CAST(rated_at AS DATE) AS d FROM ratings
                             WHERE rated_at IS NOT NULL)
  WHERE d NOT IN (SELECT rated_at FROM cur)),
keyed AS (
  SELECT (coalesce((SELECT max(dim_dateid) FROM cur), 0)
          + row_number() OVER (ORDER BY rated_at))::BIGINT AS dim_dateid, rated_at
  FROM fresh)
SELECT * FROM cur
UNION ALL
SELECT dim_dateid, rated_at, {_CALENDAR} FROM keyed
"""
