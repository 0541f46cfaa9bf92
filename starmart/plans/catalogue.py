"""The catalogue: movies entered more than once come under one id, and a word index finds movies by their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.analytics import tag_key
from starmart.plans.star import lookup
from starmart.session import scratch_path
from starmart.sources.staging import Staging
from starmart.sources.warehouse import Warehouse

#: Tables whose ``movie_id`` refers to movies.
CHILD_TABLES = ("ratings", "tags", "genres_movies")


def title_key(normalised: Column) -> Column:
    """A normalised title with a final article moved to the front: 'harbor, the' is 'the harbor'."""
    return F.regexp_replace(normalised, r"(?s)\A(.*), (the|a|an)\z", "$2 $1")


def same_films(movies: DataFrame) -> DataFrame:
    """movie_id, kept_id (the smallest id of its film) and movies (rows of its film), one row per movie.

    Movies are one film if their titles agree but for case, spacing, Unicode form and the place of the article, and
    their release years are equal.  A movie without a title or a four-digit year is a film of its own.
    """
    titles = movies.select("title").distinct().withColumn("_title", title_key(tag_key("title")))
    known = F.col("release_year").rlike(r"\A[0-9]{4}\z") & (F.col("_title") != "")
    keyed = movies.join(titles, "title", "left").select(F.col("id").alias("movie_id"), "_title", "release_year",
                                                        F.coalesce(known, F.lit(False)).alias("_known"))
    films = keyed.where("_known").groupBy("_title", "release_year").agg(
        F.min("movie_id").alias("kept_id"), F.count("*").alias("movies"))
    return (keyed.where("_known").join(films, ["_title", "release_year"]).select("movie_id", "kept_id", "movies")
            .unionByName(keyed.where("not _known").select("movie_id", F.col("movie_id").alias("kept_id"),
                                                          F.lit(1).cast("long").alias("movies"))))


def merge_duplicate_movies(st: Staging, warehouse: Warehouse) -> DataFrame:
    """Store movies with one row per film, and ratings, tags and genre links under the kept ids, as set ``merged``.

    Returns per original movie: movie_id, kept_id, movies, and the film's distinct ratings with their mean.
    """
    warehouse.write("films", same_films(st.movies))
    films = warehouse.read("films")
    # Only the ids that change; few, so the large tables need no shuffle where Spark measures them as small.
    moved = films.where("kept_id <> movie_id").select("movie_id", "kept_id")

    def under_kept_ids(rows: DataFrame) -> DataFrame:
        return (rows.join(moved, "movie_id", "left")
                .withColumn("movie_id", F.coalesce("kept_id", "movie_id")).select(*rows.columns))

    warehouse.publish_set("merged", "merged", {
        "movies": st.movies.join(moved, st.movies.id == moved.movie_id, "left_anti"),
        **{t: under_kept_ids(st.table(t)) for t in CHILD_TABLES}})
    per_film = (warehouse.read_current("merged", "ratings").dropDuplicates(["id"]).groupBy("movie_id")
                .agg(F.count("*").alias("ratings"), F.avg("rating").alias("avg_rating"))
                .withColumnRenamed("movie_id", "kept_id"))
    return (films.join(per_film, "kept_id", "left")
            .select("movie_id", "kept_id", "movies", F.coalesce("ratings", F.lit(0)).alias("ratings"), "avg_rating"))


def movie_search_index(st: Staging) -> DataFrame:
    """Which movies hold a word in their title, their genres' names or their tags, and how many users tagged it.

    A word is a run of letters, marks and numbers; case, Unicode form and everything between words don't matter.
    Each distinct text is split once.
    """
    named = st.genres_movies.join(lookup(st.genres.select(F.col("id").alias("genre_id"), "name")), "genre_id")
    none, yes, no = F.lit(None).cast("long").alias("user_id"), F.lit(True), F.lit(False)
    texts = (st.movies.select(F.col("id").alias("movie_id"), F.col("title").alias("text"), yes.alias("in_title"),
                              no.alias("in_genres"), none)
             .unionByName(named.select("movie_id", F.col("name").alias("text"), no.alias("in_title"),
                                       yes.alias("in_genres"), none))
             .unionByName(st.tags.select("movie_id", F.col("tags").alias("text"), no.alias("in_title"),
                                         no.alias("in_genres"), "user_id"))
             .where("text is not null").distinct())
    split = texts.select("text").distinct().select("text", F.explode(F.array_distinct(F.regexp_extract_all(
        tag_key("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)))).alias("word"))
    held = texts.join(split, "text").drop("text").distinct()
    known = st.movies.select(F.col("id").alias("movie_id"))
    return (held.groupBy("word", "movie_id")
            .agg(F.max("in_title").alias("in_title"), F.max("in_genres").alias("in_genres"),
                 F.count("user_id").alias("taggers"))
            .join(known, "movie_id", "left_semi").select("word", "movie_id", "in_title", "in_genres", "taggers"))


def q_movie_search_index(spark: SparkSession, root: str) -> DataFrame:
    return movie_search_index(Staging.read(spark, root))


def q_duplicate_movies_merge(spark: SparkSession, root: str) -> DataFrame:
    return merge_duplicate_movies(Staging.read(spark, root), Warehouse(spark, scratch_path(spark, "merged-movies")))
