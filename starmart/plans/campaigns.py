"""Campaign planning: a few films that together reach as many film-club members as possible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import scratch_path
from starmart.sources.staging import read_table
from starmart.sources.warehouse import Warehouse

CHOICE = "rank int, movie_id long, new_members long, reached long, share double"


def choose_films(ratings: DataFrame, movies: DataFrame, warehouse: Warehouse, films: int = 25,
                 least_rating: int = 4) -> DataFrame:
    """The films to show, one after another: each is liked by the most members whom no earlier one reaches.

    Columns: rank, movie_id, title, likes, new_members, reached and share of all members.  Ties go to the smaller
    movie_id.  Members with the same liked films are stored as one row with their number, so each choice is one scan
    of that table, and only the film chosen comes back from it.  Ratings without a user or of unknown movies, and
    copies, don't count.  The choice ends early once every member is reached.
    """
    known = movies.select(F.col("id").alias("movie_id"))
    likes = (ratings.where((F.col("rating") >= least_rating) & F.col("user_id").isNotNull())
             .join(known, "movie_id", "left_semi").select("user_id", "movie_id").distinct())
    warehouse.write("tastes", likes.groupBy("user_id").agg(F.array_sort(F.collect_list("movie_id")).alias("films"))
                    .groupBy("films").agg(F.count("*").alias("members")))
    tastes = warehouse.read("tastes")
    everyone = tastes.agg(F.sum("members")).first()[0] or 0

    def liked(rows: DataFrame) -> DataFrame:
        return (rows.select(F.explode("films").alias("movie_id"), "members").groupBy("movie_id")
                .agg(F.sum("members").alias("likes")))

    chosen, reached = [], 0
    while len(chosen) < films and reached < everyone:
        shown = F.lit([row[1] for row in chosen]).cast("array<long>")
        best = (liked(tastes.where(~F.arrays_overlap("films", shown)))
                .orderBy(F.desc("likes"), "movie_id").first())
        reached += best.likes
        chosen.append((len(chosen) + 1, best.movie_id, best.likes, reached, reached / everyone))
    choice = ratings.sparkSession.createDataFrame(chosen, CHOICE)
    # At most ``films`` rows.
    titled = movies.select(F.col("id").alias("movie_id"), "title").join(F.broadcast(choice), "movie_id")
    return (liked(tastes).join(F.broadcast(titled), "movie_id")
            .select("rank", "movie_id", "title", "likes", "new_members", "reached", "share"))


def q_campaign_film_choice(spark: SparkSession, root: str) -> DataFrame:
    """25 films that reach the most film-club members."""
    return choose_films(read_table(spark, root, "club_ratings"), read_table(spark, root, "movies"),
                        Warehouse(spark, scratch_path(spark, "campaign")))
