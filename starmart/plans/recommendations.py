"""Movies for film-club members, by taste.

Members are grouped by the genres they favour, each group gets its own ranking
of the movies, and a member is recommended the best of it that they have not
rated.  The work grows with ratings plus groups times movies, never with
members times movies.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import assign_dense_keys
from starmart.operators.places import first_free_places, items_at
from starmart.session import ensure_checkpoint_dir
from starmart.sources.staging import read_table

TRAINED_BEFORE = "2005-01-01"
TASTES = 32
SMOOTHING = 0.3  # weight of everybody's genre mix in a member's own
RECOMMENDATION = "user_id long, rank int, movie_id long"


def _genre_mix(genre_ids: list[int]) -> Column:
    """Share of each genre in a movie: all its genres count alike."""
    return F.array(*[F.when(F.array_contains("genres", F.lit(g)), 1 / F.size("genres")).otherwise(0.0)
                     for g in genre_ids])


def recommend_by_taste(ratings: DataFrame, genres_movies: DataFrame, n: int = 10, tastes: int = TASTES,
                       seed: int = 7) -> DataFrame:
    """(user_id, rank, movie_id): for each rater the ``n`` movies that suit their taste best.

    A member's taste says how much more often than everybody they pick each
    genre.  k-means puts similar tastes in one group.  A group ranks movies by
    their number of ratings times the square of the group's liking for their
    genres; ties go to the smaller movie_id.  Only rated movies are
    recommended, none to somebody who has rated it, so a member gets fewer
    than ``n`` only if fewer are left.  Rows without a user or movie and
    copies don't count.  Without any genre all members share one ranking, and
    without ratings the result is empty.
    """
    spark = ratings.sparkSession
    ensure_checkpoint_dir(spark)
    rated = ratings.select("user_id", "movie_id").dropna().distinct().checkpoint()
    # A movie has few genres, and the list of all genres is a short lookup.
    by_movie = (genres_movies.select("movie_id", "genre_id").dropna().groupBy("movie_id")
                .agg(F.collect_set("genre_id").alias("genres")))
    movies = (rated.groupBy("movie_id").agg(F.count("*").alias("raters")).join(by_movie, "movie_id", "left")
              .withColumn("genres", F.coalesce("genres", F.array().cast("array<long>"))).checkpoint())
    n_movies = movies.count()
    if not n_movies:
        return spark.createDataFrame([], RECOMMENDATION)
    genre_ids = sorted(r[0] for r in movies.select(F.explode("genres")).distinct().collect())
    movies = movies.select("movie_id", "raters", _genre_mix(genre_ids).alias("mix"))

    sums = F.array(*[F.sum(F.col("mix")[i]) for i in range(len(genre_ids))])
    usual = movies.select(*[(F.sum(F.col("mix")[i] * F.col("raters")) / F.sum("raters")).alias(f"g{i}")
                            for i in range(len(genre_ids))] or [F.lit(0)]).first()
    usual = F.lit([float(share) for share in usual][:len(genre_ids)]).cast("array<double>")
    liking = F.zip_with(sums, usual, lambda own, share: (own / F.count("*") + SMOOTHING * share)
                        / ((1 + SMOOTHING) * share))
    if genre_ids:
        members = rated.join(movies, "movie_id").groupBy("user_id").agg(liking.alias("liking")).checkpoint()
        features = members.select("user_id", array_to_vector("liking").alias("features"))
        model = KMeans(k=max(2, tastes), seed=seed, predictionCol="taste").fit(features)
        members = model.transform(features).select("user_id", "taste").checkpoint()
        centres = [[float(x) for x in centre] for centre in model.clusterCenters()]
    else:
        members, centres = rated.select("user_id", F.lit(0).alias("taste")).distinct(), [[]]

    def suits(centre: Column) -> Column:
        match = F.aggregate(F.zip_with(centre, "mix", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
        # A movie without genres suits everybody alike.
        return F.col("raters") * F.pow(F.when(F.exists("mix", lambda share: share > 0), match).otherwise(1.0), 2)

    scores = F.transform(F.array(*[F.lit(c).cast("array<double>") for c in centres]), suits)
    scored = movies.select("movie_id", F.posexplode(scores).alias("taste", "score"))
    ordered = assign_dense_keys(scored.select("taste", "movie_id", F.struct(
        "taste", (-F.col("score")).alias("worst"), "movie_id").alias("position")), "position", "place")
    # Every taste ranks all movies, so each list starts a fixed number of places after the one before.
    ranking = ordered.select("taste", ((F.col("place") - 1) % n_movies + 1).alias("place"), "movie_id").checkpoint()
    taken = (rated.join(members, "user_id").join(ranking, ["taste", "movie_id"]).select("user_id", "place"))
    picks = first_free_places(members, taken, "user_id", n)
    return items_at(picks, ranking, ["taste", "place"], "user_id").select(
        "user_id", F.col("rank").cast("int").alias("rank"), "movie_id")


def q_club_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten movies for each film-club member, learned from the ratings before 2005."""
    past = F.col("rated_at") < F.lit(TRAINED_BEFORE).cast("timestamp_ntz")
    return recommend_by_taste(read_table(spark, root, "club_ratings").where(past),
                              read_table(spark, root, "genres_movies"))
