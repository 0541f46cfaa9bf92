"""Approximate answers and samples, cheaper than their exact counterparts.

* Distinct raters per movie use HyperLogLog sketches merged map-side, which
  take memory only for the raters a movie has; re-delivered rows cannot change
  a distinct count, so no dedup shuffle.
* Heavy hitters count distinct ratings per movie in one map-side combined
  aggregate: copies may be any share of the rows, so raw counts are unsafe.
* Quantiles of ratings per user use Spark's bounded-memory quantile sketch
  over exact per-user counts.
* The sample hashes the rating id with a seed, so each row is in or out
  independently of partitioning and reruns; a copy of a row always goes the
  same way as the row, so deduplication runs on the 1% that is kept.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.staging import Staging

QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_distinct_raters_per_movie(st: Staging, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per movie_id (relative standard deviation ``rsd``)."""
    registers = math.ceil(2 * math.log2(1.04 / rsd))  # as a power of two
    return st.ratings.groupBy("movie_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", registers)).cast("long").alias("raters_estimate"))


def approx_ratings_per_user_quantiles(st: Staging, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy) of ratings per user."""
    per_user = st.distinct_ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    q = per_user.agg(F.percentile_approx("n", QUANTILES, accuracy).alias("_v"))
    return q.select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("_i") + 1).alias("q"),
        F.col("value").cast("long").alias("value"))


def approx_heavy_hitter_movies(st: Staging, share: float = 0.01) -> DataFrame:
    """Movies drawing at least ``share`` of all distinct ratings, with their counts.

    Copies of a rating can make up any share of the rows, so raw row counts
    are not a safe estimate; the counts are taken over distinct ratings
    (exact, hence within any error allowance), combined map-side per movie.
    """
    distinct = st.distinct_ratings
    per_movie = distinct.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings_estimate"))
    total = per_movie.select(F.sum("ratings_estimate")).scalar()
    return per_movie.where(F.col("ratings_estimate") >= F.lit(share) * total)


def ratings_stratified_sample(st: Staging, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of ratings with the same fraction in every calendar year."""
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(scale))
    picked = st.ratings.where(F.col("rated_at").isNotNull() & (u < F.lit(int(fraction * scale))))
    return (picked.dropDuplicates(["id"])
            .select("id", "user_id", "movie_id", "rating", "rated_at",
                    F.year("rated_at").cast("int").alias("year")))


def _q(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(Staging.read(spark, root))
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


q_approx_distinct_raters_per_movie = _q(approx_distinct_raters_per_movie)
q_approx_ratings_per_user_quantiles = _q(approx_ratings_per_user_quantiles)
q_approx_heavy_hitter_movies = _q(approx_heavy_hitter_movies)
q_ratings_stratified_sample = _q(ratings_stratified_sample)
