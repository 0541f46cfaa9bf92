"""Picks from a shared ranking, skipping what each owner already has, without crossing owners and items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_free_places(owners: DataFrame, taken: DataFrame, owner: str, n: int) -> DataFrame:
    """The owners' columns with (rank, place): the first ``n`` places of a list that each owner has not taken.

    ``owners`` has one row per owner, ``taken`` has (owner, place) with places
    from 1 and no row twice.  With taken places p_1 < p_2 < .., the k-th free
    place is k plus the number of taken places with p_j - j < k: each taken
    place ahead of a gap pushes it one further.  Lists have no end here;
    places beyond it fall away in :func:`items_at`.
    """
    in_order = Window.partitionBy(owner).orderBy("place")
    ahead = (taken.withColumn("_free_before", F.col("place") - F.row_number().over(in_order))
             .where(F.col("_free_before") < n)
             .groupBy(owner, "_free_before").agg(F.count("*").alias("_taken")))
    ranks = owners.withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(n))))
    pushed = F.sum(F.when(F.col("_free_before") < F.col("rank"), F.col("_taken")).otherwise(0))
    return (ranks.join(ahead, owner, "left").groupBy(*owners.columns, "rank").agg(pushed.alias("_pushed"))
            .select(*owners.columns, "rank", (F.col("rank") + F.col("_pushed")).alias("place")))


def items_at(picks: DataFrame, ranking: DataFrame, keys: list[str], owner: str, slices: int = 16) -> DataFrame:
    """``picks`` joined with the items that ``ranking`` has at their ``keys``.

    Almost everybody picks from the first few places.  Each place in use is
    repeated once per slice of owners, so that no task serves a whole place.
    """
    used = ranking.join(picks.select(*keys).distinct(), keys, "left_semi")
    return (picks.withColumn("_slice", F.pmod(F.xxhash64(owner), F.lit(slices)).cast("int"))
            .join(used.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))), [*keys, "_slice"])
            .drop("_slice"))
