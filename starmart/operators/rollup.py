"""Roll child rows up to their parent key before any join to the parent.

Aggregating first keeps many-to-many children (genres, tags) from
multiplying parent rows, and lets Spark combine map-side, so a parent that
owns a large share of the children (one blockbuster movie) sends only one
partial row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import half_up_mean, sorted_distinct_list


def sorted_lists(child: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """One row per ``key``: the distinct non-null ``value``s sorted by code point.

    Pairs are deduplicated first (a shuffle on the pair, which spreads a hot
    key over many tasks), then collected per key.
    """
    pairs = child.where(F.col(value).isNotNull()).select(key, value).distinct()
    return pairs.groupBy(key).agg(sorted_distinct_list(value).alias(name))


def minimum_per_key(child: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """One row per ``key`` with the smallest non-null ``value`` (code-point order)."""
    return child.groupBy(key).agg(F.min(value).alias(name))


def group_stats(rows: DataFrame, key: str, value: str, prefix: str = "") -> DataFrame:
    """Per ``key``: rows, rows with a non-null ``value`` and their half-up rounded mean.

    Columns: key, ``{prefix}num_ratings`` (all rows, null values included),
    ``{prefix}rated`` and ``{prefix}avg_rating`` (2 places, null when none).
    """
    agg = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(value).alias("_rated"),
        F.sum(F.col(value).cast("long")).alias("_sum"))
    return agg.select(
        key,
        F.col("_n").alias(f"{prefix}num_ratings"),
        F.col("_rated").alias(f"{prefix}rated"),
        half_up_mean(F.col("_sum"), F.col("_rated")).alias(f"{prefix}avg_rating"))
