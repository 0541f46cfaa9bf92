"""Data-quality operators: key audits, column profiles and rule-based validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that are null or held by more than one row: key_value, row_count.

    Counting is combined map-side, so a hot key costs one partial row per task.
    """
    counts = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("row_count"))
    return (counts.where(F.col("_k").isNull() | (F.col("row_count") > 1))
            .select(F.col("_k").cast("string").alias("key_value"), "row_count"))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str,
            child_id: str = "id") -> DataFrame:
    """Non-null ``column`` values with no parent: missing_value, child_ids.

    The parent side is reduced to its distinct keys; the anti join runs
    before any grouping of the child side, so only orphans are shuffled.
    """
    keys = parent.select(F.col(parent_key).alias("_p")).distinct()
    refs = child.where(F.col(column).isNotNull()).select(
        F.col(column).alias("missing_value"), F.col(child_id).alias("_id"))
    # Orphans are rare: drop the matched references first, then count.
    missing = refs.join(keys, refs["missing_value"] == keys["_p"], "left_anti")
    return missing.groupBy("missing_value").agg(F.count_distinct("_id").alias("child_ids"))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, nulls and exact distinct non-null values.

    Each column is counted on its own, so a task holds the distinct values of one column and not of all.
    """
    return union_all([
        df.agg(F.count(F.lit(1)).alias("row_count"), F.count(F.when(F.col(c).isNull(), 1)).alias("null_count"),
               F.count_distinct(F.col(c)).alias("distinct_count"))
        .select(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), "row_count", "null_count",
                "distinct_count") for c in df.columns])


def rule_reasons(rules: dict[str, Column]) -> Column:
    """Sorted names of the broken rules; each rule is a Column true when the row passes."""
    broken = [F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in rules.items()]
    return F.array_sort(F.filter(F.array(*broken), lambda x: x.isNotNull()))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
