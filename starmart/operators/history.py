"""Dimension history: type 0 appends and type 2 versions.

Type 0 keeps every existing member exactly as stored and only adds new
ones, numbering them after the current maximum key.  Type 2 closes the open
version of a member whose tracked attributes change and opens a new one.
Both are expressed as joins, anti joins and per-member windows; a member's
history is bounded by the number of extracts, so no window grows with the
data volume.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.keys import assign_dense_keys


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null matches null (grouping semantics), keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _same(a: list[Column], b: list[Column]) -> Column:
    """Null-safe equality of two column lists (null equals null; text compared exactly)."""
    return reduce(lambda x, y: x & y, [x.eqNullSafe(y) for x, y in zip(a, b)])


def scd0_append(current: DataFrame, incoming: DataFrame, member: str, key: str,
                scratch: str | None = None) -> DataFrame:
    """New members of ``incoming`` (not yet in ``current``), keyed after the current maximum.

    ``incoming`` holds one row per candidate member with the dimension's
    other columns; the result has the same columns as ``current`` and only
    the new rows, numbered in ascending ``member`` order.
    """
    fresh = incoming.join(current.select(member), member, "left_anti")
    keyed = assign_dense_keys(fresh, member, "_rank", scratch)
    offset = current.select(F.coalesce(F.max(key), F.lit(0))).scalar()
    return keyed.withColumn(key, F.col("_rank") + offset).select(*current.columns)


def extract_conflicts(extracts: DataFrame, key: str, as_of: str) -> DataFrame:
    """Rows whose key occurs more than once within one extract."""
    w = Window.partitionBy(key, as_of)
    return (extracts.withColumn("_n", F.count(F.lit(1)).over(w))
            .where(F.col("_n") > 1).drop("_n"))


def scd2_history(extracts: DataFrame, key: str, tracked: list[str], as_of: str) -> DataFrame:
    """Type 2 history from full extracts applied in ``as_of`` order to an empty history.

    A key repeated within one extract is a conflict and that extract leaves
    it unchanged.  A key missing from an extract stays open.  Columns: key,
    tracked..., valid_from, valid_to (null while open), is_current.
    """
    w_dup = Window.partitionBy(key, as_of)
    clean = (extracts.withColumn("_n", F.count(F.lit(1)).over(w_dup))
             .where(F.col("_n") == 1).drop("_n"))
    by_key = Window.partitionBy(key).orderBy(as_of)
    prev = [F.lag(c).over(by_key) for c in tracked]
    first = F.lag(F.col(as_of)).over(by_key).isNull()
    starts = (clean.withColumn("_new", first | ~_same([F.col(c) for c in tracked], prev))
              .where("_new"))
    return (starts.select(key, *tracked, F.col(as_of).alias("valid_from"))
            .withColumn("valid_to", F.lead("valid_from").over(
                Window.partitionBy(key).orderBy("valid_from")))
            .withColumn("is_current", F.col("valid_to").isNull()))


def scd2_apply(history: DataFrame, extract: DataFrame, key: str, tracked: list[str],
               as_of_value) -> tuple[DataFrame, DataFrame]:
    """Apply one extract (all rows share the date ``as_of_value``) to a stored history.

    Returns (new history, conflicting rows of the extract).  An extract dated
    on or before a version already in the history changes nothing.
    """
    conflicts_w = Window.partitionBy(key)
    counted = extract.withColumn("_n", F.count(F.lit(1)).over(conflicts_w))
    conflicts = counted.where(F.col("_n") > 1).drop("_n")
    rows = counted.where(F.col("_n") == 1).select(key, *tracked)

    last_applied = history.select(F.max("valid_from")).scalar()
    fresh = F.coalesce(last_applied < F.lit(as_of_value).cast("date"), F.lit(True))

    current = history.where("is_current").select(key, F.lit(True).alias("_open"),
                                                 *[F.col(c).alias(f"_cur_{c}") for c in tracked])
    joined = rows.join(current, key, "left").where(fresh)
    changed = F.col("_open").isNotNull() & ~_same([F.col(c) for c in tracked],
                                                 [F.col(f"_cur_{c}") for c in tracked])
    opened = joined.where(F.col("_open").isNull() | changed).select(
        key, *tracked, F.lit(as_of_value).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"))
    closing = joined.where(changed).select(key, F.lit(True).alias("_close"))
    kept = (history.join(closing, key, "left")
            .withColumn("valid_to", F.when(F.col("_close").isNotNull() & F.col("is_current"),
                                           F.lit(as_of_value).cast("date"))
                        .otherwise(F.col("valid_to")))
            .withColumn("is_current", F.col("valid_to").isNull())
            .drop("_close"))
    return kept.unionByName(opened), conflicts


def as_of(history: DataFrame, key: str, tracked: list[str], when) -> DataFrame:
    """The version of each key valid on date ``when`` (valid_from <= when < valid_to)."""
    d = F.lit(when).cast("date")
    return (history.where((F.col("valid_from") <= d)
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > d)))
            .select(key, *tracked))


def change_feed(extracts: DataFrame, key: str, tracked: list[str], as_of_col: str) -> DataFrame:
    """Differences between each extract and the one before it.

    One row per key and later extract where something differs: change is
    'added', 'missing' or 'changed', and changed_columns lists the tracked
    columns that differ (sorted).  Keys repeated within either extract are
    left out of that comparison.
    """
    dates = extracts.select(as_of_col).distinct()
    # One row per extract: a tiny table, numbered in date order.
    numbered = dates.select(as_of_col, F.row_number().over(Window.orderBy(as_of_col))
                            .alias("_idx"))
    recs = (extracts.join(F.broadcast(numbered), as_of_col)
            .groupBy(key, "_idx", as_of_col)
            .agg(F.count(F.lit(1)).alias("_n"),
                 *[F.first(c).alias(c) for c in tracked]))
    later = recs.select(key, "_idx", F.col(as_of_col).alias("snapshot_date"),
                        F.col("_n").alias("_n_new"), *[F.col(c).alias(f"_new_{c}") for c in tracked])
    earlier = recs.select(key, (F.col("_idx") + 1).alias("_idx"), F.col("_n").alias("_n_old"),
                          *[F.col(c).alias(f"_old_{c}") for c in tracked])
    pairs = (later.join(earlier, [key, "_idx"], "full_outer")
             .join(F.broadcast(numbered.select(
                 "_idx", F.col(as_of_col).alias("_date"))), "_idx")
             .where(F.col("_idx") > 1)
             .where(F.coalesce(F.col("_n_new"), F.lit(1)) == 1)
             .where(F.coalesce(F.col("_n_old"), F.lit(1)) == 1))
    diff = F.filter(F.array(*[F.when(~F.col(f"_new_{c}").eqNullSafe(F.col(f"_old_{c}")),
                                     F.lit(c)) for c in sorted(tracked)]),
                    lambda x: x.isNotNull())
    change = (F.when(F.col("_n_old").isNull(), F.lit("added"))
              .when(F.col("_n_new").isNull(), F.lit("missing"))
              .otherwise(F.lit("changed")))
    out = pairs.select(
        F.col("_date").alias("snapshot_date"), key, change.alias("change"),
        F.when(change == "changed", diff).otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"))
    return out.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def latest_per_key(rows: DataFrame, keys: list[str], order: list[Column],
                   value_cols: list[str], count_as: str | None = None) -> DataFrame:
    """The row with the greatest ``order`` per key (a struct max, combined map-side).

    With ``count_as``, also the number of rows per key.  Null keys form groups.
    """
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                          *[F.col(c).alias(c) for c in value_cols]))
    aggs = [best.alias("_best")] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    return rows.groupBy(*keys).agg(*aggs).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in value_cols],
        *([count_as] if count_as else []))
