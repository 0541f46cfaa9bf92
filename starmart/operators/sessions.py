"""Gap-based sessions per user, computed in hour slices so no user is one task.

A row starts a session when it is the user's first row or comes more than
``gap`` after the user's previous row.  Windows run per (user, hour slice):
the first row of a slice compares with the last row of the user's previous
non-empty slice, and session numbers are offset by the session starts of
the earlier slices.  Both come from one per-slice summary whose size is
bounded by the hours in the data, not by the rows, so a user with a large
share of all ratings is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import MICROS_PER_HOUR, epoch_micros


def sessionize(events: DataFrame, user: str, ts: str, tiebreak: str,
               gap_seconds: int = 1800) -> DataFrame:
    """Add ``session_no`` (1, 2, .. per user in time order) to every row.

    Rows are ordered by ``ts`` then ``tiebreak`` within a user; ``ts`` must
    not be null.  A gap of exactly ``gap_seconds`` continues the session.
    A null user is one group, as in ``groupBy``: the user is carried as a
    one-field struct, which compares null-safely in plain equi-joins, so
    the row windows, the joins and the per-slice aggregates all share one
    hash partitioning by (user, slice) and the rows are shuffled once.
    """
    gap = gap_seconds * 1_000_000
    # The rows carry the user once, as the struct: it is shuffled with every row.
    rows = (events.withColumn("_u", F.struct(F.col(user).alias("k"))).drop(user)
            .withColumn("_t", epoch_micros(ts))
            .withColumn("_slice", F.floor(F.col("_t") / MICROS_PER_HOUR)))
    by_slice = Window.partitionBy("_u").orderBy("_slice")

    def starts(*order: str) -> Column:
        """1 for a row that starts a session after an earlier row of its slice, else 0."""
        before = F.lag("_t").over(Window.partitionBy("_u", "_slice").orderBy(*order))
        return F.coalesce((F.col("_t") - before > gap).cast("int"), F.lit(0))

    # Times alone tell how many sessions start in each slice, and whether its first row starts one.
    before = F.lag("_last").over(by_slice)
    slices = (rows.select("_u", "_slice", "_t", starts("_t").alias("_start")).groupBy("_u", "_slice")
              .agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.sum("_start").alias("_within"))
              .withColumn("_new", F.coalesce((F.col("_first") - before > gap).cast("int"), F.lit(1))))
    offsets = slices.select("_u", "_slice", (F.sum(F.col("_new") + F.col("_within")).over(
        by_slice.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_within")).alias("_offset"))
    so_far = Window.partitionBy("_u", "_slice").orderBy("_t", tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_start", starts("_t", tiebreak)).join(offsets, ["_u", "_slice"]).select(
        *[F.col("_u.k").alias(c) if c == user else F.col(c) for c in events.columns],
        (F.col("_offset") + F.sum("_start").over(so_far)).cast("int").alias("session_no")))


def session_summary(sessions: DataFrame, user: str, ts: str, item: str) -> DataFrame:
    """One row per (user, session_no): start, end, rows and distinct items.

    A session's rows mostly lie in one task already, which sends its items as
    one set; counting distinct items directly would shuffle every row again.
    """
    return (sessions.groupBy(user, "session_no")
            .agg(F.min(ts).alias("session_start"), F.max(ts).alias("session_end"),
                 F.count(F.lit(1)).alias("ratings"),
                 F.size(F.collect_set(item)).cast("long").alias("distinct_movies")))
