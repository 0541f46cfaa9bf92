"""Dense, ordered surrogate keys computed without a single-partition window.

``row_number() over (order by x)`` with no partition moves every member into
one task.  Here members are range-partitioned by the order column (Spark
samples the values, so partitions stay balanced even when many members share
a prefix), each partition is numbered locally, and a running sum over the
per-partition counts - one small row per partition - supplies the offsets.
The numbered members are checkpointed to the shared work folder first, so
counting and offsetting read the same materialised rows even if an executor
is lost in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id: partition index << 33 | row position


def assign_dense_keys(members: DataFrame, order_by: str, key: str,
                      scratch: str | None = None) -> DataFrame:
    """Number distinct ``members`` 1..N by ``order_by`` ascending, null last.

    ``members`` must not repeat a value of ``order_by``; the result has
    ``key`` (bigint) first, then the members' columns.  Keys depend only on
    the values, never on partitioning.  With ``scratch`` (a folder the
    caller owns and removes) the numbered members are written there instead
    of to the checkpoint folder.
    """
    ordered = (members
               .orderBy(F.col(order_by).asc_nulls_last())
               .withColumn("_mid", F.monotonically_increasing_id()))
    if scratch:
        path = f"{scratch.rstrip('/')}/{key}"
        ordered.write.mode("overwrite").parquet(path)
        numbered = members.sparkSession.read.parquet(path)
    else:
        ensure_checkpoint_dir(members.sparkSession)
        numbered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    position = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe to order globally and broadcast.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    keyed = (numbered
             .withColumn("_part", part)
             .join(F.broadcast(offsets), "_part")
             .withColumn(key, (F.coalesce(F.col("_offset"), F.lit(0)) + position + 1)
                         .cast("long")))
    return keyed.select(key, *members.columns)


def assign_dense_keys_by_bucket(members: DataFrame, order_by: str, key: str,
                                bucket: Column) -> DataFrame:
    """Number distinct ``members`` 1..N by ``order_by`` (null last) using known buckets.

    ``bucket`` must be a non-decreasing function of ``order_by`` (null for a
    null member) whose buckets hold a bounded number of members and whose
    number is bounded too: the second of the day for times of day (at most a
    million microsecond values each), the month for dates.  Members are
    numbered inside their bucket, and each bucket is offset by the members of
    the earlier buckets, read from a table of one row per bucket.  Nothing is
    materialised and no task holds more than one bucket.
    """
    b = members.withColumn("_bucket", bucket)
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(F.col("_bucket").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_bucket").alias("_ob"),
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(F.col(order_by).asc_nulls_last())
    keyed = (b.withColumn("_pos", F.row_number().over(within))
             .join(F.broadcast(offsets), F.col("_bucket").eqNullSafe(F.col("_ob")))
             .withColumn(key, (F.col("_offset") + F.col("_pos")).cast("long")))
    return keyed.select(key, *members.columns)
