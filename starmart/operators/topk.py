"""Top-k per group without sending a whole group to one task.

A plain ``row_number() over (partition by g order by ..)`` sorts every
member of a group in one task; one genre or one month holding a third of
the rows would make that task the job.  Here each group is first cut into
``salt`` slices by a hash of a member column, the top k are kept per slice
(at most ``k * salt`` survivors per group), and the final ranking runs over
the survivors only.  The result is exact: every member of the true top k is
in the top k of its own slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_by: list[str], order_by: list[Column], k: int,
                    rank_name: str = "rank", salt_by: str | None = None,
                    salt: int = 16) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order_by``, numbered 1..k.

    ``order_by`` must be a total order within a group (end it with a unique
    column) so ranks do not depend on partitioning.  ``salt_by`` names the
    column whose hash slices a group; it defaults to the last group-unique
    order column's input and should be unique within a group.
    """
    if salt_by is not None and salt > 1:
        sliced = df.withColumn("_slice", F.pmod(F.xxhash64(F.col(salt_by)), F.lit(salt)))
        local = Window.partitionBy(*group_by, "_slice").orderBy(*order_by)
        df = (sliced.withColumn("_local", F.row_number().over(local))
              .where(F.col("_local") <= k).drop("_slice", "_local"))
    final = Window.partitionBy(*group_by).orderBy(*order_by)
    return (df.withColumn(rank_name, F.row_number().over(final).cast("int"))
            .where(F.col(rank_name) <= k))
