"""Item pairs that share at least ``t`` elements.

Items are paired directly on the elements they share, and counts and products
add up map-side before the pairs are shuffled.  The items of a frequent element
are dealt into blocks, and every pair of blocks is joined under a key of its
own, so no task pairs all items of a hot element.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ITEMS = 1000


def verified_overlaps(members: DataFrame, item: str, elem: str, t: int, value: str | None = None,
                      block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Pairs (item_a < item_b) sharing at least ``t`` elements, exactly counted.

    ``members`` holds distinct (item, elem) rows; a null element is an element
    like any other.  Columns: item_a, item_b, common (shared elements) and,
    with ``value``, dot (sum over shared elements of the two items' values).
    """
    # A struct is a key that plain equality also matches when its field is null.
    m = members.select(F.col(item).alias("_item"), F.struct(elem).alias("_elem"),
                       *([F.col(value).alias("_value")] if value else []))
    m = m.join(m.groupBy("_item").count().where(F.col("count") >= t), "_item", "left_semi")
    blocks = m.groupBy("_elem").agg(F.ceil(F.count(F.lit(1)) / block_items).cast("int").alias("_blocks"))
    dealt = (m.join(blocks, "_elem")
             .withColumn("_block", F.pmod(F.xxhash64("_item"), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .withColumn("_low", F.least("_block", "_other"))
             .withColumn("_high", F.greatest("_block", "_other")).drop("_blocks", "_other"))
    key = ["_elem", "_low", "_high"]
    others = dealt.select(*key, F.col("_item").alias("_item_b"), F.col("_block").alias("_block_b"),
                          *([F.col("_value").alias("_value_b")] if value else []))
    # Items of one block meet in many keys, but count only in that of their own block.
    met = dealt.join(others, key).where(
        (F.col("_item") < F.col("_item_b"))
        & ((F.col("_block") != F.col("_block_b")) | (F.col("_low") == F.col("_high"))))
    aggs = [F.count(F.lit(1)).alias("common")]
    if value:
        aggs.append(F.sum(F.col("_value") * F.col("_value_b")).alias("dot"))
    return (met.groupBy(F.col("_item").alias("item_a"), F.col("_item_b").alias("item_b")).agg(*aggs)
            .where(F.col("common") >= t))
