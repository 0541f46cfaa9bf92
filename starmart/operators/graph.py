"""Connected components of a bipartite graph by iterated minimum labels.

Every right node starts with the smallest left id among its neighbours;
then left nodes take the smallest label among their right neighbours and
right nodes the smallest among their left neighbours, until no label drops.
Each round is two joins and two map-side combined aggregations, and its
labels are checkpointed to the shared work folder, so lineage stays short
and a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """(left labels, right labels): each node's label is the smallest left id in its component.

    ``edges`` holds (left, right) pairs; nulls are ignored.  Runs until no
    label changes; the number of rounds is about half the graph's diameter.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()) \
        .distinct().checkpoint(eager=True)
    r_label = e.groupBy(right).agg(F.min(left).alias("label")).checkpoint(eager=True)
    while True:
        l_label = e.join(r_label, right).groupBy(left).agg(F.min("label").alias("label"))
        new_r = (e.join(l_label, left).groupBy(right).agg(F.min("label").alias("label"))
                 .checkpoint(eager=True))
        dropped = (new_r.join(r_label.withColumnRenamed("label", "_old"), right)
                   .where(F.col("label") < F.col("_old")).limit(1).count())
        r_label = new_r
        if dropped == 0:
            break
    l_label = e.join(r_label, right).groupBy(left).agg(F.min("label").alias("label"))
    return l_label, r_label
