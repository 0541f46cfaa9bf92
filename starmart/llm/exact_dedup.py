"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition becomes a run: its texts' digests in order, one entry
per digest.  Runs then merge in rounds.  In a round, each node of a group
exchanges slices with the other nodes of its group and merges the slices it
receives, so after the last round one node holds every entry of a digest.  A
merge keeps one entry per text with the id that stays, and so a text repeated
in a third of all rows is a single entry of each run, never a hot group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.text import map_texts, read_documents, stored, utf8_texts

FAN_IN = 4
_NO_ID = {"largest": -(1 << 63), "smallest": (1 << 63) - 1}


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, sha256, n_bytes) of each text with A-Z lower-cased; a null text is empty."""
    def digest(texts: pa.Array) -> list[pa.Array]:
        lowered = utf8_texts(pc.ascii_lower(texts))
        return [pa.array([hashlib.sha256(t).hexdigest() for t in lowered], pa.string()),
                pa.array([len(t) for t in lowered], pa.int64())]

    return map_texts(docs, text_col, [F.col(id_col).cast("long").alias("id")], digest,
                     [T.StructField("sha256", T.StringType()), T.StructField("n_bytes", T.LongType())])


def merge_runs(entries: DataFrame, keep: str) -> DataFrame:
    """One entry per node and text of each partition, in digest order.

    Entries are one text when both the whole digest and the length agree.
    The sorted rows stream through, so a partition of any size fits.
    """
    better = np.maximum if keep == "largest" else np.minimum

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if held is not None:
                batch = pa.concat_batches([held, batch])
            changes = np.zeros(batch.num_rows - 1, dtype=bool)
            for name in ("node", "sha256", "n_bytes"):
                values = batch.column(name)
                changes |= pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
            starts = np.concatenate([[0], np.flatnonzero(changes) + 1])
            merged = batch.take(pa.array(starts))
            merged = pa.RecordBatch.from_arrays(
                [merged.column("node"), merged.column("sha256"), merged.column("n_bytes"),
                 pa.array(better.reduceat(batch.column("keep_id").to_numpy(), starts)),
                 pa.array(np.add.reduceat(batch.column("group_size").to_numpy(), starts))],
                schema=batch.schema)
            held = merged.slice(merged.num_rows - 1)  # its text may go on in the next batch
            yield merged.slice(0, merged.num_rows - 1)
        if held is not None:
            yield held

    return (entries.select("node", "sha256", "n_bytes", "keep_id", "group_size")
            .sortWithinPartitions("node", "sha256", "n_bytes").mapInArrow(collapse, entries.schema))


def merge_rounds(leaves: int) -> tuple[int, int]:
    """(fan-in, rounds): how ``leaves`` nodes merge, at most :data:`FAN_IN` runs at a time, in two rounds or more."""
    rounds = 2
    while FAN_IN ** rounds < leaves:
        rounds += 1
    return next(fan_in for fan_in in range(2, FAN_IN + 1) if fan_in ** rounds >= leaves), rounds


def distinct_texts(digests: DataFrame, keep: str = "largest", leaves: int | None = None) -> DataFrame:
    """(sha256, n_bytes, keep_id, group_size), one row per distinct text.

    ``leaves`` is the number of nodes that hold the merged entries; it
    defaults to the session's shuffle partitions.
    """
    wanted = leaves or int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fan_in, rounds = merge_rounds(wanted)
    nodes = fan_in ** rounds
    runs = merge_runs(digests.select(
        (F.spark_partition_id() % nodes).cast("long").alias("node"), "sha256", "n_bytes",
        F.coalesce("id", F.lit(_NO_ID[keep])).alias("keep_id"), F.lit(1).cast("long").alias("group_size")),
        keep)
    home = F.conv(F.substring("sha256", 1, 12), 16, 10).cast("long") % nodes
    for step in (fan_in ** k for k in range(rounds)):
        def digit(code):
            return F.floor(code / F.lit(step)) % fan_in

        to = (F.col("node") + (digit(home) - digit(F.col("node"))) * step).cast("long")
        runs = merge_runs(runs.withColumn("node", to).repartitionById(nodes, F.col("node").cast("int")),
                          keep)
    return runs.select("sha256", "n_bytes", F.nullif("keep_id", F.lit(_NO_ID[keep])).alias("keep_id"),
                       "group_size")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    keep: str = "largest") -> DataFrame:
    """One row per document: (id, keep_id, group_size, kept, text_sha256).

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  Of equal texts the ``largest`` or ``smallest`` id stays.  Rows
    that repeat both id and text share the verdict of that id.  A row without
    an id is kept only if no row of its text has one.  An empty table gives
    an empty result.
    """
    digests = stored(text_digests(docs, id_col, text_col), "text-digests")
    groups = distinct_texts(digests, keep)
    return digests.join(groups, ["sha256", "n_bytes"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha256").alias("text_sha256"))


def q_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    return mark_duplicates(read_documents(spark, folder))
