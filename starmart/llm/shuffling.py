"""A full random shuffle of a corpus into shards, in two passes.

The first pass scatters documents over buckets by a seeded hash; the number of
buckets grows with the corpus, so each one fits in memory.  The second pass
loads one bucket per task, shuffles it and writes it.  Buckets laid end to end
are a random order of the corpus, which is cut into shards of equal count.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.text import read_documents
from starmart.session import scratch_path

BUCKET_BYTES = 32 << 20
_ROWS_AT_ONCE = 1000


def write_shuffled(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text",
                   seed: int = 42, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` in random order to ``path`` and return what was written.

    Files lie in folders ``shard=K``; a row's ``slot`` is its place in the
    shard, gapless from 0, and shards differ by one row at most.  The order
    depends only on the ids, the seed and the number of buckets, so a lost
    task writes the same rows again.  Rows that repeat an id or have none
    share a bucket.  All columns are kept; an existing ``path`` is an error.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 8
    total = docs.agg(F.sum(size)).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    draw = F.xxhash64(F.col(id_col), F.lit(seed))
    bucket = F.pmod(draw, F.lit(buckets)).cast("int")
    # One number per bucket of many megabytes.
    counts = dict(docs.groupBy(bucket.alias("bucket")).count().collect())
    starts = np.concatenate([[0], np.cumsum([counts.get(b, 0) for b in range(buckets)])])
    n = int(starts[-1])
    cuts = np.array([n * k // shards for k in range(shards + 1)])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       bucket.alias("bucket"), draw.alias("draw"))
    schema = T.StructType([rows.schema["doc"], T.StructField("shard", T.IntegerType()),
                           T.StructField("slot", T.LongType())])

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for of, group in itertools.groupby(_by_bucket(batches), key=lambda part: part[0]):
            held = pa.Table.from_batches([batch for _, batch in group])
            # Rows arrive in any order; sorting first makes the shuffle repeatable.
            order = np.argsort(held.column("draw").to_numpy(), kind="stable")
            order = order[np.random.default_rng([seed, of]).permutation(len(order))]  # Fisher-Yates
            at = starts[of] + np.arange(len(order))
            shard = np.searchsorted(cuts, at, side="right") - 1
            for k in range(0, len(order), _ROWS_AT_ONCE):
                part = slice(k, k + _ROWS_AT_ONCE)
                docs_part = held.column("doc").take(pa.array(order[part])).combine_chunks()
                if isinstance(docs_part, pa.ChunkedArray):
                    docs_part = pa.concat_arrays(docs_part.chunks)
                yield pa.RecordBatch.from_arrays(
                    [docs_part, pa.array(shard[part].astype(np.int32)),
                     pa.array((at - cuts[shard])[part])], names=["doc", "shard", "slot"])

    (rows.repartitionById(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(shuffle, schema)
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
    return docs.sparkSession.read.schema(schema).parquet(path)


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The batches cut where the bucket changes."""
    for batch in batches:
        of = batch.column("bucket").to_numpy()
        edges = [0, *(np.flatnonzero(of[1:] != of[:-1]) + 1).tolist(), len(of)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield int(of[a]), batch.slice(a, b - a)


def q_shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle the corpus into 24 shard folders and report what they hold."""
    written = write_shuffled(read_documents(spark, folder), scratch_path(spark, "shards"), 24)
    text = F.coalesce("doc.text", F.lit(""))
    return written.select("doc.doc_id", (F.octet_length(text).cast("long") + 8).alias("size"),
                          F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
