"""Packing documents into padded batches with the least padding.

All sequences of a batch are padded to the same length, one of a few bucket
lengths.  Dynamic programming over the corpus-wide length histogram finds the
bucket lengths that waste the fewest tokens; inside a bucket, sequences fill
batches up to a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.text import read_documents, stored, word_counts

MAX_LENGTH = 2048
BUCKETS = 8
BATCH_TOKENS = 16_384
_SLICE_ROWS = 50_000


def bucket_lengths(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """The at most ``buckets`` padded lengths that minimise all padding, ascending.

    ``lengths`` are distinct and ascending, with the number of sequences of each.
    """
    length = np.asarray(lengths, np.int64)
    upto = np.concatenate([[0], np.cumsum(np.asarray(counts, np.int64))])
    n = len(length)
    if not n:
        return []
    cost = np.full(n + 1, np.iinfo(np.int64).max // 4)  # padded tokens of the first i lengths
    cost[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        chosen, new = np.zeros(n + 1, np.int64), cost.copy()
        for i in range(1, n + 1):
            total = cost[:i] + length[i - 1] * (upto[i] - upto[:i])
            chosen[i] = np.argmin(total)
            new[i] = total[chosen[i]]
        choices.append(chosen)
        cost = new
    found, i = [], n
    for chosen in reversed(choices):
        if i:
            found.append(int(length[i - 1]))
            i = int(chosen[i])
    return found[::-1]


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_length: int = MAX_LENGTH,
         buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """One row per sequence: where each document's tokens go.

    Returns (id, piece, first_token, n_tokens, padded_length, batch, place).
    Tokens are words.  A document of over ``max_length`` tokens is cut into
    pieces; ``first_token`` says where a piece begins.  Batches hold
    ``batch_tokens`` padded tokens at most (or one sequence), and only the
    last batch of a bucket is not full.  A null text or one without words has
    one row without a batch.  Repeated rows are packed as often as they occur.
    """
    sizes = word_counts(docs, id_col, text_col)
    last = F.greatest(F.ceil(F.col("size") / max_length) - 1, F.lit(0)).cast("int")
    pieces = stored(sizes.select("id", "size", F.explode(F.sequence(F.lit(0), last)).alias("piece")).select(
        "id", "piece", (F.col("piece").cast("long") * max_length).alias("first_token"),
        F.least(F.col("size") - F.col("piece").cast("long") * max_length, F.lit(max_length)).alias("n_tokens")),
        "sequences")
    # At most max_length rows.
    histogram = sorted((r.n_tokens, r["count"]) for r in pieces.where("n_tokens > 0")
                       .groupBy("n_tokens").count().collect())
    bounds = bucket_lengths([n for n, _ in histogram], [c for _, c in histogram], buckets)
    if not bounds:
        nothing = F.lit(None).cast("long")
        return pieces.select(F.col("id").alias(id_col), "piece", "first_token", "n_tokens",
                             nothing.alias("padded_length"), nothing.alias("batch"), nothing.alias("place"))

    rows = [sum(c for n, c in histogram if low < n <= high) for low, high in zip([0, *bounds], bounds)]
    capacity = [max(1, batch_tokens // n) for n in bounds]
    first_batch = np.concatenate([[0], np.cumsum([-(-r // c) for r, c in zip(rows, capacity)])]).tolist()

    def of_bucket(values: list[int]):
        return F.element_at(F.array(*[F.lit(int(v)).cast("long") for v in values]), F.col("bucket"))

    bucket = F.coalesce(*[F.when(F.col("n_tokens") <= n, k) for k, n in enumerate(bounds, 1)])
    # Sequences of a bucket are numbered slice by slice, so no task sorts a whole bucket.
    sliced = (pieces.withColumn("bucket", F.when(F.col("n_tokens") > 0, bucket))
              .withColumn("order", F.xxhash64("id", "piece"))
              .withColumn("slice", F.pmod("order", of_bucket([r // _SLICE_ROWS + 1 for r in rows]))))
    counts = sliced.where("bucket is not null").groupBy("bucket", "slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy("bucket").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("bucket", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("bucket", "slice").orderBy("order", "id", "piece")
    placed = (sliced.where("bucket is not null").join(offsets, ["bucket", "slice"])
              .withColumn("position", F.col("offset") + F.row_number().over(within) - 1))
    batch = of_bucket(first_batch) + F.floor(F.col("position") / of_bucket(capacity))
    packed = placed.select("id", "piece", "first_token", "n_tokens", of_bucket(bounds).alias("padded_length"),
                           batch.alias("batch"), (F.col("position") % of_bucket(capacity)).alias("place"))
    empty = pieces.where("n_tokens <= 0").select("*", *[F.lit(None).cast("long").alias(c)
                                                        for c in ("padded_length", "batch", "place")])
    return packed.union(empty).withColumnRenamed("id", id_col)


def q_packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The padded batch and place of every sequence of the corpus."""
    return pack(read_documents(spark, folder))
