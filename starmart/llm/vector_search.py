"""Exact top-k search by inner product: find each query's kth best score by histograms, then fetch what reaches it.

Scores are too many to store or sort, so they are computed block by block, more than once, and only counted at
first.  Each pass counts every query's scores in a histogram over its range and goes on inside the bin that holds
the kth best, until a bin is a single value.  The last pass returns the rows whose score reaches that value.

Queries and rows are dealt into blocks of bounded size, and each pair of blocks is one group of a cogroup: neither
side is broadcast, and a task holds one block of each.  Of its histogram a pair of blocks sends only the bins from
the top down to its own kth best score, since the kth best of all can't be lower.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.text import stored
from starmart.llm.vectors import is_usable, matrix, read_embeddings, vector_column

BIN_BITS = 10
#: Components in a block of rows or queries, and scores held at once.
BLOCK_CELLS, HELD_SCORES = 1 << 22, 1 << 20
#: The rows are dealt to at least this many blocks, so that small tables keep many tasks busy too.
LEAST_BLOCKS = 32
#: Scores are cut here, which leaves room to subtract them; no score of a query with itself counts.
LARGEST, NONE = 1 << 61, -(1 << 62)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors, as 64-bit integers cut at ``LARGEST``."""
    most = np.abs(a).sum(axis=1)[:, None], np.abs(b).max(axis=1, initial=0)[None, :]
    if most[0].max(initial=0) * most[1].max(initial=0) < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    with np.errstate(over="ignore", invalid="ignore"):
        doubtful = ~(most[0] * most[1] < 2 ** 53)
        found = np.where(doubtful, 0, a @ b.T).astype(np.int64)
    for i, j in np.argwhere(doubtful):
        exact = sum(int(x) * int(y) for x, y in zip(a[i], b[j]))
        found[i, j] = max(-LARGEST, min(LARGEST, exact))
    return found


def _scores(queries: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, np.ndarray]]:
    """Scores of a few queries at a time against all rows of the block, each query's own row marked ``NONE``."""
    a, b = matrix(queries["vector"]), matrix(rows["vector"])
    width = min(a.shape[1], b.shape[1])
    asked, places = queries["place"].to_numpy(), rows["place"].to_numpy()
    step = max(1, HELD_SCORES // max(1, len(b)))
    for start in range(0, len(a) if len(b) else 0, step):
        part = slice(start, start + step)
        found = inner_products(a[part, :width], b[:, :width])
        _, own, at = np.intersect1d(asked[part], places, assume_unique=True, return_indices=True)
        found[own, at] = NONE
        yield part, found


def _count_best(bins: int, shift: int):
    """Histograms of ``bins`` bins, each ``2 ** shift`` values wide, from each query's ``low`` upwards.

    Bins are returned from the top down to where the scores of this block alone reach ``wanted``.
    """
    def count(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        low, wanted = queries["low"].to_numpy(), queries["wanted"].to_numpy()
        for part, scores in _scores(queries, rows):
            at = (scores - low[part, None]) >> shift
            at = np.where((at >= 0) & (at < bins), at + 1, 0) + np.arange(len(at))[:, None] * (bins + 1)
            counts = np.bincount(at.ravel(), minlength=len(at) * (bins + 1)).reshape(len(at), bins + 1)[:, 1:]
            above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
            query, bin_ = np.nonzero((counts > 0) & (above < wanted[part, None]))
            found.append((query + part.start, bin_, counts[query, bin_]))
        query, bin_, n = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        return pa.table({"place": queries["place"].take(pa.array(query)), "bin": bin_, "n": n})

    return count


def _fetch_best(k: int):
    """The rows that reach each query's ``low``; of many equal ones, the ``k`` with the smallest ids."""
    def fetch(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        low, ids = queries["low"].to_numpy(), rows["id"].to_pandas()
        order = np.empty(len(ids), np.int64)
        order[np.lexsort((rows["place"].to_numpy(), ids.fillna(0), ids.isna()))] = np.arange(len(ids))
        for part, scores in _scores(queries, rows):
            query, row = np.nonzero(scores >= low[part, None])
            best = np.lexsort((order[row], -scores[query, row], query))
            query, row = query[best], row[best]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            query, row = query[best], row[best]
            found.append((query + part.start, row, scores[query, row]))
        query, row, score = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        asked, met = queries.take(pa.array(query)), rows.take(pa.array(row))
        return pa.table({"place": asked["place"], "query_id": asked["id"], "id": met["id"], "at": met["place"],
                         "score": score})

    return fetch


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, vector, norm) with the components floor(scale * x); rows without a usable vector are left out."""
    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(matrix(batch.column(1)) * scale)
            yield pa.RecordBatch.from_arrays([batch.column(0), vector_column(whole),
                                              pa.array(np.linalg.norm(whole, axis=1))], ["id", "vector", "norm"])

    return (rows.where(is_usable(F.col(vector_col)))
            .select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .mapInArrow(scaled, "id long, vector array<double>, norm double"))


def top_matches(rows: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """(query_id, rank, <id_col>, score): the ``k`` rows with the highest scores for each row that is a query.

    The score is the inner product of the vectors, whose components are first turned into floor(scale * x); it is
    exact, and cut at 2^61.  Of vectors of different lengths, the components that both have count.  A query meets
    all rows but itself, also copies of it that repeat its id; queries that share an id are answered separately,
    each with its own ranks.  Equal scores go by the smaller id, rows without an id last.  Vectors that are null or
    hold a null or non-finite component take no part.  ``is_query`` is a condition on the column ``id``.
    """
    vectors = stored(whole_vectors(rows, id_col, vector_col, scale)
                     .withColumn("place", F.monotonically_increasing_id()), "vectors")
    size = vectors.agg(F.count("*").alias("rows"), F.count(F.when(is_query, 1)).alias("queries"),
                       F.max(F.size("vector")).alias("width"), F.max("norm").alias("norm")).first()
    per_block = max(1, BLOCK_CELLS // max(1, size.width or 1))
    row_blocks = max(LEAST_BLOCKS, math.ceil(size.rows / per_block))
    query_blocks = max(1, math.ceil(size.queries / per_block))

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int):
        return (table.withColumn(own, F.pmod(F.xxhash64("place"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))
                .groupBy("row_block", "query_block"))

    def each_pair(queries: DataFrame, compute, schema: str) -> DataFrame:
        return (dealt(queries, "query_block", query_blocks, "row_block", row_blocks)
                .cogroup(dealt(vectors.select("place", "id", "vector"), "row_block", row_blocks,
                               "query_block", query_blocks))
                .applyInArrow(compute, schema))

    # No score is beyond the product of the norms.
    bound = min(LARGEST, math.ceil(min((size.norm or 0.0) ** 2 * (1 + 1e-9), 2.0 ** 62)))
    queries = stored(vectors.where(is_query).select("place", "id", "vector"), "query-vectors")
    state = queries.select("place", F.lit(-bound).cast("long").alias("low"), F.lit(k).cast("long").alias("wanted"))
    shift = (2 * bound).bit_length()
    while shift > 0:
        bits = min(shift, BIN_BITS)
        shift -= bits
        counts = (each_pair(queries.join(state, "place"), _count_best(1 << bits, shift),
                            "place long, bin long, n long")
                  .groupBy("place", "bin").agg(F.sum("n").alias("n")))
        downwards = Window.partitionBy("place").orderBy(F.desc("bin"))
        above = F.sum("n").over(downwards) - F.col("n")
        reached = (counts.withColumn("above", above).join(state, "place").where("above < wanted").groupBy("place")
                   .agg(F.min(F.struct("bin", (F.col("low") + F.col("bin") * (1 << shift)).alias("low"),
                                       (F.col("wanted") - F.col("above")).alias("wanted"))).alias("next")))
        state = stored(reached.select("place", "next.low", "next.wanted"), "score-ranges")

    best = Window.partitionBy("place").orderBy(F.desc("score"), F.asc_nulls_last("id"), "at")
    return (each_pair(queries.join(state, "place"), _fetch_best(k),
                      "place long, query_id long, id long, at long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def q_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by inner product."""
    return top_matches(read_embeddings(spark, folder), F.col("id") % 50 == 0)
