"""Whitening of embeddings: decorrelated components of equal variance, fitted on distinct vectors.

Equal vectors are grouped first.  The covariance comes from the distinct vectors, each weighted by one or by its
number of rows, centred before they are multiplied.  Each distinct vector is projected once, and the rows take the
result of theirs by a join.  Only sums, of as many numbers as a vector has components or their square, reach the
driver, which finds the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.text import stored
from starmart.llm.vectors import is_usable, matrix, read_embeddings, vector_column

#: Components become whole numbers of this fraction.
SCALE = 64
#: A vector held by more than one in so many rows is joined by broadcast; there are fewer such vectors than this.
HOT_SHARE = 500
#: Variances below this share of the largest one are rounding errors.
LEAST_VARIANCE = 1e-12


def _pack(whole: np.ndarray) -> list[bytes]:
    """Each row's numbers as bytes, two per number where they all fit and eight otherwise: equal rows, equal bytes."""
    short = (np.abs(whole) < 2 ** 15).all(axis=1)
    return [row.astype(np.int16).tobytes() + b"s" if fits else row.tobytes() + b"l"
            for row, fits in zip(whole, short)]


def _unpack(keys: pa.Array) -> np.ndarray:
    rows = [np.frombuffer(k[:-1], np.int16 if k.endswith(b"s") else np.int64) for k in keys.to_pylist()]
    return np.array(rows, np.int64).reshape(len(rows), -1)


def whole_number_vectors(rows: DataFrame, id_col: str, vector_col: str, width: int) -> DataFrame:
    """(id, key): the packed numbers floor(64 * x) of each usable vector, filled up with zeros to ``width``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(1))
            whole = np.zeros((len(vectors), width), np.int64)
            whole[:, :vectors.shape[1]] = np.floor(vectors * SCALE)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_pack(whole), pa.binary())], ["id", "key"])

    return (rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .mapInArrow(pack, "id long, key binary"))


def _summed(vectors: DataFrame, columns: list[str], compute: Callable[..., np.ndarray], shape: tuple[int, ...],
            whole: bool = False) -> np.ndarray:
    """The sum, over all batches of ``columns``, of the array of ``shape`` that ``compute`` makes of each.

    Each task adds up its own batches; Spark adds up the tasks, cell by cell.
    """
    dtype, name = (np.int64, "long") if whole else (np.float64, "double")

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            if batch.num_rows:
                total += compute(*batch.columns)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = (vectors.select(*columns).mapInArrow(partial, f"cell long, value {name}")
             .groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toArrow())
    return cells["value"].to_numpy().reshape(shape) if len(cells) else np.zeros(shape, dtype)


class Whitening(NamedTuple):
    """A fitted whitening: ``(x - sums / weight) @ projection`` has unit covariance."""

    weight: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray


def fit(distinct: DataFrame, width: int, components: int, by_rows: bool = False) -> Whitening:
    """The whitening of distinct vectors (key, copies), each counted once or, with ``by_rows``, with its copies."""
    def weights(copies: pa.Array) -> np.ndarray:
        return copies.to_numpy() if by_rows else np.ones(len(copies), np.int64)

    totals = _summed(distinct, ["key", "copies"], lambda key, copies: np.append(
        weights(copies) @ _unpack(key), weights(copies).sum()), (width + 1,), whole=True)
    sums, weight = totals[:-1], int(totals[-1])
    mean = sums / max(weight, 1)

    def products(key: pa.Array, copies: pa.Array) -> np.ndarray:
        centred = _unpack(key) - mean
        return (centred * weights(copies)[:, None]).T @ centred

    covariance = _summed(distinct, ["key", "copies"], products, (width, width)) / max(weight, 1)
    variances, vectors = np.linalg.eigh(covariance)
    variances, vectors = variances[::-1][:components], vectors[:, ::-1][:, :components]
    real = variances > LEAST_VARIANCE * variances.max(initial=0)
    return Whitening(weight, sums, vectors[:, real] / np.sqrt(variances[real]),
                     variances[real] / np.trace(covariance))


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16,
           by_rows: bool = False) -> DataFrame:
    """(<id_col>, n, deviation, whitened, explained, identity_error): each row's whitened vector.

    Components first become whole numbers x = floor(64 * component); adding a constant to all would change nothing
    below.  ``n`` is the number of vectors in the fit, ``deviation`` the sum over the components of
    (n * x - sum of x over the fit) ^ 2, exact, or null beyond 64 bits.  ``whitened`` and ``explained``
    are lists with an entry per principal component, by falling variance; components without variance are left out,
    so the lists are empty where all vectors are equal.  ``identity_error`` is the largest gap between the covariance
    of the whitened vectors and the identity, measured.  Rows whose vector is null, holds a null or non-finite
    component, or one too large for an exact whole number (2^46) are left out; shorter vectors go on with zeros.
    Every other row comes back, also one that repeats another or has no id.
    """
    fits = F.forall(vector_col, lambda x: F.abs(x.cast("double")) < 2.0 ** 46)
    usable = rows.where(is_usable(F.col(vector_col)) & fits)
    width = usable.agg(F.max(F.size(vector_col))).first()[0] or 0
    keyed = stored(whole_number_vectors(usable, id_col, vector_col, width), "vector-keys")
    distinct = stored(keyed.groupBy("key").agg(F.count("*").alias("copies")), "distinct-vectors")
    model = fit(distinct, width, components, by_rows)
    kept = model.projection.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean = model.sums / max(model.weight, 1)
        for batch in batches:
            whole = _unpack(batch.column(0))
            gaps = whole * float(model.weight) - model.sums
            if (gaps ** 2).sum(axis=1).max(initial=0) < 2 ** 62:
                deviation = ((whole * model.weight - model.sums) ** 2).sum(axis=1).tolist()
            else:
                sums = model.sums.tolist()
                deviation = [sum((model.weight * x - s) ** 2 for x, s in zip(row, sums)) for row in whole.tolist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([d if d < 2 ** 63 else None for d in deviation], pa.int64()),
                 vector_column((whole - mean) @ model.projection)], ["key", "copies", "deviation", "whitened"])

    whitened = stored(distinct.mapInArrow(project, "key binary, copies long, deviation long, whitened array<double>"),
                      "whitened-vectors")

    def products(vectors: pa.Array, copies: pa.Array) -> np.ndarray:
        found = matrix(vectors)
        return (found * (copies.to_numpy() if by_rows else np.ones(len(copies)))[:, None]).T @ found

    covariance = _summed(whitened, ["whitened", "copies"], products, (kept, kept)) / max(model.weight, 1)
    error = float(np.abs(covariance - np.eye(kept)).max(initial=0))

    # Rows of a vector that many share would meet in one task of a join by shuffle.
    hot = F.col("copies") * HOT_SHARE > keyed.count()
    results = ["key", "deviation", "whitened"]
    near = keyed.join(F.broadcast(whitened.where(hot).select(*results)), "key", "left")
    found = (near.where("whitened is not null").unionByName(
        near.where("whitened is null").select("id", "key").join(whitened.where(~hot).select(*results), "key")))
    return found.select(F.col("id").alias(id_col), F.lit(model.weight).cast("long").alias("n"), "deviation", "whitened",
                        F.lit(model.explained.tolist()).cast("array<double>").alias("explained"),
                        F.lit(error).alias("identity_error"))


def q_whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding, one row each."""
    both = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "both")
    return (whiten(read_embeddings(spark, folder)).select("*", both)
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("both.whitened"),
                    F.col("both.explained"), "identity_error"))
