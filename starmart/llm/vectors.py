"""Numeric vectors of embedding tables: which rows count, and how they become numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def is_usable(vector: Column) -> Column:
    """True for a vector that is not null and has only finite components."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of vectors as one matrix of doubles; a shorter vector goes on with zeros."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    found = np.zeros((len(lists), max(lengths, default=0)))
    found[np.arange(found.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return found


def vector_column(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow column of lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))
