"""Helpers shared by the corpus jobs: Arrow passes over texts, stored steps, joining decisions back."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.session import scratch_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then scan a narrow table instead of passing over the texts
    again, and a lost executor costs one task, not the whole lineage.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8_texts(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null is empty."""
    return pc.fill_null(texts, "").cast(pa.binary()).to_pylist()


def map_texts(docs: DataFrame, text: str, carried: list[Column],
              compute: Callable[[pa.Array], list[pa.Array]],
              fields: list[T.StructField]) -> DataFrame:
    """The ``carried`` columns with ``fields`` that ``compute`` derives from each batch of texts."""
    selected = docs.select(*carried, F.col(text).cast("string"))
    schema = T.StructType([*selected.schema.fields[:-1], *fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            derived = compute(batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *derived], names=names)

    return selected.mapInArrow(run, schema)


def keep_documents(docs: DataFrame, id_col: str, digest: Column, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id and text digest are in the two columns of ``kept``, once per pair.

    ``digest`` computes from a row what the second column holds, so rows
    without an id, and different texts under one id, are told apart.  Columns
    of ``docs`` come back unchanged, whatever their names.
    """
    # Under plain equality a struct also matches where its id is null.
    rows = docs.select(F.struct(F.col(id_col).cast("long").alias("id"), digest.alias("digest")).alias("key"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    # Ranked before the join, copies of a row already fall away ahead of the shuffle.
    first = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    keys = kept.toDF("id", "digest").select(F.struct("id", "digest").alias("key")).distinct()
    return rows.withColumn("copy", first).where("copy = 1").join(keys, "key", "left_semi").select("doc.*")


def word_counts(docs: DataFrame, id_col: str, text_col: str, *carried: Column) -> DataFrame:
    """(id, *carried, size): the number of words of each text, split at ASCII white space."""
    def count(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([len(t.split()) for t in utf8_texts(texts)], pa.int64())]

    return map_texts(docs, text_col, [F.col(id_col).cast("long").alias("id"), *carried], count,
                     [T.StructField("size", T.LongType())])
