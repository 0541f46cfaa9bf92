"""From raw documents to packed training batches, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.exact_dedup import mark_duplicates
from starmart.llm.language import documents_in_known_languages, fit_languages
from starmart.llm.matches import ascii_lower
from starmart.llm.mixing import mixed_documents
from starmart.llm.packing import pack
from starmart.llm.simhash import near_duplicates
from starmart.llm.text import keep_documents, stored


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in no language that the labels teach."""
    return documents_in_known_languages(docs, fit_languages(docs))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    digest = F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256)
    return keep_documents(docs, "doc_id", digest, mark_duplicates(docs).where("kept").select("doc_id", "text_sha256"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    digest = F.xxhash64("text")
    # Rows are numbered, so that different texts under one id stay apart and those without an id are grouped too.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    kept = (near_duplicates(numbered, "row", carried=[F.col("doc_id"), digest.alias("digest")]).groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")).alias("first")))
    return keep_documents(docs, "doc_id", digest, kept.select("first.doc_id", "first.digest"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source meets its share of tokens."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents out in padded batches."""
    return pack(docs)


STAGES = [("language", known_languages), ("exact_dedup", without_copies), ("near_dedup", without_near_copies),
          ("mixing", mixed), ("packing", packed)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is stored before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
