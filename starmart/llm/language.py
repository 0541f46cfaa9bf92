"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of its letter bigrams and trigrams,
hashed into a fixed number of cells.  Each language has several centroids,
found by clustering a bounded sample of its labelled texts.  The most similar
centroid names the language.  A text is rejected if it is much farther from it
than labelled texts of that language and length are from their own centroids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.text import map_texts, read_documents, stored

CELLS = 4096
UNDETERMINED = "und"
_CHUNK = 1 << 20
_SIZES = 13  # texts are told apart by powers of two of their different letter grams
_SLICES = 32
_LEAST_LABELLED = 20  # fewer texts say too little about usual distances


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_grams(text: str) -> np.ndarray:
    """Counts of the hashed letter bigrams and trigrams of a whole text; all zero without letters.

    Whatever lies between two words counts as one space.
    """
    counts = np.zeros(CELLS, np.float32)
    for at in range(0, len(text), _CHUNK):
        codes = np.frombuffer(f" {text[at:at + _CHUNK].lower()} ".encode("utf-32-le", "surrogatepass"),
                              np.uint32)
        letter = _letters()[codes]
        codes = np.where(letter, codes, 32)[np.concatenate([[True], letter[1:] | letter[:-1]])]
        if len(codes) < 3:
            continue
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
        triples = (pairs[:-1] ^ (codes[2:] * np.uint32(0xC2B2AE3D))) * np.uint32(0x27D4EB2F)
        cells = np.concatenate([pairs, triples]) >> np.uint32(32 - CELLS.bit_length() + 1)
        counts += np.bincount(cells, minlength=CELLS)
    return counts


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def _clusters(vectors: np.ndarray, wanted: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means from a farthest-first start.

    Clusters with under 5% of the vectors are left out: a few texts with a
    wrong label would otherwise teach their own language under its name.
    """
    centres = vectors[:1]
    while len(centres) < min(wanted, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k]
                         for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    members = np.bincount(np.argmax(vectors @ centres.T, axis=1), minlength=len(centres))
    return centres[members >= 0.05 * len(vectors)]


def _size(counts: np.ndarray) -> int:
    """How much a text says about its language; repeating a phrase adds nothing."""
    return int(np.log2(np.count_nonzero(counts)))


def _usual_floors(counts: np.ndarray, idf: np.ndarray, clusters: int) -> np.ndarray:
    """For each size, the similarity that texts of a language hardly ever fall below; 0 if unknown.

    Each half of the texts is compared with centroids of the other half, whole
    and thinned out to every smaller length.
    """
    floors = np.zeros(_SIZES, np.float32)
    if len(counts) < _LEAST_LABELLED:
        return floors
    draw, found = np.random.default_rng(0), [[] for _ in range(_SIZES)]
    for half in (0, 1):
        centres = _clusters(_weighted(counts[half::2], idf), clusters)
        for text in counts[1 - half::2]:
            size, cells = text.sum(), np.flatnonzero(text)
            for k in range(int(np.log2(size)) + 1):
                thinned = np.zeros(CELLS, np.float32)
                thinned[cells] = draw.binomial(text[cells].astype(np.int64), 2.0 ** k / size)
                if thinned.any():  # sets the floor for texts that say at least as much
                    found[int(np.ceil(np.log2(np.count_nonzero(thinned))))].append((centres @ _weighted(thinned, idf)).max())
    for k, similar in enumerate(found):
        if len(similar) >= _LEAST_LABELLED:
            floors[k] = min(np.median(similar) * 2 / 3, np.quantile(similar, 0.02))
    return np.maximum.accumulate(floors)


@dataclass
class LanguageModel:
    """Centroids with their languages.

    A text is rejected below ``floor`` similarity, or below the one in
    ``floors`` for its centroid and length.
    """

    languages: list[str] = field(default_factory=list)
    centroids: np.ndarray = field(default_factory=lambda: np.zeros((0, CELLS), np.float32))
    idf: np.ndarray = field(default_factory=lambda: np.ones(CELLS, np.float32))
    floor: float = 0.1
    floors: np.ndarray | None = None

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, similarity from 0 to 1, rejected)."""
        counts = letter_grams(text or "")
        if not counts.any() or not self.languages:
            return UNDETERMINED, 0.0, True
        similar = self.centroids @ _weighted(counts, self.idf)
        best = int(np.argmax(similar))
        score = float(np.clip(similar[best], 0, 1))
        usual = 0.0 if self.floors is None else self.floors[best, _size(counts)]
        return self.languages[best], score, bool(score < max(self.floor, usual))


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  per_language: int = 500, clusters: int = 4,
                  floor: float = 0.1) -> LanguageModel:
    """A model of every language in ``lang_col``, from at most ``per_language`` texts of each.

    The sample takes the different texts with the smallest hashes, so it does
    not depend on ids, order or partitioning, and copies count once.  Rows
    without a language or text teach nothing.
    """
    labelled = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"),
                               F.xxhash64(text_col).alias("draw")).where("lang is not null and text is not null")
    # Ranked in slices first, so that no task ranks a whole language.
    draws = labelled.select("lang", "draw").distinct()
    for group in (["lang", F.pmod("draw", F.lit(_SLICES))], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("draw"))
        draws = draws.withColumn("rank", rank).where(F.col("rank") <= per_language).drop("rank")
    last = draws.groupBy("lang").agg(F.max("draw").alias("last")).collect()
    if not last:
        return LanguageModel(floor=floor)
    drawn = F.create_map(*[F.lit(v) for r in last for v in (r.lang, r["last"])])

    def grams(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([letter_grams(t or "").tobytes() for t in texts.to_pylist()], pa.binary())]

    texts = labelled.where(F.col("draw") <= drawn[F.col("lang")]).dropDuplicates(["lang", "draw"])
    sample = stored(map_texts(texts, "text", [F.col("lang")], grams, [T.StructField("grams", T.BinaryType())]),
                    "language-sample")

    def counts_of(rows: pd.DataFrame) -> np.ndarray:
        counts = np.stack([np.frombuffer(g, np.float32) for g in rows.grams])
        return counts[counts.any(axis=1)]

    def presence(rows: pd.DataFrame) -> pd.DataFrame:
        counts = counts_of(rows)
        return pd.DataFrame({"n": [len(counts)],
                             "present": [(counts > 0).sum(axis=0).astype(np.float64).tobytes()]})

    seen = sample.groupBy("lang").applyInPandas(presence, "n long, present binary").collect()
    n, present = sum(r.n for r in seen), sum(np.frombuffer(r.present) for r in seen)
    idf = (np.log((1 + n) / (1 + present)) + 0.1).astype(np.float32)

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        counts = counts_of(rows)
        centres = _clusters(_weighted(counts, idf), clusters) if len(counts) else []
        # In a fixed order, so that the same texts always give the same floors.
        floors = _usual_floors(counts_of(rows.sort_values("grams")), idf, clusters).tobytes()
        return pd.DataFrame({"lang": rows.lang.iloc[0],
                             "centre": [c.astype(np.float32).tobytes() for c in centres], "floors": floors})

    found = sample.groupBy("lang").applyInPandas(centroids, "lang string, centre binary, floors binary").collect()
    if not found:
        return LanguageModel(floor=floor)
    found.sort(key=lambda r: (r.lang, r.centre))
    return LanguageModel([r.lang for r in found],
                         np.stack([np.frombuffer(r.centre, np.float32) for r in found]), idf, floor,
                         np.stack([np.frombuffer(r.floors, np.float32) for r in found]))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text", *carried: Column) -> DataFrame:
    """(id, *carried, lang_pred, score, rejected) for every document, from its text alone.

    A null text or one without letters is ``und`` with score 0, and rejected.
    """
    def predict(texts: pa.Array) -> list[pa.Array]:
        found = [model.predict(t) for t in texts.to_pylist()]
        return [pa.array([f[k] for f in found], kind)
                for k, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]

    return map_texts(docs, text_col, [F.col(id_col), *carried], predict,
                     [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                      T.StructField("rejected", T.BooleanType())])


def documents_in_known_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that the model rejects; one pass, no shuffle."""
    at = docs.columns.index(text_col)

    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.cast(batch.column(at), pa.string()).to_pylist()
            yield batch.filter(pa.array([not model.predict(t)[2] for t in texts], pa.bool_()))

    return docs.mapInArrow(accepted, docs.schema)


def q_language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labels; the rest are held out."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model, "doc_id", "text", held_out.alias("held_out"))
