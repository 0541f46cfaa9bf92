from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.common import SCHEMA, words


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(8)
    base = [words(rng, 150) for _ in range(60)]
    near = [b.rsplit(" ", 1)[0] + " changed" for b in base[:20]]
    texts = [*base, *base[:30], *near, "12 34", None, ""]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS id", "2 AS copy")
    left = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        left.append(docs.count())
        if name != "packing":
            assert docs.columns == [*SCHEMA.replace(" long", "").replace(" string", "").split(", "), "id", "copy"]
    assert left[0] == len(texts) - 3
    assert left[1] == 60 + 20
    assert left[2] < 70  # a near copy changes one to three of 147 shingles
    assert left[4] == left[3] > left[2]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_missing_and_repeated_ids_lose_no_text_and_keep_no_copy(spark):
    rng = random.Random(9)
    a, b, c, d = (words(rng, 150) for _ in range(4))
    rows = [(None, a), (None, a), (None, a.upper()), (1, b), (1, c), (1, b), (2, d), (None, d), (3, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows], SCHEMA)
    for stage in (corpus_pipeline.without_copies, corpus_pipeline.without_near_copies):
        docs = stage(spark, docs, "")
        kept = sorted(((r.doc_id, (r.text or "").lower()) for r in docs.collect()), key=str)
        assert kept == sorted([(None, a), (1, b), (1, c), (2, d), (3, "")], key=str)
