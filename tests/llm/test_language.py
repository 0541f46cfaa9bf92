from __future__ import annotations

import random

from pyspark.sql import functions as F

from starmart.llm.language import (documents_in_known_languages, fit_languages, identify_languages,
                                   letter_grams, q_language_identification)
from tests.conftest import sf
from tests.llm.common import SCHEMA

# Made-up words for two languages of the test.
WORDS = {"xa": ["bonk", "trell", "mird", "ostan", "krill"], "xb": ["laue", "oisa", "éaui", "noua", "sée"]}


def sentence(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_held_out_accuracy(spark):
    rows = q_language_identification(spark, sf("sf0.01")).join(
        spark.read.parquet(sf("sf0.01") + "/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = rows.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert rows.count() == 1000 and right > 0.97


def test_long_texts_of_an_untaught_language_are_rejected(spark):
    docs = spark.read.parquet(sf("sf0.01") + "/documents.parquet").where("length(text) > 200")
    for left_out in ("es", "de"):
        model = fit_languages(docs.where(F.col("lang") != left_out))
        share = {}
        for name, text in (("whole", F.col("text")), ("short", F.substring("text", 1, 60))):
            rows = identify_languages(docs.withColumn("text", text), model, "doc_id", "text", F.col("lang"))
            share[name] = {r.known: r.rejected for r in rows.groupBy((F.col("lang") != left_out).alias("known")).agg(
                F.avg(F.col("rejected").cast("int")).alias("rejected")).collect()}
        assert share["whole"][False] > 0.95, share
        assert all(s[True] < 0.04 for s in share.values()), share


def test_repeated_phrases_are_not_rejected_and_copies_teach_once(spark):
    docs = spark.read.parquet(sf("sf0.01") + "/documents.parquet").where("length(text) > 200")
    model = fit_languages(docs)
    phrases = docs.withColumn("text", F.repeat(F.concat(F.substring("text", 1, 60), F.lit(" ")), F.lit(50)))
    assert identify_languages(phrases, model).agg(F.avg(F.col("rejected").cast("int"))).first()[0] < 0.04

    copies = docs.where("lang = 'en'").limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    for _ in range(8):
        copies = copies.unionAll(copies)
    again = fit_languages(docs.unionAll(copies))
    assert again.languages == model.languages and (again.centroids == model.centroids).all()


def test_odd_texts_and_rejection(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, lang, rng.randint(1, 60)), lang, None, None)
            for i, lang in enumerate(["xa", "xb"] * 40)]
    rows += [(100, None, "xa", None, None), (101, "", "xa", None, None), (102, "12 34 !?", None, None, None),
             (103, "漢字仮名交じり文の例です", None, None, None),
             (104, sentence(rng, "xb", 200_000), None, None, None), (None, "bonk mird", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("clash"))
    model = fit_languages(docs)
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert all(found[i].lang_pred == lang and not found[i].rejected for i, lang in enumerate(["xa", "xb"] * 40))
    assert [found[k].lang_pred for k in (100, 101, 102)] == ["und"] * 3
    assert found[103].rejected and found[103].lang_pred in WORDS
    assert found[104].lang_pred == "xb" and found[None].lang_pred == "xa"
    kept = documents_in_known_languages(docs, model)
    assert kept.columns == docs.columns and kept.count() == 82


def test_no_labels_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "some words", None, None, None)], SCHEMA)
    assert identify_languages(docs, fit_languages(docs)).first().lang_pred == "und"
    empty = spark.createDataFrame([], SCHEMA)
    assert identify_languages(empty, fit_languages(empty)).count() == 0


def test_grams_ignore_case_and_what_separates_words():
    assert (letter_grams("Ab, cd!! 12") == letter_grams("ab cd")).all()
