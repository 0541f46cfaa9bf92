from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from starmart.llm.fingerprints import fingerprint, likeness, passage_digests, q_edited_documents, sketch
from starmart.llm.fingerprints import passages as cut
from tests.llm.common import SCHEMA, words


def passages(text):
    return {p for p in re.split(r"\n+|(?<=[.!?]) +", text or "") if p}


def plain_likeness(a, b):
    a, b = passages(a), passages(b)
    total = sum(map(len, a)) + sum(map(len, b))
    return 1 - sum(map(len, a ^ b)) / total if total else 1.0


def test_likeness_matches_set_comparison(spark):
    rng = random.Random(11)
    lines = [words(rng, rng.randint(1, 12)) + rng.choice([".", ". ", "\n", "!\n\n"]) for _ in range(900)]
    pairs = [("", ""), ("a.", ""), ("a. b.", "b. a."), ("same\nsame", "same"), ("".join(lines), "".join(lines[:600]))]
    for _ in range(60):
        a = rng.sample(lines, rng.randint(0, 60))
        pairs.append(("\n".join(a), "\n".join(a[:rng.randint(0, len(a))] + rng.sample(lines, rng.randint(0, 30)))))
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string").repartition(8).select(
        "i", sketch(passage_digests(F.col("a"))).alias("a"), sketch(passage_digests(F.col("b"))).alias("b"))
    got = dict(df.select("i", likeness(F.col("a"), F.col("b"))).collect())
    assert [got[i] for i in range(len(pairs))] == [pytest.approx(plain_likeness(*p)) for p in pairs]
    assert df.where(fingerprint(F.col("a")) == fingerprint(F.col("b"))).count() == sum(
        passages(a) == passages(b) for a, b in pairs)


def test_an_edit_changes_only_the_passages_it_touches(spark):
    rng = random.Random(13)

    def letters(alphabet, n):
        return "".join(rng.choice(alphabet) for _ in range(n))

    # Made-up texts on one line: sentences in lower case and other scripts, and long ones without an end.
    texts = [" ".join(words(rng, 8) + "." for _ in range(60)), " ".join(letters("абвгдежз ", 50) + "!" for _ in range(60)),
             "".join(letters("漢字仮名交文例", 30) + "。" for _ in range(60)), words(rng, 1000), letters("漢字仮名交文例𝒳", 6000),
             "".join(f"{k:04d}" + "-" * 1996 for k in range(20))]
    pairs = [(i, t, t[:len(t) // 2] + "#new#" + t[len(t) // 2:]) for i, t in enumerate(texts)]
    df = spark.createDataFrame(pairs, "i int, a string, b string")
    assert all("".join(r.p) == texts[r.i] for r in df.where("i > 2").select("i", cut(F.col("a")).alias("p")).collect())
    df = df.select("i", sketch(passage_digests(F.col("a"))).alias("a"), sketch(passage_digests(F.col("b"))).alias("b"))
    got = dict(df.select("i", likeness(F.col("a"), F.col("b"))).collect())
    assert all(got[i] > 0.8 for i in range(len(texts))), got


def test_edited_documents(spark, tmp_path):
    rng = random.Random(12)
    texts = {i * 3: "\n".join(words(rng, 8) for _ in range(rng.randint(0, 30))) for i in range(40)}
    texts |= {121: None, 124: "ü𝒳" * 9, 127: "", 130: "Breaks here. " * 4 + "And. But. "}
    rows = [(i, t, None, None, None) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in q_edited_documents(spark, str(tmp_path)).collect()}
    order = sorted(texts)
    for i, after in zip(order, order[1:] + order[:1]):
        text, following = texts[i] or "", texts[after] or ""
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].near_edited == pytest.approx(plain_likeness(text, edited))
        assert got[i].near_next == pytest.approx(plain_likeness(text, following))


def test_no_ids_repeated_rows_and_empty_table(spark, tmp_path):
    rows = [(None, "a. b.", None, None, None), (1, "a. b.", None, None, None), (1, "a. b.", None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "a/documents.parquet"))
    assert {(r.doc_id, r.near_next) for r in q_edited_documents(spark, str(tmp_path / "a")).collect()} == {
        (None, 0.0), (1, 1.0)}
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "b/documents.parquet"))
    assert q_edited_documents(spark, str(tmp_path / "b")).count() == 0
