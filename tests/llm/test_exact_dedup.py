from __future__ import annotations

import hashlib
import random

import pytest

from starmart.llm.exact_dedup import distinct_texts, mark_duplicates, merge_rounds, text_digests
from tests.llm.common import SCHEMA, documents


def lowered(text):
    return (text or "").encode().lower()


def expected(rows, keep=max):
    groups = {}
    for i, t in rows:
        groups.setdefault(lowered(t), []).append(i)
    return sorted((i, keep(groups[lowered(t)]), len(groups[lowered(t)]), i == keep(groups[lowered(t)]),
                   hashlib.sha256(lowered(t)).hexdigest()) for i, t in rows)


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_groups_match_brute_force(spark, keep):
    rng = random.Random(1)
    pool = ["same", "SAME", "Éa", "éa", "", None, "x" * 200_000, "a b", "a  b"] + [f"t{k}" for k in range(40)]
    texts = ["hot"] * 150 + [rng.choice(pool) for _ in range(300)]
    docs = documents(spark, texts, "'odd' AS keep_id").repartition(7)
    got = sorted(tuple(r) for r in mark_duplicates(docs, keep=keep).collect())
    assert got == expected(list(enumerate(texts)), max if keep == "largest" else min)


def test_any_number_of_nodes_gives_the_same_groups(spark):
    digests = text_digests(documents(spark, [f"t{k % 17}" for k in range(200)]).repartition(5))
    results = {leaves: sorted(map(tuple, distinct_texts(digests, leaves=leaves).collect()))
               for leaves in (1, 3, 9, 40)}
    assert len(results[1]) == 17 and all(r == results[1] for r in results.values())


def test_runs_merge_in_several_small_rounds(spark):
    assert [merge_rounds(n) for n in (1, 4, 8, 16, 17, 200, 1024, 5000)] == [
        (2, 2), (2, 2), (3, 2), (4, 2), (3, 3), (4, 4), (4, 5), (4, 7)]


def test_null_ids_repeated_rows_and_empty_table(spark):
    rows = [(None, "a", None, None, None), (3, "A", None, None, None), (3, "a", None, None, None),
            (None, "b", None, None, None)]
    got = [(r.doc_id, r.keep_id, r.group_size, r.kept)
           for r in mark_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == sorted([(None, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True),
                                           (None, None, 1, True)], key=str)
    assert mark_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
