from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from starmart.llm.mixing import mix_sources, mixed_documents
from tests.llm.common import SCHEMA


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, ceiling=2):
    """Reshare the excess again and again until no target is above its ceiling."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    target = dict.fromkeys(names, 0.0)
    left, free = share * sum(sizes.values()), set(names)
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - ceiling * sizes[s]) for s in free)
        free = {s for s in free if target[s] < ceiling * sizes[s]}
        target = {s: min(t, ceiling * sizes[s]) for s, t in target.items()}
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    names = ["hot"] * 9 + ["a", "b", "B", "é", "z", None]
    rows = [(i, "w " * max(0, int(rng.lognormvariate(3, 1))), None, rng.choice(names), None) for i in range(6000)]
    rows += [(9000, None, None, "nothing", None), (9001, "", None, "nothing", None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(6)


def test_targets_totals_and_reruns(docs):
    source = {r.doc_id: r.source for r in docs.collect()}
    rows = mix_sources(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert 0 <= r.taken <= 2 * r.size and r.taken == r.copies * r.size
    expected = plain_targets(sizes)
    assert len(rows) == 6002 and all(target[s] == pytest.approx(expected[s]) for s in expected)
    assert all(abs(taken[s] - target[s]) <= max(0.01 * target[s], 60) for s in target)
    assert all(r.source_size == sizes[source[r.doc_id]] for r in rows)
    assert sorted(rows) == sorted(mix_sources(docs.repartition(3)).collect())


def test_mixed_documents_repeat_rows(docs, spark):
    copies = {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    got = Counter(r.doc_id for r in mixed_documents(docs).collect())
    assert got == Counter({i: n for i, n in copies.items() if n})


def test_empty_table_one_document_and_no_ids(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    one = spark.createDataFrame([(1, "a b", None, None, None), (None, "c", None, None, None)], SCHEMA)
    assert mix_sources(one).count() == 2 and mixed_documents(one).where("doc_id is null").count() == 1
