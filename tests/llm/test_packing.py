from __future__ import annotations

import itertools
import random
from collections import defaultdict

from starmart.llm.packing import bucket_lengths, pack
from tests.llm.common import SCHEMA, documents


def padding(lengths, counts, bounds):
    return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))


def test_bucket_lengths_are_optimal():
    rng = random.Random(6)
    for _ in range(60):
        lengths = sorted(rng.sample(range(1, 40), rng.randint(1, 8)))
        counts = [rng.randint(1, 30) for _ in lengths]
        k = rng.randint(1, 4)
        best = min(padding(lengths, counts, (*some, lengths[-1]))
                   for r in range(min(k, len(lengths))) for some in itertools.combinations(lengths[:-1], r))
        got = bucket_lengths(lengths, counts, k)
        assert len(got) <= k and got == sorted(got) and padding(lengths, counts, got) == best


def test_every_token_has_one_place(spark, monkeypatch):
    monkeypatch.setattr("starmart.llm.packing._SLICE_ROWS", 20)
    rng = random.Random(7)
    sizes = [rng.randint(0, 70) for _ in range(400)] + [5] * 200 + [1003]
    docs = documents(spark, ["w " * n for n in sizes] + [None], "1 AS batch").repartition(4)
    rows = pack(docs, max_length=50, buckets=4, batch_tokens=200).collect()
    tokens, batches = defaultdict(list), defaultdict(list)
    for r in rows:
        tokens[r.doc_id] += range(r.first_token, r.first_token + r.n_tokens)
        if r.n_tokens:
            batches[r.batch].append(r)
            assert r.n_tokens <= r.padded_length
        else:
            assert r.batch is None
    assert {i: sorted(t) for i, t in tokens.items()} == {i: list(range(n)) for i, n in enumerate([*sizes, 0])}
    assert sorted(batches) == list(range(len(batches)))
    partly = 0
    for held in batches.values():
        length, = {r.padded_length for r in held}
        assert sorted(r.place for r in held) == list(range(len(held))) and len(held) * length <= 200
        partly += (len(held) + 1) * length <= 200
    assert partly <= 4


def test_empty_tables_and_repeated_rows(spark):
    assert pack(spark.createDataFrame([], SCHEMA)).count() == 0
    assert pack(documents(spark, ["", None])).where("batch is null").count() == 2
    again = spark.createDataFrame([(1, "a b", None, None, None)] * 5 + [(None, "a b", None, None, None)], SCHEMA)
    assert sorted(r.place for r in pack(again).collect()) == list(range(6))
