from __future__ import annotations

import random

import pytest
import xxhash

from starmart.llm import simhash as sh
from starmart.llm.components import component_labels
from tests.llm.common import SCHEMA, documents, words


def plain_fingerprint(text, width=4):
    w = (text or "").encode().lower().split()
    shingles = [b" ".join(w[i:i + width]) for i in range(max(1, len(w) - width + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints, limit=4):
    label = dict(prints)
    label = {i: i for i in label}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= limit and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


@pytest.mark.parametrize("group_rows", [4096, 6])
def test_components_match_brute_force(spark, monkeypatch, group_rows):
    monkeypatch.setattr(sh.near_links, "__defaults__", (4, group_rows))
    rng = random.Random(2)
    base = [words(rng, 120) for _ in range(12)]
    texts = [None, "", " \n", "One", "one", "two words", "x" * 50_000]
    for b in base:
        texts.append(b)
        for _ in range(rng.randint(0, 9)):
            w = b.split()
            for _ in range(rng.randint(0, 4)):
                w[rng.randrange(len(w))] = "changed"
            texts.append(" ".join(w))
    got = {r.doc_id: (r.fingerprint, r.component_id)
           for r in sh.near_duplicates(documents(spark, texts, "1 AS bits").repartition(5)).collect()}
    prints = [(i, plain_fingerprint(t)) for i, t in enumerate(texts)]
    label = smallest_reachable(prints)
    assert got == {i: (f"{p:016x}", label[i]) for i, p in prints}
    assert len(set(label.values())) < len(texts) - 10


def test_every_pair_within_the_distance_shares_a_signature(spark):
    rng = random.Random(3)
    rows = []
    for k in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            b ^= 1 << bit
        rows += [(2 * k, a - (1 << 64) if a >> 63 else a), (2 * k + 1, b - (1 << 64) if b >> 63 else b)]
    labels = dict(component_labels(sh.near_links(spark.createDataFrame(rows, "node long, bits long"))).collect())
    assert all(labels[2 * k] == labels[2 * k + 1] == 2 * k for k in range(300))


def test_components_of_chains_rings_and_nothing(spark):
    links = [(i, i + 1) for i in range(100, 180)] + [(5, 9), (9, 7), (7, 5)] + [(k, 300) for k in range(301, 340)]
    got = dict(component_labels(spark.createDataFrame(links, "x long, y long")).collect())
    assert got == {**{i: 100 for i in range(100, 181)}, 5: 5, 7: 5, 9: 5, **{k: 300 for k in range(300, 340)}}
    assert component_labels(spark.createDataFrame([], "x long, y long")).count() == 0


def test_rows_without_id_and_empty_table(spark):
    rows = [(None, "a b c", None, None, None), (4, "a b c", None, None, None), (4, "a b c", None, None, None),
            (None, "quite another text", None, None, None)]
    got = [r.component_id for r in sh.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == [4, 4, 4, None]
    assert sh.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
