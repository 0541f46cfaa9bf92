from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

from starmart.llm.filter_audit import audit_orders, document_failures, share_coefficients
from tests.llm.common import SCHEMA

LABELS = "doc_id long, quality int, toxic int"


def failures(rows):
    """The filters each (id, text, ...) row fails, by their definitions."""
    texts = [(i, t or "") for i, t, *_ in rows]
    for i, t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        yield "".join(name for name, fails in [
            ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", t)) > 2 * len(t)), ("D", re.search(r"[#$%&*|]", t)),
            ("E", i is not None and any(j is not None and j < i and u == t for j, u in texts))] if fails)


def brute_force(rows, labels):
    """Apply the filters one after another, in every order, to each part."""
    parts, result = defaultdict(list), {}
    for row, failed in zip(rows, failures(rows)):
        marks = [m for m in labels if m[0] == row[0] and row[0] is not None]
        parts[row[3] or ""].append((failed, any(m[1] == 1 for m in marks), any(m[2] == 1 for m in marks)))
    for part, docs in parts.items():
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                removed = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                shares[f] += len(removed)
                result[part, "".join(order), step] = (
                    len(left), len(removed), sum(f in d[0] for d in docs) - len(removed),
                    sum(d[0] == f for d in docs), sum(d[1] for d in removed), sum(d[2] for d in removed))
        for (p, order, step), counts in result.items():
            if p == part:
                result[p, order, step] = (*counts, shares[order[step - 1]])
    return result


def test_every_order_matches_filtering_one_after_another(spark):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(90):
        text = rng.choices(words[:rng.choice([40, 400])], k=rng.choice([0, 3, 199, 200, 260]))
        text += rng.choice([[], ["a|b"], ["$"], ["CAPITALS" * 9], ["É"]])
        texts.append(rng.choice(" \t\n\x0b ").join(text))
    texts += [None, "", "", " "] + rng.choices(texts, k=60)
    # Repeated ids, rows without an id or a source, and an empty source.
    rows = [(rng.choice([i, i, i, i // 2, None]), t, "en", rng.choice(["a", "b", "", None]), 0)
            for i, t in enumerate(texts)]
    rows += rows[:5]
    labels = [(rng.choice([i, None]), rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(120)] * 2
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS part", "'x' AS digest", "2 AS n").repartition(5)
    found = audit_orders(document_failures(docs, spark.createDataFrame(labels, LABELS)))
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == brute_force(rows, labels)


def test_shares_are_mean_marginal_removals():
    for m in (2, 3, 4):
        for i, factors in enumerate(share_coefficients(m)):
            expected = [0] * 2 ** m
            for order in permutations(range(m)):
                before = sum(1 << j for j in order[:order.index(i)])
                expected[before] -= 1
                expected[before | 1 << i] += 1
            assert factors == expected


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert audit_orders(document_failures(none, spark.createDataFrame([], LABELS))).count() == 0
