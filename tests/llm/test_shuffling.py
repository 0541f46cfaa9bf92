from __future__ import annotations

from collections import Counter

from starmart.llm.shuffling import write_shuffled
from tests.llm.common import SCHEMA, documents


def test_round_trip_slots_and_repeatability(spark, tmp_path):
    texts = [f"text {i % 90} " * (i % 7) for i in range(1000)] + [None, "", "x" * 300_000]
    docs = documents(spark, texts, "'clash' AS shard").repartition(5)
    written = write_shuffled(docs, str(tmp_path / "a"), 24, bucket_bytes=20_000)
    rows = written.collect()
    assert Counter(r.doc for r in rows) == Counter(docs.collect())
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    counts = [len(s) for s in slots.values()]
    assert len(slots) == 24 and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = write_shuffled(docs.repartition(3), str(tmp_path / "b"), 24, bucket_bytes=20_000).collect()
    assert {(r.doc.doc_id, r.shard, r.slot) for r in rows} == {(r.doc.doc_id, r.shard, r.slot) for r in again}


def test_order_is_random(spark, tmp_path):
    rows = write_shuffled(documents(spark, ["t"] * 4000), str(tmp_path / "a"), 2, bucket_bytes=5_000).collect()
    order = [r.doc.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    mean = sum(i * k for k, i in enumerate(order)) / len(order)
    spread = sum(i * i for i in range(4000)) / 4000 - 1999.5 ** 2
    assert abs((mean - 1999.5 ** 2) / spread) < 0.08  # correlation of id and place


def test_missing_ids_repeated_rows_and_empty_table(spark, tmp_path):
    rows = [(None, "a", None, None, None)] * 3 + [(7, "b", None, None, None)] * 4
    got = write_shuffled(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "a"), 3).collect()
    assert Counter(r.doc.doc_id for r in got) == {None: 3, 7: 4}
    assert write_shuffled(spark.createDataFrame([], SCHEMA), str(tmp_path / "b"), 3).count() == 0
