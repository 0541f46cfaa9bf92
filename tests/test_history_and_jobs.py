"""History, appends, merges, publishing and streaming restarts."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starmart.plans import history, jobs
from starmart.sources.staging import Staging, read_table
from starmart.sources.warehouse import Warehouse
from starmart.streaming import jobs as streaming
from tests.conftest import rows_of, same_rows, sf

TRACKED = ["age", "gender", "zip_code", "occupation_id"]


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="starmart-test-"), f"{name}-{uuid.uuid4().hex[:8]}")


def test_scd2_incremental_equals_batch_and_reapply_is_noop(spark):
    snaps = read_table(spark, sf("odd"), "user_snapshots")
    dates = sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect())
    empty = history.scd2_users(snaps.limit(0))
    hist = empty
    for d in dates:
        hist, _ = history.apply_user_extract(hist, snaps.where(F.col("snapshot_date") == d), d)
        hist = hist.checkpoint()
    batch = history.scd2_users(snaps)
    assert same_rows(rows_of(hist), rows_of(batch))
    again, _ = history.apply_user_extract(hist, snaps.where(F.col("snapshot_date") == dates[-1]),
                                          dates[-1])
    assert same_rows(rows_of(again), rows_of(hist))
    # At most one open version per id, and versions of an id never overlap.
    per_id = defaultdict(list)
    for r in batch.collect():
        per_id[r.id].append((r.valid_from, r.valid_to))
    for spans in per_id.values():
        spans.sort()
        assert sum(1 for _, to in spans if to is None) == 1
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_snapshot_changes_match_brute_force(spark):
    snaps = read_table(spark, sf("odd"), "user_snapshots").collect()
    by_date = defaultdict(lambda: defaultdict(list))
    for r in snaps:
        by_date[r.snapshot_date][r.id].append(tuple(getattr(r, c) for c in TRACKED))
    dates = sorted(by_date)
    want = set()
    for before, after in zip(dates, dates[1:]):
        old, new = by_date[before], by_date[after]
        for i in set(old) | set(new):
            if len(old.get(i, [])) > 1 or len(new.get(i, [])) > 1:
                continue
            if i not in old:
                want.add((after, i, "added", ()))
            elif i not in new:
                want.add((after, i, "missing", ()))
            elif old[i][0] != new[i][0]:
                cols = tuple(sorted(c for c, a, b in zip(TRACKED, old[i][0], new[i][0]) if a != b))
                want.add((after, i, "changed", cols))
    got = {(r.snapshot_date, r.id, r.change, tuple(r.changed_columns))
           for r in history.q_snapshot_changes(spark, sf("odd")).collect()}
    assert got == want


def test_ratings_upsert_is_idempotent(spark):
    st = Staging.read(spark, sf("sf0.01"))
    records = read_table(spark, sf("sf0.01"), "landing_records")
    once = history.ratings_upsert(st, records)
    twice = history.ratings_upsert(st.replace(ratings=once), records)
    assert same_rows(rows_of(once), rows_of(twice))
    assert once.select("id").distinct().count() == once.count()


def test_repeated_publications_leave_a_fixed_number_of_sets(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    for n in range(1, 8):
        wh.publish_set("numbers", f"v{n}", {"t": spark.range(n)})
        assert wh.read_current("numbers", "t").count() == n
        assert n == 1 or wh.read_published("numbers", "t", -2).count() == n - 1
    assert len([f for f in wh.fs.list_names(f"{wh.root}/numbers") if f.startswith("slot=")]) == 3
    # A table that already exists is not replaced where the caller wants to create it.
    wh.write("created", spark.range(1), mode="error")
    with pytest.raises(AnalysisException):
        wh.write("created", spark.range(2), mode="error")
    assert wh.read("created").count() == 1


def test_fact_export_replaces_only_written_months(spark):
    target = _fresh("export")
    fact = spark.createDataFrame(
        [(1, "2001-01-05 10:00:00"), (2, "2001-02-05 10:00:00"), (3, "2001-02-06 10:00:00")],
        "fact_ratingid long, rating_datetime string").withColumn(
        "rating_datetime", F.col("rating_datetime").cast("timestamp_ntz"))
    jobs.fact_export_by_month(fact, target)
    update = fact.where(F.col("fact_ratingid") == 3)
    counts = rows_of(jobs.fact_export_by_month(update, target))
    assert counts == [(2001, 2, 1)]
    stored = {(r.year, r.month): r.n for r in spark.read.parquet(target)
              .groupBy("year", "month").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert stored == {(2001, 1): 1, (2001, 2): 1}


def test_streaming_restart_changes_nothing(spark):
    base = _fresh("stream")
    out, cp = f"{base}/out", f"{base}/cp"
    first = rows_of(streaming.ratings_ingest(spark, sf("sf0.001"), out, cp))
    second = rows_of(streaming.ratings_ingest(spark, sf("sf0.001"), out, cp))
    assert sorted(first) == sorted(second)
    assert len({r[0] for r in first}) == len(first)
    stats_a = rows_of(streaming.movie_running_stats(spark, sf("sf0.001"), f"{base}/s", f"{base}/scp"))
    stats_b = rows_of(streaming.movie_running_stats(spark, sf("sf0.001"), f"{base}/s", f"{base}/scp"))
    assert sorted(stats_a, key=repr) == sorted(stats_b, key=repr)


def test_streaming_landing_load_loads_each_file_once(spark):
    base = _fresh("landing")
    a = rows_of(streaming.landing_load(spark, sf("sf0.001"), f"{base}/wh", f"{base}/cp"))
    b = rows_of(streaming.landing_load(spark, sf("sf0.001"), f"{base}/wh", f"{base}/cp"))
    assert sorted(a) == sorted(b)
    assert all(r[2] == r[3] + r[4] for r in a)


def test_fingerprint_sees_a_change_in_any_file(spark):
    root = _fresh("prints")
    spark.range(10).repartition(2).write.parquet(f"{root}/t")
    fs = Warehouse(spark, root).fs
    before = fs.fingerprint([f"{root}/t"])
    assert fs.fingerprint([f"{root}/t"]) == before
    file = next(n for n in fs.list_names(f"{root}/t") if n.startswith("part-"))
    os.utime(f"{root}/t/{file}", (1, 1))  # same length, another time
    assert fs.fingerprint([f"{root}/t"]) != before


def test_streaming_sessions_over_many_late_batches(spark, tmp_path):
    """Ratings arriving in several files, some late and some repeated, give the batch sessions."""
    import random

    import pyarrow as pa
    import pyarrow.parquet as pq

    from starmart.plans.analytics import user_sessions
    from starmart.sources.staging import STAGING_SCHEMAS

    table = pq.read_table(os.path.join(sf("sf0.001"), "ratings.parquet"))
    rows = table.to_pylist()
    rnd = random.Random(5)
    chunks = [[] for _ in range(6)]
    for i, r in enumerate(sorted(rows, key=lambda r: (r["rated_at"] is None, r["rated_at"]))):
        k = min(5, i * 6 // len(rows))
        # Some rows arrive in a later file; some arrive twice.
        if rnd.random() < 0.1:
            k = min(5, k + rnd.randint(1, 3))
        chunks[k].append(r)
        if rnd.random() < 0.02:
            chunks[min(5, k + 1)].append(r)
    folder = tmp_path / "ratings.parquet"
    folder.mkdir()
    for k, chunk in enumerate(chunks):
        path = folder / f"part-{k:02d}.parquet"
        pq.write_table(pa.Table.from_pylist(chunk, schema=table.schema), path)
        os.utime(path, (1_000_000 + k, 1_000_000 + k))
    base = _fresh("sessions")
    got = rows_of(streaming.user_sessions_stream(spark, str(tmp_path), f"{base}/wh",
                                                 f"{base}/cp"))
    merged = spark.read.schema(STAGING_SCHEMAS["ratings"]).parquet(str(folder))
    st = Staging.read(spark, sf("sf0.001")).replace(ratings=merged)
    want = rows_of(user_sessions(st))
    assert same_rows(got, want)
