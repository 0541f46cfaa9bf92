"""Appends, merges and loads checked against brute-force versions built in Python."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starmart.plans import history, loads
from starmart.sources.staging import Staging, read_table
from starmart.sources.warehouse import Warehouse
from starmart.streaming import jobs as streaming
from tests.conftest import rows_of, same_rows, sf
from tests.test_landing import expected as parse_expected
from tests.test_landing import parse_record


def _records(spark, folder="sf0.01"):
    return read_table(spark, sf(folder), "landing_records")


def _good_rows(records, table):
    """Brute-force parse: {(file_name, record_no): row} of one table's good records."""
    good, _ = parse_expected(records)
    return {k: v for k, v in good.items() if k[0].startswith(f"{table}-")}


def test_stage_load_all_summary(spark):
    records = _records(spark, "odd")
    rows = records.collect()
    want = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        if r.record_no == 1:
            continue
        row, reason = parse_record(r.file_name.split("-", 1)[0], r.record)
        c = want[r.file_name]
        c[0] += 1
        c[1 if reason is None else 2] += 1
    got = {r.file_name: [r.records, r.loaded, r.rejected]
           for r in loads.stage_load_all(records).collect()}
    assert got == dict(want)


def test_streaming_landing_load_equals_batch(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="starmart-test-"), uuid.uuid4().hex[:8])
    stream = rows_of(streaming.landing_load(spark, sf("sf0.01"), f"{base}/wh", f"{base}/cp"))
    batch = rows_of(loads.stage_load_all(_records(spark)))
    assert same_rows(stream, batch)


def test_scd0_movies_append(spark):
    records = _records(spark)
    current = {r.id: (r.title, r.release_year) for r in
               read_table(spark, sf("sf0.01"), "movies").collect()}
    incoming = {}
    for (f, n), row in sorted(_good_rows(records.collect(), "movies").items()):
        incoming[row[0]] = (row[1], row[2])  # later file, then later record, wins
    want = dict(current)
    for k, v in incoming.items():
        want.setdefault(k, v)
    got = {r.id: (r.title, r.release_year)
           for r in history.q_scd0_movies_append(spark, sf("sf0.01")).collect()}
    assert got == want


def _upserted(spark):
    records = _records(spark).collect()
    merged = {r[0]: tuple(r) for r in duckdb.sql(
        f"SELECT DISTINCT * FROM '{sf('sf0.01')}/ratings.parquet'").fetchall()}
    for (_, _), row in sorted(_good_rows(records, "ratings").items()):
        merged[row[0]] = row
    return list(merged.values())


def test_ratings_upsert_matches_brute_force(spark):
    got = rows_of(history.ratings_upsert(Staging.read(spark, sf("sf0.01")), _records(spark)))
    assert same_rows(got, _upserted(spark))


def test_delivered_genres_are_appended_once_and_never_renamed(spark):
    stored = spark.createDataFrame([(1, "Drama"), (2, None)], "dim_genreid long, genre_name string")
    rows = [("b", "genres.csv", 1, '"id","name"'), ("b", "genres.csv", 2, '7,"Late"'), ("b", "genres.csv", 3, "1,Other"),
            ("b", "genres.csv", 4, "8.5,Bad"), ("b", "genres.csv", 5, "9"), ("b", "genres.csv", 6, "10," + "x" * 256),
            ("a", "genres.csv", 1, '"id","name"'), ("a", "genres.csv", 3, '7,"Second"'), ("a", "genres.csv", 2, "7,Drama"),
            ("a", "genres.csv", 4, '11," a, ""b"" "'), ("a", "genres.csv", 5, "12,"), ("a", "movies.csv", 2, "13,Film,1999")]
    records = spark.createDataFrame(rows, "folder string, file_name string, record_no long, record string")
    fresh = history.new_genres(stored, records)
    assert same_rows(rows_of(fresh), [(7, "Drama"), (11, ' a, "b" '), (12, None)])
    assert history.new_genres(stored.unionByName(fresh), records).count() == 0


def test_upsert_rewrites_only_touched_blocks(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    schema = "id long, user_id long, movie_id long, rating int, rated_at timestamp_ntz"
    history.store_ratings(spark.createDataFrame([(i, 1, 1, 3, None) for i in range(100)], schema), wh, 10)
    # Made-up uploads: a correction of 34, a new id, and a bad record.
    records = spark.createDataFrame([("ratings-01.csv", n, r) for n, r in enumerate(
        ["id,..", "34,2,2,5,", "34,2,2,,", "105,7,7,1,2001-01-01 00:00:00", "55,x,1,1,"], 1)],
        "file_name string, record_no long, record string")
    files = {b: wh.fs.list_names(f"{wh.path('ratings')}/block={b}") for b in range(11)}
    for _ in range(2):
        rows = {r.id: tuple(r[1:4]) for r in history.upsert_stored_ratings(records, wh, 10).collect()}
        assert rows == {**{i: (1, 1, 3) for i in range(100)}, 34: (2, 2, None), 105: (7, 7, 1)}
    changed = [b for b in range(11) if wh.fs.list_names(f"{wh.path('ratings')}/block={b}") != files[b]]
    assert changed == [3, 10]
