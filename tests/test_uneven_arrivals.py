"""Streams whose files arrive in parts, very late, or without times; raters without an id."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.plans import analytics
from starmart.sources.staging import STAGING_SCHEMAS, Staging
from starmart.streaming import jobs as streaming
from tests.conftest import sf

RECORDS = "file_name string, record_no long, record string"


def add_file(spark, rows, schema, table):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(table))


def test_upload_in_two_parts_is_loaded_whole(spark, tmp_path):
    table = tmp_path / "landing_records.parquet"
    header = ("users-00.csv", 1, "id,age,gender,zip_code,occupation_id")
    rows = [("users-00.csv", k, f"{k},20,F,12345,3" if k != 5 else "x,20,F,12345,3") for k in range(2, 11)]
    for part in ([header, *rows[:4]], rows[4:]):
        add_file(spark, part, RECORDS, table)
        summary = streaming.landing_load(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "check")).collect()
    assert [(r.records, r.loaded, r.rejected) for r in summary] == [(9, 8, 1)]
    assert spark.read.parquet(str(tmp_path / "out/staging/users")).count() == 8
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).count() == 1


def test_a_row_exactly_a_month_late_is_counted(spark, tmp_path):
    table, start = tmp_path / "ratings.parquet", dt.datetime(2005, 1, 1)
    for k, at in enumerate([start + dt.timedelta(days=31), start + dt.timedelta(days=31), start]):
        add_file(spark, [(k, 1, 1, 3, at)], STAGING_SCHEMAS["ratings"], table)
        rows = streaming.hourly_counts(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "check")).collect()
    assert sum(r.ratings for r in rows) == 3


def test_sessions_start_with_a_file_without_times(spark, tmp_path):
    table, at = tmp_path / "ratings.parquet", dt.datetime(2005, 1, 1)
    schema = STAGING_SCHEMAS["ratings"]
    add_file(spark, [(1, 1, 1, 3, None)], schema, table)
    add_file(spark, [(2, 1, 1, 3, at), (3, 1, 2, 3, at)], schema, table)
    rows = streaming.user_sessions_stream(spark, str(tmp_path), str(tmp_path / "out"), str(tmp_path / "check"))
    assert [(r.user_id, r.ratings) for r in rows.collect()] == [(1, 2)]


def test_every_cohort_is_active_in_its_first_month(spark):
    rows = analytics.cohort_retention(Staging.read(spark, sf("odd"))).where("months_since = 0")
    assert rows.count() > 10 and rows.where(F.col("active_users") != F.col("cohort_size")).count() == 0


def test_superseded_sessions_are_found_in_one_pass(spark):
    """A later batch that recomputed the user from 10 o'clock replaces what the first one stored from then on."""
    def at(hour: int) -> dt.datetime:
        return dt.datetime(2001, 1, 1, hour)

    stored = spark.createDataFrame(
        [((1,), at(9), None, 0), ((1,), at(11), None, 0), ((1,), at(10), at(10), 1), ((2,), at(12), None, 0)],
        "_u struct<k: long>, session_start timestamp_ntz, cut timestamp_ntz, batch_id int")
    current = streaming.number_sessions(streaming.current_sessions(stored))
    assert current._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {(r["_u"].k, r.session_no, r.session_start) for r in current.collect()} == {
        (1, 1, at(9)), (1, 2, at(10)), (2, 1, at(12))}
