"""A hand-built staging set with nulls, orphans, ties, noon and year edges.

Expected rows are derived by hand from the warehouse rules (see the
docstring of starmart.plans.star): genre and tag minima by code point, a
rating kept only with a time, a known user and a known movie, statistics
over all distinct ratings, halves rounded up.
"""

from __future__ import annotations

import datetime as dt

import pytest

from starmart.plans import reports
from starmart.sources.staging import STAGING_SCHEMAS, Staging
from tests.conftest import rows_of

D = dt.datetime


def ts(s):
    return None if s is None else D.fromisoformat(s)


@pytest.fixture(scope="module")
def st(spark):
    data = {
        "age_group": [(18, "18-24"), (25, "25-34")],
        "occupations": [(0, "Others/Not Specified"), (13, "None")],
        "genres": [(1, "Drama"), (2, "Comedy"), (3, "Action")],
        "movies": [(1, "Alpha, The", "1995"), (2, 'Beta "B"', "1999"), (3, "Gamma", "2000")],
        "genres_movies": [(1, 1, 1), (2, 1, 2), (3, 1, 1), (4, 2, 3)],
        "users": [(1, 18, "F", "00501", 13), (2, 25, "M", "94110-1234", 0),
                  (3, 27, "M", "10001", 0)],
        "tags": [(1, 1, 1, "witty", ts("2000-01-01 00:00:00")),
                 (2, 2, 1, "Zany", ts("2000-06-01 00:00:00")),
                 (3, 2, 1, "witty", ts("2000-07-01 00:00:00")),
                 (4, 1, 2, "witty", ts("1999-12-31 00:00:00")),
                 (5, 1, 3, None, ts("2000-02-01 00:00:00"))],
        "ratings": [(1, 1, 1, 5, ts("2000-01-02 00:00:00")),
                    (2, 2, 1, 4, ts("2000-01-02 12:00:00")),
                    (3, 3, 1, 1, ts("2000-01-03 11:59:59")),
                    (4, 1, 2, 3, ts("2001-12-31 12:00:00")),
                    (5, 2, 3, None, ts("2001-12-31 23:59:59")),
                    (6, 1, 3, 2, None),
                    (7, 2, 99, 5, ts("2000-01-02 00:00:00")),
                    (7, 2, 99, 5, ts("2000-01-02 00:00:00"))],  # a re-delivered copy
    }
    return Staging(**{n: spark.createDataFrame(rows, STAGING_SCHEMAS[n])
                      for n, rows in data.items()})


def test_reports(st):
    assert rows_of(reports.ratings_by_half_day_gender(st)) == [
        ("AM", "F", 1), ("PM", "F", 1), ("PM", "M", 2)]
    assert rows_of(reports.ratings_by_age_occupation(st)) == [
        ("18-24", "None", 2, 4.0), ("25-34", "Others/Not Specified", 2, 4.0)]
    assert rows_of(reports.ratings_by_year(st)) == [(2000, 2, 4.5), (2001, 2, 3.0)]
    assert rows_of(reports.avg_rating_by_year(st)) == [(2000, 4.5), (2001, 3.0)]
    assert rows_of(reports.rating_histogram_by_occupation(st)) == [
        ("None", 3, 1, 3.0), ("None", 5, 1, 5.0), ("Others/Not Specified", 4, 1, 4.0),
        ("Others/Not Specified", None, 1, None)]


def test_time_of_day_ignores_session_zone(spark):
    """A wall-clock time inside a daylight-saving gap keeps its value in any session zone."""
    from pyspark.sql import functions as F
    from starmart.functions.calendar import time_of_day_micros
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT TIMESTAMP_NTZ'2000-04-02 02:30:00.25' AS t")
        assert df.select(time_of_day_micros(F.col("t"))).first()[0] == 9_000_250_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
