"""Zone-less timestamps: no value may change with the session time zone."""

from __future__ import annotations

import pytest

from starmart.plans import analytics
from starmart.streaming import jobs as streaming
from tests.conftest import rows_of, same_rows, sf

QUERIES = {
    "ratings_by_weekday_hour": analytics.q_ratings_by_weekday_hour,
    "user_sessions": analytics.q_user_sessions,
    "movie_daily_trend": analytics.q_movie_daily_trend,
    "streaming_hourly_counts": streaming.q_streaming_hourly_counts,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_same_rows_in_any_session_zone(spark, name):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of(QUERIES[name](spark, sf("sf0.001")))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        local = rows_of(QUERIES[name](spark, sf("sf0.001")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert same_rows(utc, local)
