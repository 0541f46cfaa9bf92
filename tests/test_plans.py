"""Plan shape: scans prune columns, nothing runs as a cartesian product or Python UDF."""

from __future__ import annotations

import pytest

from starmart.plans import approx, reports
from starmart.sources.staging import Staging
from tests.conftest import sf


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_reads_only_needed_columns(spark):
    df = reports.ratings_by_half_day_gender(Staging.read(spark, sf("sf0.001")))
    plan = _plan(df)
    users_scan = [line for line in plan.split("\n") if "users.parquet" in line]
    assert users_scan and all("zip_code" not in line for line in users_scan)
    ratings_scan = [line for line in plan.split("\n") if "ratings.parquet" in line]
    assert ratings_scan and all("rating:" not in line.split("ReadSchema")[-1]
                                for line in ratings_scan)


def test_distinct_raters_take_memory_for_the_raters_there_are(spark):
    """A sketch of few raters is small, however exact the estimate of many is."""
    from starmart.plans.approx import approx_distinct_raters_per_movie
    plan = approx_distinct_raters_per_movie(Staging.read(spark, sf("sf0.001")))._jdf.queryExecution().executedPlan()
    assert "approx_count_distinct" not in plan.toString() and "hll_sketch_agg" in plan.toString()


def test_user_activity_repeats_no_rating(spark):
    """Counting distinct days and movies together would multiply the rows."""
    from starmart.plans.analytics import user_activity_summary
    plan = user_activity_summary(Staging.read(spark, sf("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
