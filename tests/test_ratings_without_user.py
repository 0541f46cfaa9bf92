"""Ratings without a user count as those of one unnamed user."""

from __future__ import annotations

import math

import pytest
from starmart.plans.analytics import user_genre_affinity
from starmart.sources.staging import STAGING_SCHEMAS, Staging


@pytest.fixture(scope="module")
def staging(spark):
    rows = {"movies": [(m, f"Movie {m}", "1999") for m in (1, 2)], "genres": [(1, "Drama")],
            "genres_movies": [(1, 1, 1)],
            "ratings": [(10 * u + m, u or None, m, 1 + (u + m) % 5, None) for u in range(6) for m in (1, 2)]}
    return Staging(**{name: spark.createDataFrame(rows.get(name, []), schema)
                      for name, schema in STAGING_SCHEMAS.items()})


def test_genre_shares_include_them(staging):
    shares = {r.user_id: r.share for r in user_genre_affinity(staging).collect()}
    assert shares == {u or None: 0.5 for u in range(6)}
