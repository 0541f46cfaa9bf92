"""Measure expressions shared by the star builders and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_mean(total, n, places: int = 2) -> Column:
    """Mean ``total / n`` rounded to ``places`` decimals, halves up; null when n is 0.

    Computed in exact integer arithmetic (values are non-negative), so a mean
    of 201/200 gives 1.01 whatever the binary form of 1.005 is.
    """
    total, n = _col(total).cast("long"), _col(n).cast("long")
    scale = 10 ** places
    a = total * (2 * scale) + n
    b = n * 2
    quotient = (a - F.pmod(a, b)) / b
    return F.when(n > 0, quotient / F.lit(float(scale))).cast("double")


def recommend_flag(rating, at_least: int = 4) -> Column:
    """'Yes' when the rating is at least ``at_least``, else 'No' (also for null)."""
    return F.when(_col(rating) >= at_least, F.lit("Yes")).otherwise(F.lit("No"))


def sorted_distinct_list(c) -> Column:
    """Aggregate: distinct non-null values sorted by code point, as an array."""
    return F.array_sort(F.collect_set(_col(c)))


def joined_list(arr, sep: str = ", ") -> Column:
    """Join a sorted list with ``sep``; null when the list is null or empty."""
    arr = _col(arr)
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def first_of(arr) -> Column:
    """First element of a sorted list (its minimum); null when empty."""
    return F.try_element_at(_col(arr), F.lit(1))
