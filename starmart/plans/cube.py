"""The drill-down table of the dashboard: ratings by every combination of attributes, with all subtotals.

Distinct raters can't be added up over groups in general, but they can be once each rater is a single row.  The fact
is therefore summed per user, year and half day first.  Those rows are summed again for each choice of the two time
attributes, which leaves one row per user and time value: a rater to count.  All other attributes belong to the
user, so every further subtotal is a plain sum over these rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import half_day
from starmart.plans.reports import FACT_ROWS_SQL, user_totals
from starmart.plans.star import dim_users
from starmart.sources.staging import Staging

TIME_ATTRIBUTES = ["year", "ampm"]
USER_ATTRIBUTES = ["gender", "age_group", "occupation"]
SUMS = ["_n", "_rated", "_sum"]


def with_subtotals(rows: DataFrame, attributes: list[str], chosen: str) -> DataFrame:
    """Each row once per subset of ``attributes``, with the others null; ``chosen`` is the subset as a bit mask."""
    subsets = rows.withColumn(chosen, F.explode(F.sequence(F.lit(0), F.lit(2 ** len(attributes) - 1))))
    return subsets.select(*[c for c in rows.columns if c not in attributes], chosen, *[
        F.when(F.col(chosen).bitwiseAND(1 << i) != 0, F.col(a)).alias(a) for i, a in enumerate(attributes)])


def ratings_cube(st: Staging) -> DataFrame:
    """Fact rows, distinct raters and mean rating for each subset of year, half day, gender, age band, occupation.

    ``grouped_by`` names the subset; attributes outside it are null.  A null gender is a value of its own, told from
    a subtotal by ``grouped_by``.
    """
    moment = F.struct(F.year("rated_at").cast("int").alias("year"), half_day(F.hour("rated_at")).alias("ampm"))
    per_user = user_totals(st, moment, "moment").select("user_id", "moment.*", *SUMS)
    raters = (with_subtotals(per_user, TIME_ATTRIBUTES, "_time").groupBy("user_id", "_time", *TIME_ATTRIBUTES)
              .agg(*[F.sum(c).alias(c) for c in SUMS]))
    described = raters.join(dim_users(st).withColumnRenamed("dim_userid", "user_id"), "user_id")
    # Users alike in all attributes are one row from here on.
    alike = (described.groupBy("_time", *TIME_ATTRIBUTES, *USER_ATTRIBUTES)
             .agg(F.count("*").alias("_raters"), *[F.sum(c).alias(c) for c in SUMS]))
    keys = ["_time", "_user", *TIME_ATTRIBUTES, *USER_ATTRIBUTES]
    names = [F.when(F.col(chosen).bitwiseAND(1 << i) != 0, F.lit(a))
             for chosen, attributes in (("_time", TIME_ATTRIBUTES), ("_user", USER_ATTRIBUTES))
             for i, a in enumerate(attributes)]
    return (with_subtotals(alike, USER_ATTRIBUTES, "_user").groupBy(*keys)
            .agg(F.sum("_n").alias("ratings"), F.sum("_raters").alias("raters"),
                 (F.sum("_sum") / F.sum("_rated")).alias("avg_rating"))
            .select(F.concat_ws(",", *names).alias("grouped_by"), *TIME_ATTRIBUTES, *USER_ATTRIBUTES,
                    "ratings", "raters", "avg_rating"))


def q_ratings_cube(spark: SparkSession, root: str) -> DataFrame:
    return ratings_cube(Staging.read(spark, root))


# ------------------------------------------------------------ reference SQL

RATINGS_CUBE_SQL = FACT_ROWS_SQL + """
SELECT concat_ws(',', if(grouping(year) = 0, 'year', NULL), if(grouping(ampm) = 0, 'ampm', NULL),
         if(grouping(gender) = 0, 'gender', NULL), if(grouping(age_group) = 0, 'age_group', NULL),
         if(grouping(occupation) = 0, 'occupation', NULL)) AS grouped_by,
       year, ampm, gender, age_group, occupation, count(*)::BIGINT AS ratings,
       count(DISTINCT user_id)::BIGINT AS raters, avg(rating)::DOUBLE AS avg_rating
FROM (SELECT *, year(rated_at)::INTEGER AS year, if(hour(rated_at) < 12, 'AM', 'PM') AS ampm FROM fk)
GROUP BY CUBE (year, ampm, gender, age_group, occupation)
"""
