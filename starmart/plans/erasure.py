"""Erase users who ask for it: from the stored staging tables, their history and every star built from them.

Ratings and tags shape figures of other rows: movie means, first tags, the keys of dates, times and tags.  After the
staging tables were stored without these users, the star is therefore built anew and published as a whole.  Only
then are the earlier table sets, which readers could still use, replaced by empty ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.history import scd2_users
from starmart.plans.jobs import REPORT_SET, STAR_SET, dashboard_publish
from starmart.plans.star import Star, build_star
from starmart.session import scratch_path
from starmart.sources.staging import STAGING_TABLES, Staging, read_table
from starmart.sources.warehouse import Warehouse

STAGING_SET = "staging"

#: The column by which each stored table names a user.
USER_COLUMNS = {"users": "id", "ratings": "user_id", "tags": "user_id", "user_history": "id"}
STORED_TABLES = [*STAGING_TABLES, "user_history"]


def store_staging(st: Staging, history: DataFrame, warehouse: Warehouse, version: str) -> None:
    """Keep the staging tables and the type 2 history of users in the warehouse, as one set."""
    warehouse.publish_set(STAGING_SET, version, {**{t: st.table(t) for t in STAGING_TABLES}, "user_history": history})


def erase_users(warehouse: Warehouse, user_ids: list[int]) -> DataFrame:
    """Remove all rows of the users and restate the star; returns the restated fact.

    Rows without a user stay.  Ids that no table holds, or not any more, change nothing.  A run that stopped at any
    step is completed by running it again: the star carries the version of the staging tables it was built from.
    """
    spark = warehouse.spark
    tables = {t: warehouse.read_current(STAGING_SET, t) for t in STORED_TABLES}
    theirs = {t: F.coalesce(F.col(c).isin(user_ids), F.lit(False)) for t, c in USER_COLUMNS.items()}
    if any(not tables[t].where(of_user).isEmpty() for t, of_user in theirs.items()):
        left = {t: df.where(~theirs[t]) if t in theirs else df for t, df in tables.items()}
        # The sequence number makes the version a new one, without naming whom it leaves out.
        number = warehouse.published(STAGING_SET)[-1][0] + 1
        warehouse.publish_set(STAGING_SET, f"restated{number}", left)
    version = warehouse.current_version(STAGING_SET)
    if warehouse.current_version(STAR_SET) != version:
        scratch = scratch_path(spark, "star-build")
        stored = Staging(**{t: warehouse.read_current(STAGING_SET, t) for t in STAGING_TABLES})
        warehouse.publish_set(STAR_SET, version, build_star(stored, scratch).tables())
        warehouse.fs.delete(scratch)  # the copies written by this run
    if warehouse.published(REPORT_SET) and not warehouse.current_version(REPORT_SET).startswith(version):
        dashboard_publish(spark, warehouse.root, None)
    warehouse.empty_superseded(STAGING_SET, STORED_TABLES)
    warehouse.empty_superseded(STAR_SET, Star.TABLES)
    return warehouse.read_current(STAR_SET, "fact_ratings")


def q_user_erasure(spark: SparkSession, root: str) -> DataFrame:
    """The ratings fact after three users asked to be forgotten."""
    warehouse = Warehouse(spark, scratch_path(spark, "erasure"))
    store_staging(Staging.read(spark, root), scd2_users(read_table(spark, root, "user_snapshots")), warehouse, "loaded")
    return erase_users(warehouse, [3, 17, 42])


# ------------------------------------------------------------ reference SQL

def without_users_sql(statement: str, user_ids: list[int]) -> str:
    """``statement`` over staging tables that never held the users' rows."""
    ids = ", ".join(map(str, user_ids))
    views = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE {c} IS NULL OR {c} NOT IN ({ids}))"
                      for t, c in USER_COLUMNS.items() if t != "user_history")
    return f"WITH {views} SELECT * FROM ({statement})"
