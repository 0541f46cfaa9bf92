"""Ratings for outsiders: raters' demographics, coarsened until enough people share every published profile."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import assign_dense_keys
from starmart.plans.star import dim_users
from starmart.session import scratch_path
from starmart.sources.staging import Staging
from starmart.sources.warehouse import Warehouse

PROFILE = ["age_group", "gender", "zip_code", "occupation"]


def shown(level: int) -> list[Column]:
    """The profile as a level of detail shows it; what it leaves out is null."""
    zip_code = {1: F.col("zip_code"), 2: F.substring("zip_code", 1, 3), 3: F.substring("zip_code", 1, 3)}
    hidden = F.lit(None).cast("string")
    return [F.col("age_group"), F.col("gender"), zip_code.get(level, hidden).alias("zip_code"),
            (F.col("occupation") if level <= 2 else hidden).alias("occupation")]


def released_users(st: Staging, warehouse: Warehouse, least: int = 5) -> DataFrame:
    """user_id, level and profile of each user who shares a profile with ``least`` - 1 others at the first such level.

    Each level's users are stored before the next level is tried on those left.
    """
    left = dim_users(st).withColumn("zip_code", F.regexp_replace("zip_code", r"\A\s+|\s+\z", ""))
    found = None
    for level in range(1, 5):
        # A struct is a key that plain equality also matches where its fields are null.
        keyed = left.withColumn("shown", F.struct(*shown(level)))
        common = keyed.groupBy("shown").count().where(F.col("count") >= least).select("shown", F.lit(True).alias("_ok"))
        warehouse.write(f"level{level}", keyed.join(common, "shown", "left"))
        judged = warehouse.read(f"level{level}")
        part = judged.where("_ok").select(F.col("dim_userid").alias("user_id"), F.lit(level).alias("level"), "shown.*")
        found = part if found is None else found.unionByName(part)
        left = judged.where("_ok is null").drop("shown", "_ok")
    return found


def anonymous_release(st: Staging, warehouse: Warehouse, least: int = 5) -> DataFrame:
    """Store the release and return its groups: level, profile, users and distinct ratings.

    ``users`` has a new number and the published profile of each released user, ``ratings`` their ratings under that
    number, without the original ids.  The numbers follow a hash with a secret that is forgotten after the run.
    Users whom no level hides among enough others are in neither table, and steps that hold ids stay outside.
    """
    spark = warehouse.spark
    work = Warehouse(spark, scratch_path(spark, "release-steps"))
    secret = secrets.token_hex(32)
    hashed = released_users(st, work, least).withColumn("_hash", F.sha2(F.concat_ws(":", F.lit(secret), "user_id"), 256))
    work.write("numbered", assign_dense_keys(hashed, "_hash", "number", work.path("numbers")).drop("_hash"))
    users = work.read("numbered")
    warehouse.write("users", users.select("number", "level", *PROFILE))
    warehouse.write("ratings", st.distinct_ratings.join(users.select("user_id", "number"), "user_id")
                    .select("number", "movie_id", "rating", "rated_at"))
    work.fs.delete(work.root)  # written by this run
    per_user = warehouse.read("ratings").groupBy("number").agg(F.count("*").alias("ratings"))
    return (warehouse.read("users").join(per_user, "number", "left").groupBy("level", *PROFILE)
            .agg(F.count("*").alias("users"), F.coalesce(F.sum("ratings"), F.lit(0)).alias("ratings")))


def q_anonymous_release(spark: SparkSession, root: str) -> DataFrame:
    return anonymous_release(Staging.read(spark, root), Warehouse(spark, scratch_path(spark, "release")))
