"""Operators checked against brute force: dense keys, top-k, sessions, pairs, components."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.graph import bipartite_components
from starmart.operators.keys import assign_dense_keys
from starmart.operators.pairs import verified_overlaps
from starmart.operators.quality import column_profile
from starmart.operators.sessions import session_summary, sessionize
from starmart.operators.topk import top_k_per_group
from starmart.sources.staging import Staging


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_dense_keys_match_sorted_order(spark, partitions):
    rnd = random.Random(partitions)
    # Made-up members sharing prefixes, with one null, in any partitioning.
    values = list({"".join(rnd.choice("aaab#é ") for _ in range(rnd.randint(0, 6)))
                   for _ in range(500)}) + [None]
    df = spark.createDataFrame([(v,) for v in values], "m string").repartition(partitions)
    got = {r.m: r.k for r in assign_dense_keys(df, "m", "k").collect()}
    ordered = sorted((v for v in values if v is not None), key=lambda s: s.encode("utf-8"))
    want = {v: i + 1 for i, v in enumerate(ordered)}
    want[None] = len(ordered) + 1
    assert got == want


def test_top_k_per_group_matches_sorting(spark):
    rnd = random.Random(1)
    rows = [(g, i, rnd.randint(0, 5)) for g in range(4) for i in range(300 if g == 0 else 20)]
    df = spark.createDataFrame(rows, "g int, item int, score int")
    got = {(r.g, r.rank): r.item for r in top_k_per_group(
        df, ["g"], [F.col("score").desc(), F.col("item")], 5, salt_by="item").collect()}
    want = {}
    for g in range(4):
        best = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        want.update({(g, k + 1): r[1] for k, r in enumerate(best)})
    assert got == want


def test_sessionize_matches_sequential_scan(spark):
    rnd = random.Random(7)
    base = dt.datetime(2001, 1, 1)
    rows, i = [], 0
    for user in [1, 2, None]:
        t = base
        for _ in range(400 if user == 1 else 50):
            t += dt.timedelta(seconds=rnd.choice([0, 60, 1799, 1800, 1801, 7200, 90000]))
            i += 1
            rows.append((i, user, t))
    df = spark.createDataFrame(rows, "id long, user_id long, rated_at timestamp_ntz")
    got = {r.id: r.session_no for r in sessionize(df, "user_id", "rated_at", "id").collect()}
    want = {}
    by_user = defaultdict(list)
    for r in rows:
        by_user[r[1]].append(r)
    for user, rs in by_user.items():
        rs.sort(key=lambda r: (r[2], r[0]))
        n, prev = 0, None
        for r in rs:
            if prev is None or (r[2] - prev).total_seconds() > 1800:
                n += 1
            want[r[0]] = n
            prev = r[2]
    assert got == want


def test_sessions_are_summed_up_without_moving_every_row(spark):
    """Distinct items travel as one set per session and task; a missing item is not counted."""
    rows = [(1, 1, dt.datetime(2001, 1, 1), m) for m in (5, 5, 6, None)]
    df = spark.createDataFrame(rows, "user_id long, session_no int, rated_at timestamp_ntz, movie_id long")
    summary = session_summary(df, "user_id", "rated_at", "movie_id")
    assert summary._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [(r.ratings, r.distinct_movies) for r in summary.collect()] == [(4, 2)]



def test_overlap_pairs_match_brute_force(spark):
    rnd = random.Random(3)
    members = {(f"t{rnd.randint(0, 30)}", rnd.choice([0] * 40 + list(range(60))))
               for _ in range(900)}
    df = spark.createDataFrame(sorted(members), "tag string, movie long")
    got = {(r.item_a, r.item_b): r.common
           for r in verified_overlaps(df, "tag", "movie", 3).collect()}
    assert got == {(r.item_a, r.item_b): r.common
                   for r in verified_overlaps(df, "tag", "movie", 3, block_items=4).collect()}
    sets = defaultdict(set)
    for t, m in members:
        sets[t].add(m)
    want = {}
    for a, b in combinations(sorted(sets), 2):
        c = len(sets[a] & sets[b])
        if c >= 3:
            want[(a, b)] = c
    assert got == want


def test_bipartite_components_on_a_chain(spark):
    # A path u5-m1-u4-m2-u3-m3-u2-m4-u1 needs several rounds to carry label 1 across.
    edges = [(5, 1), (4, 1), (4, 2), (3, 2), (3, 3), (2, 3), (2, 4), (1, 4), (9, 9)]
    df = spark.createDataFrame(edges, T.StructType([T.StructField("u", T.LongType()),
                                                    T.StructField("m", T.LongType())]))
    left, right = bipartite_components(df, "u", "m")
    assert {r.u: r.label for r in left.collect()} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 9: 9}
    assert {r.m: r.label for r in right.collect()} == {1: 1, 2: 1, 3: 1, 4: 1, 9: 9}


@pytest.mark.parametrize("partitions", [1, 5])
def test_bucketed_dense_keys_match_sorted_order(spark, partitions):
    from starmart.operators.keys import assign_dense_keys_by_bucket
    rnd = random.Random(partitions)
    values = list({rnd.randint(0, 86_400 * 1_000_000 - 1) // rnd.choice([1, 1_000_000])
                   * rnd.choice([1, 1_000_000]) % (86_400 * 1_000_000) for _ in range(3000)})
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "m long").repartition(partitions)
    got = {r.m: r.k for r in assign_dense_keys_by_bucket(
        df, "m", "k", F.floor(F.col("m") / 1_000_000)).collect()}
    want = {v: i + 1 for i, v in enumerate(sorted(values))}
    want[None] = len(values) + 1
    assert got == want


def plan_steps(df):
    """Names of the physical steps, the last one first."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.strip(" :+-*()0123456789").split("(")[0].split(" ")[0] for line in plan.splitlines()]


def test_ratings_are_shuffled_before_copies_are_looked_for(spark, data_dir):
    distinct = Staging.read(spark, f"{data_dir}/sf0.001").distinct_ratings
    steps = plan_steps(distinct)
    assert "Exchange" in steps
    after_exchange = steps[len(steps) - 1 - steps[::-1].index("Exchange"):]
    assert not any("Aggregate" in s for s in after_exchange)


def test_profile_holds_one_column_at_a_time(spark):
    rows = spark.createDataFrame([(1, "a"), (1, None), (2, "a"), (None, None)], "n long, s string")
    profile = column_profile(rows, "t")
    assert "Expand" not in plan_steps(profile)
    assert {tuple(r) for r in profile.collect()} == {("t", "n", 4, 1, 2), ("t", "s", 4, 2, 1)}
