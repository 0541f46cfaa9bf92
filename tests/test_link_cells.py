"""Sums over links that are packed into cells."""

from __future__ import annotations

from starmart.operators.cells import LinkCells


def test_totals_and_given_offsets_match_plain_sums(spark):
    # Ids made up for the test: a missing one, ids beyond the range of doubles, repeated links.
    big = 2 ** 60 + 1
    links = [(u, m, (u or 0) % 5 + (m or 0) % 3 + 1) for u in (None, 1, 2, big, big + 1) for m in (None, 7, 8, 9)
             if (u, m) != (1, 8)] + [(2, 7, 5), (2, 7, 1)]
    cells = LinkCells(spark.createDataFrame(links, "u long, m long, r int"), "u", "m", "r")
    offsets = {None: 0.5, 7: 1.0, 8: -2.0, 9: 0.25}
    plain = {r.u: (r.n, r.total) for r in cells.totals("a").collect()}
    lessened = cells.totals("a", spark.createDataFrame(list(offsets.items()), "m long, offset double"))
    plan = lessened._jdf.queryExecution().executedPlan().toString()
    got = {r.u: (r.n, r.total) for r in lessened.collect()}
    cells.close()
    users = {u for u, _, _ in links}
    assert plain == {u: (sum(x == u for x, _, _ in links), sum(r for x, _, r in links if x == u)) for u in users}
    assert got == {u: (plain[u][0], plain[u][1] - sum(offsets[m] for x, m, _ in links if x == u)) for u in users}
    # The stored cells stay where they are: above them, only the sums are exchanged.
    assert plan.split("InMemoryRelation")[0].count("Exchange") == 1
