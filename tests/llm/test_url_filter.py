from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starmart.llm.url_filter import RULES, judge_addresses, q_address_verdicts
from tests.conftest import sf


def plain(url):
    head, found, rest = (url or "").partition("://")
    if not found:
        return "", "", None
    end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, tail = rest[:end].encode().lower().decode(), rest[end:]
    path = tail[:min([tail.find(c) for c in "?#" if c in tail] or [len(tail)])]
    fits = [r for r, _ in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
            and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_rules_match_plain_reading(spark):
    urls = [None, "", "no address", "http://A.Example.ORG/es/x", "http://org/", "http://org", "http://xorg/",
            "http://example.org/en/1?x=/es/", "ftp://example.org?q=://b.com/de/", "http://a.com/fr/#top\n",
            "http://É.com/de/", "http://b.com/de", "x://y://a.com/fr/", "http://example.org\n/es/", "://com/fr/",
            "http://c.net/" + "a1/" * 5000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    got = {r.page_id: r for r in judge_addresses(pages).collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in got.items()} == {i: plain(u) for i, u in enumerate(urls)}
    verdicts = dict(RULES)
    assert all(r.verdict == verdicts[r.rule] for r in got.values() if r.rule)
    assert {r.verdict for r in got.values()} <= {"allow", "block"}


def test_trees_learn_the_form_of_blocked_addresses(spark):
    rng = random.Random(10)
    rows, truth = [], {}
    for i in range(1200):
        spam = rng.random() < 0.5
        tail = "".join(rng.choice("0123456789") for _ in range(25)) if spam else "news/today/story"
        labelled = i < 800
        rows.append((i, f"http://a.{('bad' if spam else 'good') if labelled else 'new'}/{tail}"))
        if not labelled:
            truth[i] = "block" if spam else "allow"
    pages = spark.createDataFrame(rows, "page_id long, url string")
    rules = (("bad/", "block"), ("good/", "allow"))
    got = {r.page_id: r.verdict for r in judge_addresses(pages, rules).where("rule is null").collect()}
    assert got.keys() == truth.keys() and sum(got[i] == v for i, v in truth.items()) > 0.95 * len(truth)


@pytest.mark.parametrize("rules, verdict", [((("org/", "block"),), "block"), ((("nowhere/", "block"),), "allow")])
def test_one_kind_of_label_or_none(spark, rules, verdict):
    pages = spark.createDataFrame([(1, "http://a.org/"), (2, "http://b.net/"), (None, None)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_addresses(pages, rules).collect()}
    assert got[2] == verdict and len(got) == 3


def test_every_page_and_empty_table(spark):
    assert q_address_verdicts(spark, sf("sf0.01")).where("verdict is not null").count() == 250
    assert judge_addresses(spark.createDataFrame([], "page_id long, url string")).count() == 0
