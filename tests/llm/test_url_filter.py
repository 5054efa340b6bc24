"""Url decisions on a few made-up pages."""

from __future__ import annotations

from pyspark.sql import functions as F

from hourcast.llm.url_filter import SITE_RULES, Rule, _absolute, judge_urls

RULES = (Rule("block", "bad.test", "/"), Rule("allow", "bad.test", "/ok"), Rule("allow", "good.test", "/"))


def judge(spark, rows, rules):
    pages = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "page_id long, url string, html string, verdict string")
    return {r.page_id: r for r in judge_urls(pages, rules).collect()}


def canonical(url):
    return f'<html><head><link rel="canonical" href="{url}"></head></html>'


def test_longest_rule_wins(spark):
    urls = ["http://a.example.org/es/1", "http://EXAMPLE.org/en/12", "https://example.org/en/2", "x://b.com/fr/", "x://b.com/de/1?q", "x://notcom/de/"]
    got = judge(spark, [(u, None) for u in urls], SITE_RULES)
    assert [got[i].rule for i in range(6)] == ["example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", None]
    assert [got[i].verdict for i in range(6)] == ["block", "block", "allow", "allow", "block", "allow"]


def test_aliases_share_a_block(spark):
    rows = [
        ("http://www.mirror.test/a/", canonical("https://bad.test/a")),
        ("https://mirror.test/a?utm_source=x", None),  # redirects to the address of the first page
        ("https://two.test/b", canonical("https://bad.test/b")),
        ("https://three.test/b", canonical("https://two.test/b")),
        ("https://good.test/b", canonical("https://three.test/b")),  # an explicit allow frees its aliases
        ("https://bad.test/ok/1", None),
        ("https://other.test/", None),
    ]
    got = judge(spark, rows, RULES)
    assert [got[i].verdict for i in range(7)] == ["block", "block", "allow", "allow", "allow", "allow", "allow"]


def test_decisions_need_no_python_on_executors(spark):
    pages = spark.createDataFrame([(1, "http://www.a.test/", None)], "page_id long, url string, html string")
    judged = judge_urls(pages, RULES)
    assert [r.verdict for r in judged.collect()] == ["allow"]
    assert "Arrow" not in judged._jdf.queryExecution().toString()


def test_odd_urls(spark):
    got = judge(spark, [(None, None), ("no scheme", ""), ("http://", None), ("http://H.test?q", None), ("http://H.test?q", None)], RULES)
    assert [(got[i].host, got[i].path, got[i].verdict) for i in range(5)] == [("", "", "allow")] * 3 + [("h.test", "", "allow")] * 2


def test_relative_links(spark):
    links = {
        "//other.test/x": "https://other.test/x",
        "/top": "https://a.test/top",
        "next?p=2": "https://a.test/b/c/next?p=2",
        "../../up": "https://a.test/up",
        "./../../../../far": "https://a.test/far",
        "?p=3": "https://a.test/b/c/d?p=3",
        "http://full.test/": "http://full.test/",
        "mailto:me@a.test": None,
        "": None,
    }
    rows = spark.createDataFrame([(x, "https://a.test/b/c/d?q=1/2") for x in links], "link string, url string")
    assert {r.link: r.to for r in rows.select("link", _absolute(F.col("link"), F.col("url")).alias("to")).collect()} == links
    bare = rows.limit(1).select(_absolute(F.lit("x"), F.lit("https://a.test")).alias("to"))
    assert bare.first().to == "https://a.test/x"
