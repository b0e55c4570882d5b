"""Filtering addresses by rules and aliases. All addresses are made up for the test."""

import pytest

from corate.llm import url_filter

PAGES = "page_id bigint, url string, html string, verdict string, host string"


def judged(spark, urls, links=(), rules=url_filter.RULES, html=lambda i: None):
    pages = spark.createDataFrame([(i, u, html(i), "x", "y") for i, u in enumerate(urls)], PAGES)
    links = spark.createDataFrame(list(links), "a string, b string").unionByName(url_filter.page_links(pages))
    rows = url_filter.judge_urls(pages, links, rules).collect()
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}


def test_longest_rule_wins(spark):
    cases = {
        "http://A.Example.ORG/es/1?q#f": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://com/de/://": ("com", "/de/://", "com/de/", "block"),
        "http://a.com/De/": ("a.com", "/De/", None, "allow"),
        "http://org?/es/": ("org", "", None, "allow"),
        "www.example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    got = judged(spark, [*cases, *cases])
    assert [got[i] for i in range(2 * len(cases))] == [*cases.values()] * 2


def test_aliases_share_a_block_but_an_allowed_address_stays_open(spark):
    urls = ["http://a.net/1#top", "http://b.net/2", "http://c.org/ok", "http://d.com/de/x", "http://e.net/", "http://f.net/"]
    links = [("http://a.net/1", "http://b.net/2"), ("http://b.net/2", "http://c.org/ok"), ("http://gone.net/", "http://c.org/ok"),
             ("http://gone.net/", "http://d.com/de/x"), ("http://e.net/", "http://e.net/"), ("http://f.net/", None), (None, None)]
    got = judged(spark, urls, links)
    assert [got[i][3] for i in range(6)] == ["block", "block", "allow", "block", "allow", "allow"]


def test_links_come_from_html(spark):
    urls = ["http://a.net/x", "http://a.net/y", "http://a.net/z", "http://a.net/bad?a=1&b=2"]
    html = ["<LINK href='/bad?a=1&amp;b=2' rel=canonical>", '<meta content="0; url=http://a.net/x" http-equiv="refresh">', "<a href='/bad'>", None]
    got = judged(spark, urls, rules=[("block", "a.net", "/bad")], html=lambda i: html[i])
    assert [got[i][3] for i in range(4)] == ["block", "block", "allow", "block"]


@pytest.mark.parametrize("rules", [url_filter.RULES, []])
def test_nothing_to_judge(spark, rules):
    assert judged(spark, [], rules=rules) == {}
    assert judged(spark, ["http://a.net/"], rules=rules) == {0: ("a.net", "/", None, "allow")}
