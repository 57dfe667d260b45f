"""Url verdicts by rule and by host."""

import pytest

from fitspark.llm import host_reputation as reputation


def test_parts_and_rules(spark):
    cases = {
        "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "x://notexample.com/de/1": ("notexample.com", "/de/1", None, None),
        "x://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
        "x://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "x://b.net": ("b.net", "", None, None),
        "x://b.net?a=http://c.org/": ("b.net", "", None, None),
        "x://b.com/a\nb://c": ("b.com", "/a\nb://c", None, None),
        "no scheme.net/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    for r in reputation.with_rule(reputation.with_host(pages)).collect():
        assert (r.host, r.path, r.rule, r.ruled) == cases[r.url], r.url


def test_hosts_shrink_towards_their_domain(spark):
    outcomes = (
        [("a.bad.com", 1)] * 40 + [("b.bad.com", 1)] * 40 + [("good.com", 0)] * 300
        + [("mixed.co.uk", 0), ("mixed.co.uk", 1)] * 30
    )
    hosts = ["a.bad.com", "new.bad.com", "good.com", "new.com", "mixed.co.uk", "x.org", ""]
    found = reputation.host_reputation(
        spark.createDataFrame(outcomes, "host string, bad int"),
        spark.createDataFrame([(h,) for h in hosts], "host string"),
    )
    mean = {r.host: r["mean"] for r in found.collect()}
    assert set(mean) == set(hosts)
    assert mean["a.bad.com"] > mean["new.bad.com"] > mean["new.com"] > mean["good.com"]
    assert mean["mixed.co.uk"] == pytest.approx(0.5, abs=0.05)


def test_verdicts(spark):
    urls = ["x://a.com/1", "x://b.com/1", "x://a.net/", None, "x://a.com/1"]
    pages = spark.createDataFrame([(i, u, 5) for i, u in enumerate(urls)], "page_id int, url string, bad int")
    outcomes = spark.createDataFrame([("a.com", 1)] * 50 + [("b.com", 0)] * 50, "host string, bad int")
    got = {r.page_id: r.verdict for r in reputation.judge_urls(pages, outcomes).collect()}
    assert got == {0: "block", 1: "allow", 2: "block", 3: "allow", 4: "block"}
    none = reputation.judge_urls(pages, outcomes.limit(0)).collect()
    assert {r.page_id: r.verdict for r in none}[0] == "allow"
    assert reputation.judge_urls(pages.limit(0), outcomes).count() == 0
