"""URL rules against a plain regular-expression search over made-up addresses."""

import re

import pytest

from ratelake.llm import url_rules

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("Example.com", "/de/", "block"), ("org", "/fr/", "allow"),
         ("", "/ads", "block"), ("shop*.com", "", "block"), ("a.b", "/x*y", "block"), ("a.b", "/x*y", "allow"), ("net", "/", "block")]
URLS = ["http://example.net/en/1", "https://EXAMPLE.net/EN/1", "http://net/", "http://net", "http://internet/", "http://a.net?x=/",
        "http://www.example.com/de/?q", "http://notexample.com/de/", "http://example.org/fr/#de", "http://x.org/ads/1", "http://x.org/adserver",
        "http://x.org/en/ads", "http://shop24.com/", "http://my.shop.com#a", "http://shop24.com.au/", "http://a.b/x/1/y", "http://a.b/xy",
        "http://a.b:80/xy", "no address", "", None, "x://y://a.net/", "http://a.net/\n", "http://example.net/en/1", "http://" + "a." * 3000 + "net/" + "b" * 9000]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        host = host.lower()
    fits = []
    for h, p, verdict in {(h.lower(), p, v) for h, p, v in RULES}:
        hosts = re.escape(h).replace(r"\*", ".*")
        if (not h or re.fullmatch(rf"(.*\.)?{hosts}", host, re.S)) and re.match(re.escape(p).replace(r"\*", ".*"), path, re.S):
            fits.append((len(h + p), verdict, h + p))
    _, verdict, rule = max(fits, default=(0, "allow", None))
    return host, path, rule, verdict


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(i, u, "h", "r") for i, u in enumerate(URLS)], "page_id long, url string, host string, rule string")


def test_longest_rule_decides(spark, pages):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_rules.judge(pages, rules).collect()}
    assert found == {i: expected(u) for i, u in enumerate(URLS)}


def test_rules_are_filed_under_their_rarest_token(spark):
    rules = spark.createDataFrame([("example.net", "/en/x", "block"), ("*.com", "/", "block"), ("*", None, "block")],
                                  "host string, path string, verdict string")
    tokens = spark.createDataFrame([(t,) for t in "example example net com com com en en en".split()], "token string")
    assert {r["rule"]: r["token"] for r in url_rules.filed(rules, tokens).collect()} == {
        "example.net/en/x": "net", "*.com/": "com", "*": url_rules.ANY}


def test_empty_tables(spark, pages):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r["verdict"] for r in url_rules.judge(pages, rules, "block").collect()} == {"block"}
    assert url_rules.judge(pages.limit(0), spark.createDataFrame(RULES, rules.schema)).isEmpty()
