import pytest

from arrears.llm.url_rules import PAGE_RULES, Rule, host_of, judge, judge_pages, path_of
from pyspark.sql import functions as F
from tests.conftest import data_path


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[end:]
    stop = min([path.index(c) for c in "?#" if c in path], default=len(path))
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end]), path[:stop]


def plain_verdict(host, path, rules, default="allow"):
    fitting = []
    for verdict, text in rules:
        rule_host, rest = text.split("/", 1)
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith("/" + rest):
            fitting.append((len(text), text, verdict))
    return max(fitting)[1:] if fitting else (None, default)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_pages_match_a_scan_of_all_rules(spark, scale):
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(data_path(f"{scale}/pages.parquet")).collect()}
    rows = judge_pages(spark, data_path(scale)).collect()
    assert len(rows) == len(urls)
    for r in rows:
        parts = plain_parts(urls[r["page_id"]])
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (*parts, *plain_verdict(*parts, PAGE_RULES))


URLS = [
    None, "", "no scheme.com/en/", "http://", "http://example.com", "http://EXAMPLE.com/en/x?y#z", "http://notexample.com/en/a",
    "http://a.b.example.com/english", "x://example.com?/en/", "x://example.com#/en/", "http://net/es/", "http://a.net/es", "http://a.net/ES/",
    "http://a.com/http://b.net/es/", "http://a.com/ads/1/banner.gif", "http://x/\n/en/", "http://É.com/é/", "http://a.com/" + "a/" * 50_000,
]


def test_odd_urls(spark):
    rules = [*PAGE_RULES, ("block", "a.com/ads/*/banner"), ("block", "a.b.example.com/eng"), ("allow", "x/")]
    urls = spark.createDataFrame([(u, "mine") for u in URLS], "url string, rule string")
    parts = urls.select("url", "rule", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    for r in judge(parts, [Rule(*x) for x in rules]).collect():
        assert (r["host"], r["path"]) == plain_parts(r["url"])
        wanted = plain_verdict(r["host"], r["path"], rules)
        if r["path"] == "/ads/1/banner.gif":
            wanted = ("a.com/ads/*/banner", "block")
        assert (r["rule"], r["verdict"]) == wanted, r["url"]
    assert judge(parts.limit(0), [Rule(*x) for x in rules]).count() == 0
    assert {r["verdict"] for r in judge(parts, [], "block").collect()} == {"block"}


def test_rules_know_the_tokens_that_a_url_must_hold():
    assert Rule("block", "example.com/en/").tokens == {"example", "com", "en"}
    assert Rule("block", "net/fr").tokens == {"net"}
    assert Rule("block", "net/a/b*c/d").tokens == {"net", "a"}


def test_null_hosts_get_the_default(spark):
    urls = spark.createDataFrame([(None, "/en/"), ("example.com", None), (None, None)], "host string, path string")
    found = judge(urls, [Rule("block", "example.com/en/")]).collect()
    assert [(r["rule"], r["verdict"]) for r in found] == [(None, "allow")] * 3
