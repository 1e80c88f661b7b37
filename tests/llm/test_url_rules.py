import re
import string

from flowyard.llm.queries import URL_RULES
from flowyard.llm.url_rules import judge_urls

URLS = [None, "", "no scheme", "http://", "http://net", "http://net/", "http://NET/x", "https://a.b.example.net/en/1?x=/y#z",
        "https://example.net/english", "http://notexample.net/en/", "http://example.com/de/", "http://x.example.com/DE/1",
        "http://x.org/fr/?a", "http://x.org?/fr/", "//x.org/fr/", "a://b://c.org/fr/", "http://x.org/fr", "http://\u00c9T\u00c9.ORG/fr/1",
        "http://x..net./a", "http://a\nb.net/fr/\nq", "http://user@x.net:80/", "http://" + "s." * 90 + "net/" + "p/" * 900] + ["http://hot.example.net/en/1"] * 50


def expected(url, rules, default="allow"):
    tail = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", tail)[0]
    path = re.match(r"[^?#]*", tail[len(host):])[0]
    host = host.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    fits = [(len(r), r, v) for r, v in rules
            if ("." + host).endswith("." + r[: r.index("/")]) and path.startswith(r[r.index("/"):])]
    best = max(fits, default=(0, None, default))
    return host, path, best[1], best[2]


def judged(spark, rules):
    pages = spark.createDataFrame([(i, u, "old", i) for i, u in enumerate(URLS)], "page_id long, url string, host string, digest int")
    rows = judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    assert sorted(r.page_id for r in rows) == list(range(len(URLS))) and all(r.digest == r.page_id for r in rows)
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}


def test_verdicts_match_brute_force(spark):
    more = [("x.org/fr", "block"), ("b.example.net/en/1", "block"), ("hot.example.net/", "allow"), ("net./", "block")]
    for rules in (list(URL_RULES), [*URL_RULES, *more, URL_RULES[0]]):
        got = judged(spark, rules)
        assert [got[i] for i in range(len(URLS))] == [expected(u, rules) for u in URLS]


def test_no_rules_and_no_pages(spark):
    assert {v[2:] for v in judged(spark, []).values()} == {(None, "allow")}
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, spark.createDataFrame(URL_RULES, "rule string, verdict string")).count() == 0
