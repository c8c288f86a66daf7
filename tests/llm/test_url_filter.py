import random
import re

import pytest

from vigil.llm.url_filter import host_reputations, judge_urls

RULES = {"com/": "allow", "shop.com/en/": "block", "www.shop.com/en/": "allow", "net/es/": "block"}


def brute_rule(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].translate({c: c + 32 for c in range(65, 91)}), found[2]) if found else ("", "")
    fitting = [r for r in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    return host, path, max(fitting, key=len, default=None)


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' AS host", "1 AS bad", "2 AS id")


def test_the_longest_rule_decides(spark):
    urls = [
        None, "", "no scheme.com/en/", "http://shop.com", "http://SHOP.com/en/1?x=/y", "https://www.shop.com/en/", "http://a.www.shop.com/en/x#y",
        "http://m.shop.com/en", "http://m.shop.com/en/", "http://bigshop.com/en/", "ftp://x.net/es/1", "http://x.net/fr/1", "http://x.org/?u=http://y.com/",
        "http://ÄX.com/", "http://x.net?a/es/", "://com/", "http://x.com\n/a", "http://x.com/", "http://x.com/",
    ]
    labels = spark.createDataFrame([], "id long, bad boolean")
    found = judge_urls(pages(spark, urls), labels, RULES).orderBy("page_id").collect()
    assert [(r.url, r.host, r.path, r.rule) for r in found] == [(url, *brute_rule(url)) for url in urls]
    assert [r.verdict for r in found] == [RULES.get(brute_rule(url)[2], "allow") for url in urls]
    assert judge_urls(pages(spark, []), labels, RULES).collect() == []


def test_rules_are_checked(spark):
    with pytest.raises(ValueError):
        judge_urls(pages(spark, []), spark.createDataFrame([], "id long, bad int"), {"com/": "maybe"})
    with pytest.raises(ValueError):
        judge_urls(pages(spark, []), spark.createDataFrame([], "id long, bad int"), {"com": "allow"})


def outcomes(n_good, n_bad, host):
    return [(host, 0)] * n_good + [(host, 1)] * n_bad


def test_reputations_are_shrunk_towards_the_domain(spark):
    rows = outcomes(0, 60, "a.junk.org") + outcomes(2, 50, "b.junk.org") + outcomes(0, 1, "new.junk.org") + [("unseen.junk.org", None)]
    rows += outcomes(90, 3, "a.fine.org") + outcomes(80, 5, "b.fine.org") + outcomes(0, 1, "new.fine.org") + [("unseen.fine.org", None)]
    rows += outcomes(40, 2, "www.fine.co.uk") + outcomes(5, 0, "10.0.0.1:80") + outcomes(3, 3, "")
    found = {r.host: r for r in host_reputations(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert set(found) == {host for host, _ in rows} - {""}
    assert (found["new.fine.org"].n, found["new.fine.org"].bad) == (1, 1)
    # One bad page says little by itself; the neighbours of its host tell more.
    assert found["new.fine.org"].bad_share < 0.5 < found["new.junk.org"].bad_share
    assert found["unseen.fine.org"].bad_share < found["new.fine.org"].bad_share < 0.5 < found["unseen.junk.org"].bad_share
    assert all(r.least_bad < r.bad_share for r in found.values())
    assert found["a.junk.org"].least_bad > 0.8


def test_held_out_pages(spark):
    rng = random.Random(9)
    shares = {f"h{i}.{'junk' if i % 4 == 0 else 'fine'}{i % 12}.org": 0.95 if i % 4 == 0 else 0.05 for i in range(60)}
    urls = [f"http://{rng.choice(list(shares))}/{i}" for i in range(3_000)]
    bad = [rng.random() < shares[url.split("/")[2]] for url in urls]
    labels = spark.createDataFrame([(i, b) for i, b in enumerate(bad) if i % 3 == 0], "id long, bad boolean")
    found = judge_urls(pages(spark, urls), labels, RULES).collect()
    held_out = [(r.verdict == "block", bad[r.page_id]) for r in found if r.page_id % 3]
    assert sum(blocked == is_bad for blocked, is_bad in held_out) / len(held_out) > 0.9
    clean = [r.verdict for r in found if ".fine" in r.host]
    assert clean.count("block") == 0
