"""Url rules in a sorted sweep against trying every rule on every url."""

import random

from tagmesh.llm.urlrules import PAGE_RULES, judge_urls

URLS, RULES = "page_id bigint, url string", "host string, path string, verdict string"


def judged(url, rules, default="allow"):
    head, mark, rest = (url or "").partition("://")
    at = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:at])
    path = rest[at:].split("#")[0].split("?")[0]
    fitting = [(len(h) + len(p), len(h), v, p, h + p) for h, p, v in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fitting, default=None)
    return host, path, best and best[4], best[2] if best else default


def check(spark, urls, rules):
    found = judge_urls(spark.createDataFrame(urls, URLS), spark.createDataFrame(rules, RULES)).collect()
    want = [(i, *judged(u, rules)) for i, u in urls]
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
    return found


def test_matches_trying_every_rule(spark):
    rng = random.Random(1)
    hosts = [".".join(rng.choice("a b ab b-a com net".split()) for _ in range(rng.randint(1, 5))) for _ in range(120)]
    paths = ["", "/", "/x", "/x/", "/x/y", "/xy/"]
    rules = list({(rng.choice(hosts), rng.choice(paths), rng.choice(["allow", "block"])) for _ in range(60)})
    urls = [(i, f"http://{rng.choice(hosts).upper() if i % 5 == 0 else rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=/x', '#/x/'])}")
            for i in range(3000)]
    found = check(spark, urls, rules)
    assert len({r.rule for r in found}) > 20


def test_one_host_with_most_urls_spreads_over_partitions(spark):
    urls = [(i, f"https://www.example.com/{'en' if i % 2 else 'fr'}/{i}") for i in range(5000)] + [(9999, "http://zz.net/es/")]
    check(spark, urls, PAGE_RULES)


def test_odd_rows(spark):
    urls = [(1, None), (2, ""), (3, "example.com/en/"), (4, "http://"), (5, "http://EXAMPLE.com"), (5, "http://EXAMPLE.com"), (None, "http://a.net/fr/"),
            (6, "x://y://example.com/en/"), (7, "http://notexample.com/en/"), (8, "http://example.com./en/"), (9, "http://a.com/" + "x" * 1_000_000),
            (10, "http://exa\nmple.com/en/\n"), (11, "a\nb://net/es/?"), (12, "http://example.com/EN/"), (13, "http://ÉCOLE.net/fr/")]
    check(spark, urls, PAGE_RULES)
    check(spark, urls, [])
    df, rules = spark.createDataFrame(urls, URLS), spark.createDataFrame([(None, "/", "block"), ("", "/", "block"), ("net", None, "block")], RULES)
    assert {r.page_id: r.verdict for r in judge_urls(df, rules).collect()}[13] == "block"
    assert judge_urls(df.limit(0), rules).count() == 0
    assert "Python" not in judge_urls(df, rules)._jdf.queryExecution().toString()
