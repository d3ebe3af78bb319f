"""URL verdicts against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from aulamart.llm import url_filter

RULES = {"net/": "block", "a.net/en/": "allow", "b.com/de/": "block", "org/fr/": "allow"}


def _parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = rest[:min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))]
    path = rest[len(host):]
    path = path[:min([i for i in map(path.find, "?#") if i >= 0], default=len(path))]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), path


def test_verdicts(spark):
    rng = random.Random(4)
    pick = lambda *options: rng.choice(options)
    urls = [f"{pick('http', 'https')}://{pick('', 'www.', 'x.', 'B')}{pick('a', 'b', 'É')}.{pick('net', 'com', 'org', 'ORG')}"
            f"{pick('', '/', '/en/', '/de/', '/fr/', '/fr')}{rng.randrange(60)}{pick('', '/', '?utm_source=1', '?q=2&ref=x', '#top')}" for _ in range(900)]
    urls += [None, "", "no scheme", "a://", "://a.net/", "http://net/", "http://knet/x", "x://a.net?y://b.com/de/", "u://a.org/fr/\nz"]
    unwanted = [u for u in urls if rng.random() < 0.2] + ["http://elsewhere.org/1", None]
    rows = [(i, u, "x") for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, listed string")
    found = url_filter.judge_urls(pages, spark.createDataFrame([(u,) for u in unwanted], "url string"), RULES).collect()
    assert len(found) == len(urls)
    forms = [r[0] for r in pages.select(url_filter.canonical_url(F.col("url")), "page_id").orderBy("page_id").collect()]
    listed = {f for u, f in zip(urls, forms) if u in unwanted and f is not None}
    for row in found:
        host, path = _parts(urls[row.page_id])
        fits = [r for r in RULES for domain, _, start in [r.partition("/")]
                if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start)]
        rule = max(fits, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.listed == (forms[row.page_id] in listed)
        assert row.verdict == (RULES[rule] if rule else "block" if row.listed else "allow")


def test_pages_may_name_columns_like_the_filter(spark):
    pages = spark.createDataFrame([(1, "http://a.com/", "b", 2, "c"), (2, "http://b.com/", None, 3, "d")],
                                  "page_id int, url string, block string, w0 int, canonical string")
    found = url_filter.listed_urls(pages, pages.where("page_id = 2").select("url")).collect()
    assert sorted(map(tuple, found)) == [(1, "http://a.com/", "b", 2, "c", False), (2, "http://b.com/", None, 3, "d", True)]


def test_large_filters_are_joined(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "SENT_BLOCKS", 0)
    pages = spark.range(2000).select("id", F.concat(F.lit("http://a.com/"), "id").alias("url"))
    found = url_filter.listed_urls(pages, pages.where("id % 3 = 0"))
    assert found.where("listed = (id % 3 = 0)").count() == 2000


def test_canonical_forms(spark):
    urls = ["http://www.A.org:80/x/?b=2&utm_source=f&a=1#top", "https://a.org/x?a=1&b=2", "https://a.org:443/x/?a=1&b=2&ref=y"]
    forms = spark.createDataFrame([(u,) for u in urls], "url string").select(url_filter.canonical_url(F.col("url"))).distinct().collect()
    assert [r[0] for r in forms] == ["a.org/x?a=1&b=2"]


def test_filter_turns_most_others_away(spark):
    blocks, n = url_filter.bloom_filter(spark.range(20_000).select(F.concat(F.lit("u"), "id").alias("listed")))
    others = spark.range(20_000).select(F.concat(F.lit("v"), "id").alias("u"))
    hit = F.lit(True)
    for i, bits in enumerate(url_filter._bits(F.col("u"))):
        hit &= F.col(f"w{i}").bitwiseAND(bits) == bits
    passed = others.join(blocks, url_filter._block(F.col("u"), n) == F.col("block")).where(hit).count()
    assert passed < 200


def test_no_rows(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    one = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert url_filter.judge_urls(none, one, RULES).count() == 0
    assert url_filter.judge_urls(one, none, RULES).first().verdict == "allow"
