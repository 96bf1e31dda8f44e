"""URL verdicts against plain string handling, and on addresses held out."""

from __future__ import annotations

import random
import re

from qualigate.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls, score_urls

RULES = [UrlRule("org", "/", ALLOW), UrlRule("a.org", "/x", BLOCK), UrlRule("a.org", "/xy/", ALLOW), UrlRule("net", "/", BLOCK)]


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "<p>", 1, "clash", 2.0) for i, u in enumerate(urls)], "page_id long, url string, html string, rule int, host string, score double")


def parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match("[^/?#]*", rest)[0]
    return host.lower() if host.isascii() else host, re.match("[^?#]*", rest[len(host) :])[0]


def test_parts_and_rules(spark):
    urls = [
        None, "", "no scheme", "http://", "http://A.ORG/x/1?q=1#f", "https://b.a.org/xy/2", "https://ba.org/x", "http://org/", "http://org",
        "http://x.net?u=http://a.org/x", "ftp://a.org/x\ny?z", "http://a.org/x/1?q=1#f", "http://c.com/" + "d/" * 100_000, "http://org/", "https://é.org/漢",
    ]
    got = {r.page_id: r for r in judge_urls(pages(spark, urls), RULES).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path = parts(url)
        fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.text), default=None)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, best and best.text), url
        assert got[i].verdict == best.verdict if best else got[i].verdict in (ALLOW, BLOCK)


def test_learns_junk_addresses(spark):
    """All addresses are made up for the test."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(3, 9)))
    good = lambda: f"https://{word()}.{rng.choice(['com', 'org'])}/{word()}/{word()}"
    junk = lambda: f"http://{word()}{rng.randint(100, 99999)}.{rng.choice(['com', 'biz'])}/{rng.randint(0, 10**9)}?" + "&".join(f"{word()}={rng.random()}" for _ in range(3))
    rows = [(junk(), 1) if rng.random() < 0.4 else (good(), 0) for _ in range(900)]
    rows += [rows[0]] * 300  # a hot address
    table = lambda some: spark.createDataFrame(some, "url string, blocked int")
    held_out = score_urls(table(rows[:200]), table(rows[200:] + [(None, 1), ("http://a.b", None)])).collect()
    assert len(held_out) == 200
    assert sum((r.score > 0.5) == r.blocked for r in held_out) >= 190


def test_one_verdict_or_none(spark):
    known = spark.createDataFrame([("http://a.com", 1)], "url string, blocked int")
    assert [r.score for r in score_urls(known, known).collect()] == [1.0]
    assert [r.score for r in score_urls(known, known.limit(0)).collect()] == [0.0]
    assert judge_urls(pages(spark, []), RULES).collect() == []
    assert [r.verdict for r in judge_urls(pages(spark, ["http://a.com", None]), []).collect()] == [ALLOW, ALLOW]
