"""Rules against a plain reading of each URL, and the trees against labels held back; all URLs are made up for the test."""

import random

import pytest

from cohortline.llm.urls import RULES, filter_urls


def plain_parts(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    return host, rest[end:].split("?")[0].split("#")[0]


def plain_rule(host, path):
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.text), default=None)


ODD = [
    None, "", "no scheme", "http://", "http://net", "http://net/", "HTTP://WWW.Example.NET/en/x?y#z", "https://example.net/EN/", "a://b://org/fr/", "http://org/fr",
    "http://shop.example.com/de/?a=1", "http://notexample.com/de/", "http://É.Example.com/de/ß", "http://x.net?/en/", "http://x.org#/fr/", "//net/", "http://u@x.net:80/",
    "http://x.net/\nline", "http://a.de/" + "é😀9" * 20000,
]


def test_rules_match_a_plain_reading(spark):
    rows = [(i, u, "clash") for i, u in enumerate(ODD)] + [(None, ODD[5], None), (5, ODD[5], "clash")]
    got = filter_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path = plain_parts(ODD[5 if r.page_id is None else r.page_id])
        rule = plain_rule(host, path)
        assert (r.host, r.path, r.rule) == (host, path, rule and rule.text)
        assert rule is None or (r.blocked == rule.block and r.score is None)


def made_up_url(rng, bad):
    word = lambda: "".join(rng.choices("abcdefghijklmnoprstu", k=rng.randrange(3, 9)))
    if bad:
        return f"http://{word()}-{word()}{rng.randrange(1000, 99999)}.example.{rng.choice(['info', 'de'])}/{rng.randrange(10**9)}?id={rng.randrange(10**6)}&s={word()}&t={rng.randrange(99)}"
    return f"https://{word()}.example.{rng.choice(['de', 'de', 'at'])}/{word()}/{word()}-{word()}.html"


def test_trees_tell_labels_that_were_held_back(spark):
    rng = random.Random(9)
    urls = [(i, made_up_url(rng, i % 3 == 0), i % 3 == 0) for i in range(1500)]
    labelled = spark.createDataFrame([u[1:] for u in urls[:1000]] + [(None, True), ("http://x.de/", None)], "url string, blocked boolean")
    got = filter_urls(spark.createDataFrame([u[:2] for u in urls[1000:]], "page_id long, url string"), labelled=labelled).collect()
    assert len(got) == 500 and sum(r.blocked == (r.page_id % 3 == 0) for r in got) >= 490


@pytest.mark.parametrize("urls", [[], ["http://a.de/x", None], ["http://a.net/x", "http://a.de/"]])
def test_without_labels_of_both_kinds(spark, urls):
    got = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert sorted((r.page_id, r.blocked) for r in got) == [(i, ".net" in (u or "")) for i, u in enumerate(urls)]
