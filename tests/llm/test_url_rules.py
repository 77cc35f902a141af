"""Verdicts on made-up addresses against plain string handling and a count of all combinations."""

from __future__ import annotations

import re
from itertools import combinations

import pytest

from concordia.llm import url_rules
from concordia.llm.url_rules import HostRule, Mining

RULES = [HostRule("allow", "com"), HostRule("block", "bad.com", "/en/"), HostRule("allow", "www.bad.com", "/en/"), HostRule("block", "net", "/es/")]


def addresses():
    made = [f"http://{h}/{lang}/{p}{q}" for h in ("a.com", "x.bad.com", "www.bad.com", "b.net", "c.org") for lang in ("en", "es", "fr") for p in ("1", "list") for q in ("", "?page=2&ref=x#en")]
    odd = [None, "", "no scheme", "://", "x://BAD.com/en/", "http://notbad.com/en/1", "http://a.com", "http://a.com?u=http://b.net/es/", "/go?to=http://B.net/es/é", "http://É.net/es/\n2", "http://d.org//en//en/?&&a&=b"]
    return [*made, *odd, *made[:9]]


def split(url):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match(r"[^?#]*", rest[len(host) :])[0]


def given(url):
    host, path = split(url)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.host + r.path), default=None)


def tokens(url):
    host, path = split(url)
    query = re.search(r"\?([^#]*)", url or "")
    names = [x.partition("=")[0] for x in query[1].split("&")] if query else []
    return frozenset(f"{m} {p}" for m, parts in (("host", host.split(".")), ("path", path.split("/")), ("query", names)) for p in parts if p)


def test_equals_a_count_of_all_combinations(spark):
    urls, mining = addresses(), Mining(0.05, 0.7)
    judged = [(tokens(u), given(u).verdict) for u in urls if given(u)]
    rules = []
    for needs in {frozenset(c) for t, _ in judged for n in range(1, len(t) + 1) for c in combinations(sorted(t), n)}:
        for verdict in url_rules.VERDICTS:
            both, some = sum(needs <= t and v == verdict for t, v in judged), sum(needs <= t for t, _ in judged)
            if both >= mining.support * len(judged) and both / some >= mining.confidence:
                rules.append((both / some, both / len(judged), verdict, needs))
    pages = spark.createDataFrame([(i, u, "a") for i, u in enumerate(urls)], "page_id long, url string, verdict string").repartition(3)
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge(pages, RULES, mining).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        rule = given(url)
        if rule:
            expected = (rule.host + rule.path, rule.verdict)
        else:
            expected = (None, max((r[:3] for r in rules if r[3] <= tokens(url)), default=(0, 0, "allow"))[2])
        assert got[i] == (*split(url), *expected), url


def test_no_examples_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/"), (None, None)], "page_id long, url string")
    assert {r.verdict for r in url_rules.judge(pages, RULES).collect()} == {"allow"}
    assert url_rules.judge(pages.limit(0), RULES).count() == 0
