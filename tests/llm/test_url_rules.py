"""Site lists and mined address rules against plain counting over made-up addresses."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from stakelens.llm import url_rules

RULES = {"net/": "block", "shop.net/en/": "allow", "org/a": "allow"}


@pytest.fixture(scope="module")
def urls() -> list[str | None]:
    """Made-up addresses, among them broken ones and a very long one."""
    rng = random.Random(3)
    parts = [["http://", "https://"], ["", "www.", "m."], ["shop", "blog", "Bank"], [".net", ".org", ".com"], ["/", "/en/", "/a/b.html", "", "?x=1&y=2", "/de/7#t"]]
    odd = [None, "", "no address", "://", "http://?a", "http://net", "http://NET/", "http://inter.net.org/a", "http://a.org/" + "x/" * 200_000]
    return odd + ["".join(rng.choice(p) for p in parts) for _ in range(400)]


@pytest.fixture(scope="module")
def judged(spark, urls):
    pages = spark.createDataFrame([(i, u, "old", "x") for i, u in enumerate(urls)], "page_id long, url string, verdict string, items string")
    return url_rules.judge_urls(pages.repartition(3), RULES, 0.05, 0.7).collect()


def test_the_longest_entry_decides(urls, judged):
    assert len(judged) == len(urls)
    for row in judged:
        host, path = "", ""
        if row.url and "://" in row.url:
            rest = row.url.split("://", 1)[1].split("#")[0].split("?")[0]
            host, slash, path = rest.partition("/")
            host, path = host.lower(), slash + path
        fits = [r for r in RULES if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        if rule:
            assert row.verdict == RULES[rule]


def test_mined_rules_equal_counting_all_combinations(spark, judged):
    rows = spark.createDataFrame([(r.url, r.verdict if r.rule else None) for r in judged], "url string, verdict string")
    known = [(set(r.traits), r.verdict) for r in rows.select("verdict", url_rules.url_traits(F.col("url")).alias("traits")).collect() if r.verdict]
    counts: dict[tuple, dict[str, int]] = {}
    for traits, verdict in known:
        for size in range(1, len(traits) + 1):
            for some in itertools.combinations(sorted(traits), size):
                seen = counts.setdefault(some, {})
                seen[verdict] = seen.get(verdict, 0) + 1
    wanted = {
        (some, verdict): round(n / sum(seen.values()), 9)
        for some, seen in counts.items()
        for verdict, n in seen.items()
        if n >= 0.05 * len(known) and n / sum(seen.values()) >= 0.7
    }
    mined = url_rules.mine_rules(rows, 0.05, 0.7).collect()
    assert {(tuple(r.traits), r.verdict): round(r.confidence, 9) for r in mined} == wanted
    # Addresses off the list follow the surest rule that fits them.
    for row, traits in zip(judged, [set(r[0]) for r in rows.select(url_rules.url_traits(F.col("url"))).collect()], strict=True):
        if row.rule is None:
            fitting = [r for r in mined if set(r.traits) <= traits]
            best = max(fitting, key=lambda r: (r.confidence, r.support, -len(r.traits), r.traits), default=None)
            assert row.verdict == (best.verdict if best else "allow")


def test_without_verdicts_all_is_allowed(spark):
    pages = spark.createDataFrame([("http://a.com/x",), (None,)], "url string")
    assert [r.verdict for r in url_rules.judge_urls(pages, RULES).collect()] == ["allow"] * 2
    assert url_rules.judge_urls(pages.limit(0), RULES).count() == 0
