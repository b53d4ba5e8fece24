"""URL parts and fixed rules against plain Python; mined rules against brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from screenlab.llm.url_filters import RULES, filter_urls, judge, mine_rules

URLS = [None, "", "no scheme", "http://", "HTTP://A.Example.ORG/es/1?x=/de/", "x://example.org", "x://example.org/es/2#a",
        "x://badexample.org/es/", "x://com/fr/", "x://a.com/fr", "x://a.com?/de/", "x://a.com/de/://b.org/", "x://É.com/de/\n",
        "x://example.org/en/15", "x://example.org/en/25", "\nx://org/", "x://a.net/de/1"]


def plain(url: str | None) -> tuple[str, str, str | None]:
    _, found, rest = (url or "").partition("://")
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fit = [h + p for h, p, _ in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fit, key=len, default=None)


def test_parts_and_fixed_rules(spark):
    frame = spark.createDataFrame([(i, u, "r") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    rows = {r.page_id: r for r in filter_urls(frame).collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in rows.items()} == {i: plain(u) for i, u in enumerate(URLS)}
    verdicts = {h + p: v for h, p, v in RULES}
    assert all(r.verdict == verdicts[r.rule] for r in rows.values() if r.rule)
    assert all(r.verdict in ("allow", "block") for r in rows.values())
    assert filter_urls(frame.limit(0)).count() == 0


def test_pages(spark, sf_mid):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf_mid}/pages.parquet").collect()}
    rows = filter_urls(spark.read.parquet(f"{sf_mid}/pages.parquet")).collect()
    assert {r.page_id: (r.host, r.path, r.rule) for r in rows} == {i: plain(u) for i, u in urls.items()}


def test_mined_rules_decide_by_token_sets(spark):
    rows = [(["a", "b"], "block")] * 30 + [(["a"], "allow")] * 30 + [(["b"], "allow")] * 30 + [(["c"], "block")] * 2
    rules = mine_rules(spark.createDataFrame(rows, "items array<string>, verdict string"), 0.1, 0.9)
    assert {(tuple(sorted(r.tokens)), r.verdict) for r in rules.collect()} == {(("a", "b"), "block")}
    open_sets = spark.createDataFrame([(["a", "b", "x"],), (["a", "x"],), (["b"],)], "items array<string>")
    assert [(r["items"], r.mined) for r in judge(open_sets, rules).collect()] == [(["a", "b", "x"], "block")]
