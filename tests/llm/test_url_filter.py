"""URL rules against a plain search for the longest rule."""

import re

from strideline.llm import url_filter
from strideline.llm.queries import URL_RULES


def plain(url, rules):
    if url is None or "://" not in url:
        host, path = "", ""
    else:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = []
    for rule in rules:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append(rule)
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules.get(rule, "allow")


URLS = [
    None, "", "no scheme", "http://", "http://A.Example.NET/en/x?q#f", "http://example.net/en", "http://example.net", "http://net/",
    "http://xnet/", "https://a.b.example.com/de/1", "https://example.com/DE/1", "http://x.org/fr/", "http://x.org/fr?/x", "http://x.net?y",
    "http://a..net/", "http://.net/", "http://x.net./", "x://y://z.net/", "http://ÄÖ.net/\nen/", "http://x.org/fr/" + "long/" * 9000,
    "http://" + "a." * 10_000 + "net/x",
]


def test_verdicts(spark):
    rows = [(k, url, "x") for k, url in enumerate([*URLS, *URLS])]
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    found = url_filter.judge(pages, URL_RULES).orderBy("page_id").collect()
    assert [(row["host"], row["path"], row["rule"], row["verdict"]) for row in found] == [plain(url, URL_RULES) for _, url, _ in rows]
    assert url_filter.judge(pages.limit(0), URL_RULES).count() == 0
    assert {row["verdict"] for row in url_filter.judge(pages, {}).collect()} == {"allow"}


def test_a_cascade_is_exact_even_with_weak_filters(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "BITS_PER_KEY", 2)
    monkeypatch.setattr(url_filter, "HASHES", 1)
    universe = spark.createDataFrame([(f"k{k}",) for k in range(3000)] + [(None,)], "key string")
    listed = universe.where("key LIKE '%7' OR key IS NULL")
    cascade = url_filter.Cascade(listed, universe)
    assert len(cascade.levels) > 2
    held = universe.where(cascade.holds(universe["key"])).collect()
    assert {row["key"] for row in held} == {f"k{k}" for k in range(7, 3000, 10)}
