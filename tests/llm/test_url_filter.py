"""URL verdicts against rules tried one by one."""

import numpy as np

from arenaflow.llm import url_filter

#: Made-up URLs, malformed ones included.
URLS = [
    "http://A.COM", "http://a.com/", "a://b://c.com/x", "x", None, "", "http://example.com/en/x", "http://WWW.example.com/en/\n?x",
    "HTTP://com/", "http://x.net/fr/#", "http://.net/fr/", "http://a\nb.com/é/#?", "http://net/es", "http://x.com?/en/",
    "http://x.net/es/", "https://user@notexample.com/en/", "https://m.example.com/en/1", "http://x.com/" + "y/" * 50_000,
]


def tried_one_by_one(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.index(c) for c in "/?#" if c in rest] + [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("#")[0].split("?")[0]
    best = None
    for verdict, rule in rules:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith(f".{name}")) and path.startswith(f"/{start}") and (not best or len(rule) > len(best[1])):
            best = verdict, rule
    return host, path, best and best[1], best[0] if best else "allow"


def test_verdicts_equal_rules_tried_one_by_one(spark):
    pages = spark.createDataFrame([(i, u, "a", "b") for i, u in enumerate(URLS + URLS)], "page_id long, url string, rule string, host string")
    found = [tuple(r) for r in url_filter.judge(pages).collect()]
    assert found == [(i, *tried_one_by_one(u, url_filter.RULES)) for i, u in enumerate(URLS + URLS)]
    assert url_filter.judge(pages.where("false")).count() == 0
    assert {r["verdict"] for r in url_filter.judge(pages, [], "block").collect()} == {"block"}


def test_colliding_digests_are_told_apart_by_their_text(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda key: len(key))
    (tmp_path / "rules").write_bytes(url_filter.RuleFile.pack([("block", "aa/"), ("allow", "bb/"), ("block", "cc/")]))
    rules = url_filter.RuleFile(str(tmp_path / "rules"))
    found = rules.find([b"bb/", b"dd/", b"cc/", b"aa/", b"a/"])
    assert [rules.rule(i).decode() if i >= 0 else None for i in found] == ["bb/", None, "cc/", "aa/", None]
    assert np.array_equal(rules.blocks, [1, 0, 1])
