"""Url verdicts; every url and rule is made up for the tests."""

from __future__ import annotations

from itertools import combinations

from syncweave.llm import url_filters as uf

RULES = [("com", "/", "allow"), ("a.com", "/x", "block"), ("b.a.com", "/x/", "allow"), ("tie.org", "/", "allow"), ("tie.org", "/", "block")]
LISTED = {
    "http://a.com/": ("a.com", "/", "com/", "allow"),
    "https://A.COM/x?q=/y": ("a.com", "/x", "a.com/x", "block"),
    "ftp://www.a.com/xy#z": ("www.a.com", "/xy", "a.com/x", "block"),
    "http://c.b.a.com/x/1": ("c.b.a.com", "/x/1", "b.a.com/x/", "allow"),
    "http://tie.org/any": ("tie.org", "/any", "tie.org/", "block"),
    "http://com?x": ("com", "", None, "allow"),
    "http://notacom/x": ("notacom", "/x", None, "allow"),
    "a.com/x": ("", "", None, "allow"),
    "x://y://a.com/x": ("y:", "//a.com/x", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, verdict string")


def test_the_longest_fitting_rule_decides(spark):
    rows = [(i, url, "old", "x") for i, url in enumerate(LISTED)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string, tokens string")
    found = uf.with_verdicts(pages, rules(spark)).collect()
    assert len(found) == len(rows)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == LISTED


def test_other_urls_are_judged_by_what_listed_ones_have_in_common(spark):
    listed = [f"http://h{i}.a.com/x/{word}/{i}" for word in ("pills", "casino") for i in range(40)]
    listed += [f"http://h{i}.com/{word}/{i}" for word in ("news", "maps") for i in range(40)]
    other = {"http://q.org/pills/9": "block", "http://q.org/news/9": "allow", "http://q.org/zebra/9": "allow"}
    pages = spark.createDataFrame([(u,) for u in [*listed, *other]], "url string")
    found = {r.url: r for r in uf.with_verdicts(pages, rules(spark)).collect()}
    assert {u: found[u].verdict for u in other} == other
    assert all(found[u].rule is None for u in other)


def test_mined_rules_equal_counting_all_combinations(spark):
    words = ["red", "green", "blue", "old", "new"]
    urls = {}
    for i in range(400):
        held = [w for bit, w in enumerate(words) if (i * 7 + i // 9) >> bit & 1]
        urls[f"http://h/{'/'.join(held)}/{i}"] = (held, "block" if {"red", "old"} <= set(held) or i % 11 == 0 else "allow")
    labelled = spark.createDataFrame([(u, v) for u, (_, v) in urls.items()], "url string, verdict string")
    found = {(tuple(t.split()[1] for t in r.tokens), r.verdict): r.confidence for r in uf.mine_rules(labelled, 0.05, 0.7).collect()}

    sure = {}
    for size in range(1, 7):
        for some in combinations(sorted(["h", *words]), size):
            verdicts = [v for held, v in urls.values() if {*some} <= {"h", *held}]
            for verdict in ("allow", "block"):
                if (n := verdicts.count(verdict)) >= 20 and n / len(verdicts) >= 0.7:
                    sure[tuple(sorted(some, key=lambda w: ("path " if w != "h" else "host ") + w)), verdict] = n / len(verdicts)
    expected = {
        (some, verdict): confidence
        for (some, verdict), confidence in sure.items()
        if all(sure.get((tuple(w for w in some if w != out), verdict), 0) < confidence for out in some)
    }
    assert found.keys() == expected.keys()
    assert all(abs(found[rule] - expected[rule]) < 1e-9 for rule in found)


def test_a_long_address_on_many_urls_gives_one_rule(spark):
    address = "/".join(f"part{i}" for i in range(40))
    labelled = spark.createDataFrame([(f"http://h/{address}/{i}", "block") for i in range(50)], "url string, verdict string")
    assert uf.mine_rules(labelled).count() == 1


def test_no_pages(spark):
    assert uf.with_verdicts(spark.createDataFrame([], "url string"), rules(spark)).collect() == []
