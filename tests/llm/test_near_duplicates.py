"""Components of near-duplicates against comparing all pairs in Python."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from syncweave.llm import components, near_duplicates


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Copies with changed words, chains of copies, a shared passage, short, empty and long texts."""
    draw = random.Random(7)

    def word() -> str:
        return "".join(draw.choices("abcdefgh", k=4))

    passage = [word() for _ in range(60)]
    texts: list[str | None] = [None, "", " \t\n", "One two", "one TWO", "one two three four five", "a b", "word " * 3000]
    for _ in range(6):
        text = [word() for _ in range(draw.randint(20, 150))]
        for _ in range(9):
            texts.append(" ".join(text))
            text = [word() if draw.random() < 0.012 else w for w in text]
    texts += [" ".join([*passage, *(word() for _ in range(n))]) for n in range(2, 60, 2)]
    texts += [texts[8], texts[8].upper()]
    return list(enumerate(texts, 5))


def expected(rows) -> dict[int, tuple[int, int]]:
    sets, group = {}, {key: key for key, _ in rows}
    for key, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {key: low if g == high else g for key, g in group.items()}
    return {key: (len(sets[key]), group[key]) for key in sets}


@pytest.mark.parametrize("common", [100, 3])
def test_all_links_are_found(spark, monkeypatch, common):
    monkeypatch.setattr(near_duplicates, "COMMON", common)
    rows = made_up_texts()
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, component_id int, sketch string")
    found = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates.near_groups(documents).collect()}
    assert found == expected(rows)


def test_copies_of_a_lost_original_are_compared_only_where_they_may_be_alike(spark):
    """Of all pairs in different components, few but the linked ones are listed."""
    draw = random.Random(3)
    original = [f"w{i}" for i in range(90)]
    rows = []
    for key in range(240):
        text = list(original)
        for _ in range(draw.randint(1, 4)):
            text[draw.randrange(90)] = f"x{draw.random()}"
        rows.append((key, " ".join(text)))
    texts = spark.createDataFrame(rows, "id long, text string")
    lists = texts.selectExpr("1L AS value", "id", "86 AS n_shingles")
    pairs = near_duplicates._still_apart(lists, spark.createDataFrame([], "id long, component_id long"), texts)
    sets = {key: {tuple(text.split()[i : i + 5]) for i in range(86)} for key, text in rows}
    linked = {(a, b) for a, b in combinations(sets, 2) if 7 * len(sets[a] & sets[b]) >= 3 * (len(sets[a]) + len(sets[b]))}
    found = {(row.a, row.b) for row in pairs.collect()}
    assert linked <= found
    assert len(found) < 1.1 * len(linked)


def test_dropping_keeps_one_of_each_component(spark):
    rows = made_up_texts()[:20]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string")
    kept = near_duplicates.drop_near_copies(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({group for _, group in expected(rows).values()})


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (130, 129)]
    found = components.components(spark.createDataFrame(links, "a long, b long"))
    got = {r.id: r.component_id for r in found.collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 131)}


def test_further_links_join_components(spark):
    found = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5), (8, 8), (9, 8)], "id long, component_id long")
    links = spark.createDataFrame([(6, 2), (1, 2), (9, 20), (20, 30), (40, 41)], "a long, b long")
    got = {r.id: r.component_id for r in components.merged(found, links).collect()}
    assert got == {1: 1, 2: 1, 5: 1, 6: 1, 8: 8, 9: 8, 20: 8, 30: 8, 40: 40, 41: 40}


def test_no_documents(spark):
    assert near_duplicates.near_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
