"""Spelling variants against comparing every two words; all words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from syncweave.llm import spelling_variants as sv


def made_up_words(alphabet: str, count: int) -> list[str]:
    draw = random.Random(5)
    found = []
    for _ in range(count):
        word = "".join(draw.choices(alphabet, k=draw.randint(6, 12)))
        found += [word] * draw.choice([1, 2, 3, 30, 400])
        for _ in range(3):
            at, letter = draw.randrange(len(word)), draw.choice(alphabet)
            word = draw.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])
            found += [word] * draw.choice([1, 2, 3, 40])
    return found


def edits(word: str, alphabet: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    shorter = {a + b[1:] for a, b in cuts if b}
    other = {a + letter + rest for a, b in cuts for letter in alphabet for rest in (b, b[1:])}
    return (shorter | other) - {word}


def expected(occurrences: list[str], alphabet: str) -> dict[str, tuple]:
    n = {w: c for w, c in Counter(occurrences).items() if len(w) >= 7 and c >= 2}
    near = {w: edits(w, alphabet) & n.keys() for w in n}
    best = {w: min(near[w], key=lambda o: (-n[o], o)) for w in n if near[w]}
    form = {w: b for w, b in best.items() if n[b] >= 10 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("limit", [sv.WORDS_IN_BRANCH, 50, 1])
@pytest.mark.parametrize("alphabet", ["abcdefghijklmnopqrstuvwxyzéßÀ", "acgt", "абвгдежз"])
def test_groups_equal_trying_all_edits(spark, monkeypatch, alphabet, limit):
    monkeypatch.setattr(sv, "WORDS_IN_BRANCH", limit)
    rows = made_up_words(alphabet, 250)
    rows += [alphabet[0] * length + tail for length in range(28, 70) for tail in ("", alphabet[1]) for _ in range(length)]
    frame = spark.createDataFrame([(w, 0) for w in [*rows, None]], "word string, n int")
    found = sv.group_variants(frame).collect()
    want = expected(rows, alphabet)
    assert len(found) == len(want)
    assert {r.word: tuple(r)[1:] for r in found} == want
    assert any(r.root != r.form for r in found if r.form)


def test_one_edit():
    some = ["", "a", "b", "ab", "ba", "aab", "aba", "abb", "abab", "aabb"]
    for one, other in combinations(some, 2):
        assert sv.one_edit(one, other) == (len(one) <= len(other) and other in edits(one, "ab"))


def test_words_are_runs_of_letters(spark):
    rows = [(1, "Straße-ÉTÉ x2 naïve", "w"), (2, None, "w"), (3, "", "w"), (4, "1 2", "w"), (None, "ok ok", "w")]
    found = sv.words(spark.createDataFrame(rows, "doc_id long, text string, word string")).select("doc_id", "word").collect()
    assert [tuple(r) for r in found] == [(1, "straße"), (1, "ÉtÉ"), (1, "x"), (1, "naïve"), (None, "ok"), (None, "ok")]


def test_no_words(spark):
    assert sv.group_variants(spark.createDataFrame([], "word string")).collect() == []
