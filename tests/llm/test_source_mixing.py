"""Targets against sharing out in rounds, draws against the rates."""

from __future__ import annotations

from collections import defaultdict

import pytest

from syncweave.llm import source_mixing


def shared_out(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share by weight; what exceeds a limit is shared again among the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    target, still_open, left = {}, set(order), float(sum(sizes.values()))
    while still_open:
        level = left / sum(weight[s] for s in still_open)
        full = {s for s in still_open if level * weight[s] > 3 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in still_open}
        target |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        still_open -= full
    return target


def rows_for(sizes: dict[str | None, int], each: int):
    """Made-up documents of ``each`` words until every source has its size."""
    return [(s, " ".join(["w"] * min(each, n - i))) for s, n in sizes.items() for i in range(0, n, each)]


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 9000, "b": 300, "c": 40, None: 5},
        {"a": 100, "b": 100, "c": 100},
        {"é": 10, "z": 5000, "A": 1, "a": 700, "b": 20},
        {"only": 50},
    ],
)
def test_targets(spark, sizes):
    documents = spark.createDataFrame(
        [(i, s, t) for i, (s, t) in enumerate(rows_for(sizes, 10))], "doc_id long, source string, text string"
    )
    targets = source_mixing.source_targets(source_mixing.document_sizes(documents)).collect()
    assert {r.source: r.target for r in targets} == pytest.approx(shared_out(sizes))


def test_mix_repeats_whole_documents_near_the_target(spark):
    sizes = {"a": 60_000, "b": 20_000, "c": 8_000}
    rows = [(i, s, t, "x", 0) for i, (s, t) in enumerate(rows_for(sizes, 10))]
    rows += [(None, "a", None, "x", 0), (-1, "empty", "", "x", 0), (-2, None, " \t\n", "x", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, size string, copies int")
    mixed = source_mixing.mix_sources(documents)
    assert mixed.columns == documents.columns
    taken, copies = defaultdict(int), defaultdict(int)
    for row in mixed.collect():
        taken[row.source] += len((row.text or "").split())
        copies[row.doc_id] += 1
    target = shared_out(sizes | {"empty": 0, None: 0})
    for source in sizes:
        assert taken[source] == pytest.approx(target[source], rel=0.05)
    assert max(copies.values()) <= 3
    assert sorted(map(str, mixed.collect())) == sorted(map(str, source_mixing.mix_sources(documents.repartition(5)).collect()))


def test_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, source string, text string")
    assert source_mixing.mix_sources(documents).collect() == []
