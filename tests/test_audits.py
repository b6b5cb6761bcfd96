"""Owner, audit and repair jobs: against their reference SQL, and on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from syncweave.operators.asof import latest_before
from syncweave.operators.hierarchy import nearest_value
from syncweave.operators.repair import repair_xref
from syncweave.spec import APP_CONTENT_TYPE_SCHEMA, APP_XREF_SCHEMA


def at(seconds: float) -> dt.datetime:
    return dt.datetime(2024, 5, 1, 9, 59, 0, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def test_latest_mark_before_each_time(spark):
    marks = [("a", at(0)), ("a", at(0)), ("a", at(30)), ("a", at(90)), ("b", at(10))]
    times = [("a", at(-1)), ("a", at(0)), ("a", at(30)), ("a", at(30.000001)), ("a", at(90)), ("a", at(9e6)), ("a", at(9e6)), ("c", at(5))]
    found = latest_before(
        spark.createDataFrame(times, "entity string, time timestamp"), spark.createDataFrame(marks, "entity string, mark timestamp"), "entity"
    )
    seconds = {(r.entity, r.time): r.before for r in found.collect()}
    naive = [t.replace(tzinfo=None) for t in map(at, (0, 30, 90))]
    want = [None, None, naive[0], naive[1], naive[1], naive[2], None]
    assert seconds == {(e, t.replace(tzinfo=None)): b for (e, t), b in zip(dict.fromkeys(times), want)}


def test_nearest_value_on_chains_circles_and_missing_parents(spark):
    chain = [(f"c{i}", f"c{i - 1}" if i else None, "top" if i == 0 else None) for i in range(70)]
    circle = [("r0", "r2", None), ("r1", "r0", None), ("r2", "r1", None), ("tail", "r1", None), ("self", "self", None)]
    others = [("lost", "nobody", None), ("alone", None, None), ("own", "own", "me"), ("child", "own", None), ("below lost", "lost", None)]
    nodes = spark.createDataFrame(chain + circle + others, "id string, parent string, value string")
    found = {r.id: (r.value, r.source_id, r.levels) for r in nearest_value(nodes).collect()}
    assert found == {f"c{i}": ("top", "c0", i) for i in range(70)} | {"own": ("me", "own", 0), "child": ("me", "own", 1)}


def test_repairing_twice_changes_nothing(spark):
    rows = [(0, " 007 ", 1, None, "b"), (1, "7", 1, "s1", None), (2, "7", 1, "s0", None), (3, "8", 1, "s", None), (4, "8", 2, None, None)]
    rows += [(5, "000", 1, None, None), (6, "x", 1, "s", None), (7, "x", 3, "s", None), (8, "00", 2, "s", None), (9, "7\n", 2, "s", None)]
    types = spark.createDataFrame([(1, "app", "organisation"), (2, "app", "user")], APP_CONTENT_TYPE_SCHEMA)
    objects = spark.createDataFrame([("organisation", 7), ("organisation", 0)], "model string, id long")
    kept, lost = repair_xref(spark.createDataFrame(rows, APP_XREF_SCHEMA), types, objects)
    stay = {(r.id, r.object_id, r.merged) for r in kept.collect()}
    assert stay == {(1, "7", 3), (4, "8", 1), (5, "0", 1), (7, "x", 1), (8, "0", 1), (9, "7\n", 1)}
    assert {(r.id, r.object_id, r.reason) for r in lost.collect()} == {
        (0, " 007 ", "duplicate"), (2, "7", "duplicate"), (3, "8", "no_object"), (6, "x", "no_object")
    }
    again, lost = repair_xref(kept.drop("merged"), types, objects)
    assert {tuple(r) for r in again.drop("merged").collect()} == {tuple(r) for r in kept.drop("merged").collect()}
    assert lost.isEmpty() and again.where("merged != 1").isEmpty()
