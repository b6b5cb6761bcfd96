"""Uncovered time spans, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from syncweave.operators.spans import count_overlaps, uncovered

ORIGIN = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SPANS = "entity string, start timestamp, end timestamp"


def at(hours: float) -> dt.datetime:
    return ORIGIN + dt.timedelta(hours=hours)


def spans(spark, *rows):
    return spark.createDataFrame([(entity, at(start), at(end)) for entity, start, end in rows], SPANS)


def hours(rows) -> set[tuple]:
    since = ORIGIN.replace(tzinfo=None)
    return {(r.entity, *((t - since) / dt.timedelta(hours=1) for t in (r.gap_start, r.gap_end)), *r[3:]) for r in rows}


def test_spans_that_overlap_or_meet_leave_no_gap(spark):
    whole = spans(
        spark,
        *[("a", -5, 2), ("a", 2, 4), ("a", 3, 3.5), ("a", 3, 3.5), ("a", 5, 80), ("a", 30, 31), ("a", 81, 90), ("a", 95, 93)],
        *[("b", -9, -1), ("c", -1, 50), ("other", 0, 1)],
    )
    until = spark.createDataFrame([("a", at(100)), ("b", at(60)), ("c", at(50)), ("d", at(-1)), ("e", at(1))], "entity string, end timestamp")
    gaps = uncovered(whole.where("entity != 'other'"), until, "entity", ORIGIN)
    assert hours(gaps.collect()) == {("a", 4, 5), ("a", 80, 81), ("a", 90, 100), ("b", 0, 60), ("e", 0, 1)}


def test_spans_that_only_touch_a_gap_do_not_count(spark):
    gaps = spans(spark, ("a", 10, 90), ("b", 10, 90)).toDF("entity", "gap_start", "gap_end")
    tried = spans(spark, ("a", 0, 10), ("a", 90, 99), ("a", 0, 10.5), ("a", 0, 200), ("a", 30, 80), ("a", 30, 80), ("a", 50, 40), ("c", 0, 99))
    assert hours(count_overlaps(gaps, tried, "entity", "failed").collect()) == {("a", 10, 90, 4), ("b", 10, 90, 0)}
