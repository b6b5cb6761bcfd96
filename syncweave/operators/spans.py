"""Time spans that are open at their start and closed at their end: (start, end].

Spans are cut into days, so that no task holds all spans of a group and no span
is compared with all others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def uncovered(spans: DataFrame, until: DataFrame, by: str, since: dt.datetime) -> DataFrame:
    """(by, gap_start, gap_end): the longest spans after ``since`` that no given span covers.

    ``until`` holds (by, end), one row for each group to look at.  ``spans``
    holds (by, start, end) and reaches no further; spans that overlap or meet
    leave no gap, and one that ends before it starts covers nothing.
    """
    first = F.lit(since).cast("timestamp")
    # An empty span at the end closes the last gap.
    last = until.select(by, F.col("end").alias("start"), "end")
    spans = spans.where("start < end").select(by, "start", "end").unionByName(last).where(F.col("end") > first)
    spans = spans.groupBy(by, F.greatest("start", first).alias("start")).agg(F.max("end").alias("end"))
    spans = spans.withColumn("_day", F.date_trunc("day", "start"))

    earlier = Window.partitionBy(by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = spans.groupBy(by, "_day").agg(F.max("end").alias("_last"))
    days = days.select(by, "_day", F.max("_last").over(earlier).alias("_carried"))
    inside = Window.partitionBy(by, "_day").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = spans.withColumn("_seen", F.max("end").over(inside)).join(days, [by, "_day"])
    gaps = covered.select(by, F.greatest("_seen", "_carried", first).alias("gap_start"), F.col("start").alias("gap_end"))
    return gaps.where("gap_start < gap_end")


def count_overlaps(gaps: DataFrame, spans: DataFrame, by: str, name: str) -> DataFrame:
    """``gaps`` with the number of spans (by, start, end) that share some time with each."""

    def days(start: str, end: str) -> F.Column:
        return F.explode(F.sequence(F.date_trunc("day", start), F.date_trunc("day", end), F.expr("INTERVAL 1 DAY")))

    gap_days = gaps.withColumn("_day", days("gap_start", "gap_end"))
    span_days = spans.where("start < end").select(by, "start", "end").withColumn("_day", days("start", "end"))
    met = gap_days.join(span_days, [by, "_day"]).where("start < gap_end AND end > gap_start")
    # Counted on the first day of the time they share.
    met = met.where(F.col("_day") == F.date_trunc("day", F.greatest("start", "gap_start")))
    counts = met.groupBy(by, "gap_start").agg(F.count(F.lit(1)).alias(name))
    return gaps.join(counts, [by, "gap_start"], "left").fillna(0, [name])
