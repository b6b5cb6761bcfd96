"""As-of matching: for each time, the latest mark before it.

Times are cut into hours.  Within an hour, marks and times are sorted
together and each time takes the last mark seen; where its hour has none yet,
the last mark of the hours before counts.  No time is compared with a range of
marks, and no task holds more than the distinct times of one hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(times: DataFrame, marks: DataFrame, by: str) -> DataFrame:
    """(by, time, before) for every distinct (by, time) of ``times``.

    ``marks`` holds (by, mark).  ``before`` is the greatest mark strictly
    before the time, null if there is none.
    """
    is_mark = F.lit(True).alias("_is_mark")
    points = marks.select(by, F.col("mark").alias("time"), is_mark).unionByName(
        times.select(by, "time", (~is_mark).alias("_is_mark"))
    )
    points = points.where(F.col("time").isNotNull()).distinct().withColumn("_hour", F.date_trunc("hour", "time"))
    mark = F.when(F.col("_is_mark"), F.col("time"))

    # The last mark of each hour, carried over to the hours after it.
    hours = points.groupBy(by, "_hour").agg(F.max(mark).alias("_last"))
    earlier = Window.partitionBy(by).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(by, "_hour", F.max("_last").over(earlier).alias("_carried"))

    # At equal times the mark comes last, so that it does not count as before.
    inside = Window.partitionBy(by, "_hour").orderBy("time", "_is_mark").rowsBetween(Window.unboundedPreceding, -1)
    seen = points.select(by, "_hour", "time", "_is_mark", F.max(mark).over(inside).alias("_seen"))
    return (
        seen.where(~F.col("_is_mark"))
        .join(carried, [by, "_hour"])
        .select(by, "time", F.coalesce("_seen", "_carried").alias("before"))
    )
