"""Catching up a backlog in consecutive (since, until] windows.

Window k sees only rows visible at its end and extracts the records whose
current image among them was modified inside it.  Because images are ranked
by modification time first, that image is always one modified *and* made
visible inside window k, and it outranks every image visible earlier.  So the
extraction of every window is one aggregate over the export: tag each image
with the window of its modification and the window of its visibility, keep
images where the two agree, and take the top image per (Id, window).

Each window's lookup rows land in their own partition; the window is applied
when its commit marker (which carries its checkpoint) is written, in window
order.  Partitions and markers are named by the window's bounds, so a stopped
backfill resumes at the first window without a marker, and one that goes on
with a later end or another step reads every window that is new or longer.
The backfill state - the latest window's row per (model, id) - is read from
the committed windows asked for only.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncweave.functions.keys import has_text_key
from syncweave.operators.current import image_order
from syncweave.plans.runs import RunInterrupted, SyncContext
from syncweave.sources.local import local_rows
from syncweave.sources.store import path_exists
from syncweave.sources.tables import read_table
from syncweave.spec import LIVE_SPECS

DELTA_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("salesforce_id", T.StringType()),
        T.StructField("lastmodifieddate", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("window", T.StringType()),
    ]
)


def windows(start: dt.datetime, step: dt.timedelta, end: dt.datetime) -> list[tuple[dt.datetime, dt.datetime]]:
    """Consecutive (lo, hi] windows from ``start`` by ``step``; the last ends at ``end``."""
    out, lo = [], start
    while lo < end:
        hi = min(lo + step, end)
        out.append((lo, hi))
        lo = hi
    return out


def _micros(t: dt.datetime) -> int:
    return round((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


def _window_of(ts_col: str, start_us: int, step_us: int) -> F.Column:
    """Index of the (lo, hi] window holding a time after ``start``: exact integer arithmetic."""
    return F.expr(f"CAST((unix_micros({ts_col}) - {start_us} + {step_us} - 1) div {step_us} - 1 AS INT)")


def extracted_by_window(ctx: SyncContext, start: dt.datetime, step: dt.timedelta, end: dt.datetime) -> DataFrame:
    """Lookup rows of every window, one per (model, id, window): the greatest
    lastmodifieddate, then salesforce_id, among the records the window extracts."""
    start_us, step_us, end_us = _micros(start), _micros(start + step) - _micros(start), _micros(end)
    parts = []
    for spec in LIVE_SPECS:
        rows = read_table(ctx.spark, ctx.folder, spec.source_table).where(
            (F.col(spec.modified_col) > F.lit(start)) & (F.col(spec.visible_col) <= F.lit(end))
        )
        tagged = rows.withColumn("window", _window_of(spec.modified_col, start_us, step_us)).where(
            F.col("window") == _window_of(spec.visible_col, start_us, step_us)
        )
        order = image_order([c for c in rows.columns], spec)
        top = tagged.groupBy("Id", "window").agg(F.max(F.struct(*order)).alias("_img"))
        parts.append(
            top.select(
                F.lit(spec.model).alias("model"),
                F.col("_img.external_id__c").alias("id"),
                F.col("Id").alias("salesforce_id"),
                F.col(f"_img.{spec.modified_col}").alias("lastmodifieddate"),
                "window",
            )
        )
    rows = reduce(DataFrame.unionByName, parts).where(has_text_key("id"))
    best = F.max(F.struct("lastmodifieddate", "salesforce_id")).alias("_b")
    lo_us = F.lit(start_us) + F.col("window") * F.lit(step_us)
    hi_us = F.least(lo_us + F.lit(step_us), F.lit(end_us))
    return rows.groupBy("model", "id", "window").agg(best).select(
        "model",
        "id",
        F.col("_b.salesforce_id").alias("salesforce_id"),
        F.col("_b.lastmodifieddate").alias("lastmodifieddate"),
        F.timestamp_micros(hi_us).alias("window_end"),
        F.concat_ws("-", lo_us.cast("string"), hi_us.cast("string")).alias("window"),
    )


def _name(window: tuple[dt.datetime, dt.datetime]) -> str:
    """A window's name: its bounds in microseconds."""
    return "-".join(str(_micros(bound)) for bound in window)


def _run_id(name: str) -> str:
    return f"backfill-window-{name}"


def backfill(
    ctx: SyncContext,
    start: dt.datetime,
    step: dt.timedelta,
    end: dt.datetime,
    stop_after: int | None = None,
) -> DataFrame:
    """Apply every uncommitted window in order; return the backfill state.

    ``stop_after`` stops (as a failure would) once that many windows have
    been committed in this call.
    """
    spark, store = ctx.spark, ctx.store
    wins = {_name(window): window for window in windows(start, step, end)}
    todo = [name for name in wins if not store.is_committed(_run_id(name))]
    deltas = f"{store.root}/tables/backfill_delta"
    if todo:
        rows = extracted_by_window(ctx, start, step, end).where(F.col("window").isin(*todo))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("window")
            .parquet(deltas)
        )
    applied = 0
    for name in todo:
        until = wins[name][1].isoformat()
        store.commit(_run_id(name), ["backfill_delta"], kind="backfill", checkpoint=until, window=name)
        applied += 1
        if stop_after is not None and applied >= stop_after and name != todo[-1]:
            raise RunInterrupted(f"stopped after window ending {until}")
    return backfill_state(ctx, list(wins.values()))


def backfill_state(ctx: SyncContext, wins: list[tuple[dt.datetime, dt.datetime]]) -> DataFrame:
    """The latest committed window's row per (model, id)."""
    store = ctx.store
    done = [name for name in map(_name, wins) if store.is_committed(_run_id(name))]
    deltas = f"{store.root}/tables/backfill_delta"
    if not done or not path_exists(ctx.spark, deltas):
        return local_rows(ctx.spark, [], DELTA_SCHEMA).drop("window")
    rows = ctx.spark.read.schema(DELTA_SCHEMA).parquet(deltas).where(F.col("window").isin(*done))
    best = F.max(F.struct("window_end", "lastmodifieddate", "salesforce_id")).alias("_b")
    return rows.groupBy("model", "id").agg(best).select(
        "model",
        "id",
        F.col("_b.salesforce_id").alias("salesforce_id"),
        F.col("_b.lastmodifieddate").alias("lastmodifieddate"),
        F.col("_b.window_end").alias("window_end"),
    )
