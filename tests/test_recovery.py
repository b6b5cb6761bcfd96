"""Runs that stop before their commit, reruns and replays."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from syncweave.jobs import runs as jobs
from syncweave.plans import backfill as bf
from syncweave.plans import runs
from syncweave.spec import FULL_REFRESH_SINCE
from tests.compare import spark_rows

NOW = dt.datetime(2025, 1, 5, tzinfo=dt.timezone.utc)
TABLES = ("organisation", "domain", "xref")


def _state(ctx: runs.SyncContext) -> dict:
    out = {name: spark_rows(ctx.target(name)) for name in TABLES}
    out["checkpoint"] = spark_rows(ctx.checkpoints())
    return out


def _stop():
    raise runs.RunInterrupted("stopped before the commit marker")


def test_stop_before_commit_changes_nothing_and_rerun_converges(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    ctx = jobs.sync_context(spark, folder, os.path.join(scratch_dir, "stopped"))
    before = _state(ctx)
    run = runs.extract(ctx, NOW)
    with pytest.raises(runs.RunInterrupted):
        runs.apply(ctx, run, checkpoint_entities=jobs.LIVE_ENTITIES, before_commit=_stop)
    assert _state(ctx) == before
    rerun = runs.extract(ctx, NOW)
    runs.apply(ctx, rerun, checkpoint_entities=jobs.LIVE_ENTITIES)
    clean = jobs.sync_context(spark, folder, os.path.join(scratch_dir, "clean"))
    runs.apply(clean, runs.extract(clean, NOW), checkpoint_entities=jobs.LIVE_ENTITIES)
    assert _state(ctx) == _state(clean)
    assert _state(ctx) != before


def test_applying_the_same_run_twice_gives_the_same_state(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    ctx = jobs.sync_context(spark, folder, scratch_dir)
    since = {e: FULL_REFRESH_SINCE for e in jobs.LIVE_ENTITIES}
    run = runs.extract(ctx, NOW, since=since, visible_until=None)
    first = runs.apply(ctx, run)
    once = _state(ctx)
    assert runs.apply(ctx, run).summary == []
    again = runs.ExtractRun("replay-" + run.run_id, run.now, run.since, run.manifest, run.lookup_path, run.counts)
    second = runs.apply(ctx, again)
    assert _state(ctx) == once
    inserted = {t[0]: t[4] for t in second.summary}
    assert inserted["xref"] == 0 and {t[0]: t[4] for t in first.summary}["xref"] > 0
    ids = ctx.target("xref").groupBy("id").count().where(F.col("count") > 1).count()
    assert ids == 0


def test_full_refresh_with_null_out_matches_its_job(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    ctx = jobs.sync_context(spark, folder, scratch_dir)
    since = {e: FULL_REFRESH_SINCE for e in jobs.LIVE_ENTITIES}
    runs.apply(ctx, runs.extract(ctx, NOW, since=since, visible_until=None), null_out=True)
    from syncweave.jobs.targets import full_refresh_with_null_out

    expected = full_refresh_with_null_out(spark, folder)
    org = ctx.target("organisation").select(F.lit("organisation").alias("target"), "id", "name", "salesforce_id", F.lit(None).cast("string").alias("salesforce_organisation_id"))
    dom = ctx.target("domain").select(F.lit("domain").alias("target"), "id", "name", "salesforce_id", "salesforce_organisation_id")
    assert spark_rows(org.unionByName(dom)) == spark_rows(expected)


def test_stopped_backfill_resumes_at_first_uncommitted_window(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    step = dt.timedelta(days=30)
    ctx = jobs.sync_context(spark, folder, os.path.join(scratch_dir, "resumed"))
    with pytest.raises(runs.RunInterrupted):
        bf.backfill(ctx, FULL_REFRESH_SINCE, step, NOW, stop_after=5)
    partial = spark_rows(bf.backfill_state(ctx, bf.windows(FULL_REFRESH_SINCE, step, NOW)))
    resumed = spark_rows(bf.backfill(ctx, FULL_REFRESH_SINCE, step, NOW))
    clean = spark_rows(bf.backfill(jobs.sync_context(spark, folder, os.path.join(scratch_dir, "clean")), FULL_REFRESH_SINCE, step, NOW))
    assert resumed == clean
    assert partial != clean
    assert max(r[4] for r in partial) == bf.windows(FULL_REFRESH_SINCE, step, NOW)[4][1].replace(tzinfo=None)


def test_null_out_is_refused_outside_a_full_refresh(spark, data_dir, scratch_dir):
    ctx = jobs.sync_context(spark, os.path.join(data_dir, "sf0.001"), scratch_dir)
    run = runs.extract(ctx, NOW)
    with pytest.raises(ValueError, match="full-refresh"):
        runs.apply(ctx, run, null_out=True)
