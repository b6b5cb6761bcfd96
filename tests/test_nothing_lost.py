"""What must not get lost: changes in continued backfills, error replies, first runs, odd CSV text."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from syncweave.jobs import runs as jobs
from syncweave.plans import backfill as bf
from syncweave.plans import runs
from syncweave.sources.files import read_csv, write_csv
from syncweave.spec import FULL_REFRESH_SINCE
from tests.compare import spark_rows

NOW = dt.datetime(2025, 1, 5, tzinfo=dt.timezone.utc)


def test_continued_backfill_equals_a_fresh_one(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    month, two_months = dt.timedelta(days=30), dt.timedelta(days=60)

    def fresh(name, step):
        return spark_rows(bf.backfill(jobs.sync_context(spark, folder, f"{scratch_dir}/{name}"), FULL_REFRESH_SINCE, step, NOW))

    ctx = jobs.sync_context(spark, folder, f"{scratch_dir}/continued")
    bf.backfill(ctx, FULL_REFRESH_SINCE, month, dt.datetime(2024, 6, 10, tzinfo=dt.timezone.utc))
    assert spark_rows(bf.backfill(ctx, FULL_REFRESH_SINCE, month, NOW)) == fresh("month", month)
    assert spark_rows(bf.backfill(ctx, FULL_REFRESH_SINCE, two_months, NOW)) == fresh("two", two_months)


def landed(spark, folder, bodies):
    """Made-up replies, one run each."""
    start = dt.datetime(2024, 1, 1)
    rows = [
        (f"crm-changes-organisation-2024-01-0{i}T00:00:00+00:00.000001.json", "organisation", "/query?q=x", start, status, body)
        for i, (status, body) in enumerate(bodies, 1)
    ]
    schema = "file_key string, entity string, request_url string, fetched_at timestamp, http_status int, body string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/crm_api_pages.parquet")


def test_entity_without_checkpoint_gets_one(spark, data_dir, scratch_dir):
    folder = f"{scratch_dir}/tables"
    shutil.copytree(os.path.join(data_dir, "sf0.001"), folder, copy_function=shutil.copyfile, ignore=shutil.ignore_patterns("sync_checkpoint*"))
    os.chmod(folder, 0o755)
    spark.createDataFrame([("organisation", "2024-12-01T00:00:00Z")], "entity string, last_checked string").write.parquet(
        f"{folder}/sync_checkpoint.parquet"
    )
    ctx = jobs.sync_context(spark, folder, f"{scratch_dir}/store")
    run = runs.extract(ctx, NOW)
    assert run.since["domainRelation"] == FULL_REFRESH_SINCE and run.counts["domainRelation"] > 0
    runs.commit_extract(ctx, run, tuple(run.since))
    assert {r.entity for r in ctx.checkpoints().collect()} == {"organisation", "domainRelation"}
    assert runs.extract(ctx, NOW + dt.timedelta(hours=1)).counts["domainRelation"] == 0


def test_csv_keeps_backslashes_nulls_and_empty_text(spark, scratch_dir):
    # Made-up names that look like CSV's own marks.
    names = ["\\N", "\\\\N", "\\", "", None, "a\\N", '"\\"', "x,\n y "]
    rows = spark.createDataFrame(list(enumerate(names)), "i int, name string")
    write_csv(rows, f"{scratch_dir}/csv")
    assert {r.i: r.name for r in read_csv(spark, f"{scratch_dir}/csv", rows.schema).collect()} == dict(enumerate(names))
