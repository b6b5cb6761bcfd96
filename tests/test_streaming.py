"""Streaming jobs: any batching, any arrival order, restarts and replays."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from syncweave.jobs import streams
from syncweave.sources.store import RunStore
from syncweave.sources.tables import read_table
from syncweave.streaming import sync as st
from tests.compare import assert_same, duck, spark_rows

COPIED = ["app_xref", "app_content_type", "app_organisation", "app_domain"]


def _split_folder(spark, source: str, dest: str, parts: int, newest_first: bool = True) -> None:
    """A copy of the CRM exports as several files per table, written one at a
    time so the file stream sees them in order; newest changes first, so that
    older changes arrive later."""
    os.makedirs(dest, exist_ok=True)
    for name in COPIED:
        shutil.copy(os.path.join(source, f"{name}.parquet"), os.path.join(dest, f"{name}.parquet"))
    for table in ("crm_account", "crm_domain"):
        rows = read_table(spark, source, table)
        order = F.col("LastModifiedDate").desc() if newest_first else F.col("LastModifiedDate")
        ranked = rows.withColumn("_part", F.ntile(parts).over(Window.orderBy(order, F.col("Id"))))
        for p in range(1, parts + 1):
            ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(
                os.path.join(dest, f"{table}.parquet")
            )


@pytest.fixture(scope="module")
def split_dir(spark, data_dir, tmp_path_factory):
    dest = str(tmp_path_factory.mktemp("split") / "tables")
    _split_folder(spark, os.path.join(data_dir, "sf0.001"), dest, parts=3)
    return dest


def test_streaming_sync_matches_batch_in_any_order(spark, data_dir, split_dir, scratch_dir):
    got = streams.streaming_sync(spark, split_dir, store_root=scratch_dir, max_files_per_trigger=1)
    assert len(st.committed_batches(RunStore(spark, scratch_dir))) >= 3
    assert_same(got, duck(os.path.join(data_dir, "sf0.001")), streams.STREAMING_SYNC_SQL)


def test_streaming_sync_keeps_targets_with_the_same_rule(spark, data_dir, split_dir, scratch_dir):
    streams.streaming_sync(spark, split_dir, store_root=scratch_dir, max_files_per_trigger=1)
    targets = {
        "organisation": read_table(spark, split_dir, "app_organisation"),
        "domain": read_table(spark, split_dir, "app_domain"),
    }
    got = streams.synced_targets(spark, RunStore(spark, scratch_dir), targets)
    assert_same(got, duck(os.path.join(data_dir, "sf0.001")), streams.STREAMING_TARGET_UPDATE_SQL)


def test_compacted_deltas_give_the_same_xref(spark, data_dir, split_dir, scratch_dir):
    got = streams.streaming_sync(spark, split_dir, store_root=scratch_dir, max_files_per_trigger=1, compact_every=2)
    kinds = [r["kind"] for r in RunStore(spark, scratch_dir).commit_records()]
    assert "compact" in kinds
    assert_same(got, duck(os.path.join(data_dir, "sf0.001")), streams.STREAMING_SYNC_SQL)


def test_streaming_targets_match_batch_in_any_order(spark, data_dir, split_dir, scratch_dir):
    got = streams.streaming_target_update(spark, split_dir, store_root=scratch_dir, max_files_per_trigger=1)
    assert_same(got, duck(os.path.join(data_dir, "sf0.001")), streams.STREAMING_TARGET_UPDATE_SQL)


def test_streaming_extract_lands_every_row_once_across_restarts(spark, data_dir, tmp_path, scratch_dir):
    source = os.path.join(data_dir, "sf0.001")
    dest = str(tmp_path / "tables")
    _split_folder(spark, source, dest, parts=2)
    held = str(tmp_path / "held")
    os.makedirs(held)
    # Stop after the first part of each table: hold the second files back.
    for table in ("crm_account", "crm_domain"):
        files = sorted(f for f in os.listdir(os.path.join(dest, f"{table}.parquet")) if f.endswith(".parquet"))
        os.makedirs(os.path.join(held, table))
        for f in files[len(files) // 2:]:
            shutil.move(os.path.join(dest, f"{table}.parquet", f), os.path.join(held, table, f))
    first = streams.streaming_extract(spark, dest, store_root=scratch_dir).count()
    for table in ("crm_account", "crm_domain"):
        for f in os.listdir(os.path.join(held, table)):
            shutil.move(os.path.join(held, table, f), os.path.join(dest, f"{table}.parquet", f))
    got = streams.streaming_extract(spark, dest, store_root=scratch_dir)
    assert 0 < first < got.count()
    assert_same(got, duck(source), streams.STREAMING_EXTRACT_SQL)


def test_replayed_fold_changes_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = read_table(spark, folder, "crm_account").select(
        F.lit("organisation").alias("model"),
        F.col("external_id__c").alias("id"),
        F.col("LastModifiedDate").alias("lastmodifieddate"),
        F.col("Id").alias("salesforce_id"),
    ).where(F.col("id").isNotNull())
    once = st.fold_latest(None, rows, ["model", "id"], ["lastmodifieddate", "salesforce_id"], [])
    twice = st.fold_latest(once, rows, ["model", "id"], ["lastmodifieddate", "salesforce_id"], [])
    assert spark_rows(once) == spark_rows(twice)
