"""End-to-end runs against their reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from syncweave.jobs import records as rec
from syncweave.jobs import runs as r
from syncweave.sources.files import write_json_pages
from syncweave.spec import LOOKUP_SCHEMA
from tests.compare import assert_same, duck

CASES = [
    (r.extract_changes, r.EXTRACT_CHANGES_SQL),
    (r.full_refresh_extract, r.FULL_REFRESH_EXTRACT_SQL),
    (r.orphan_extract, rec.ORPHAN_EXTRACT_SQL),
    (r.csv_landing, r.CSV_LANDING_SQL),
    (r.json_page_sink, r.JSON_PAGE_SINK_SQL),
    (r.apply_changes, r.APPLY_CHANGES_SQL),
    (r.scheduled_sync, r.SCHEDULED_SYNC_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_manifest_lists_landed_files_and_fields(spark, data_dir):
    rows = {m.model: m for m in r.extract_manifest(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert set(rows) == {"organisation", "domain"}
    assert rows["organisation"].entity == "organisation" and rows["domain"].entity == "domainRelation"
    for row in rows.values():
        assert row.files and all("run_id=" in f and f.endswith(".csv") for f in row.files)
        assert all(os.path.exists(f.replace("file:", "")) for f in row.files)
        assert (row.join_fields, row.update_fields) == (["id"], ["salesforce_id"])
    assert rows["organisation"].null_fields == ["salesforce_id"]
    assert rows["domain"].null_fields == ["salesforce_id", "salesforce_organisation_id"]
    assert rows["organisation"].lookup_file == rows["domain"].lookup_file
    assert "run_id=" in rows["domain"].lookup_file


def test_run_report_counts_the_quarantined_rows(spark, data_dir):
    from syncweave.jobs import xref as xj

    folder = os.path.join(data_dir, "sf0.001")
    report = r.sync_run_report(spark, folder).collect()
    assert len(report) == 1
    expected = {row["reason"]: row["count"] for row in xj.lookup_rejects(spark, folder).groupBy("reason").count().collect()}
    got = report[0]
    assert got.rejects_bad_key == expected.get("bad_key", 0)
    assert got.rejects_too_long == expected.get("too_long", 0)
    assert got.rejects_unknown_model == expected.get("unknown_model", 0)
    failed = {c.check_name for c in xj.reconcile_counts(spark, folder).collect() if not c.ok}
    assert set(got.failed_checks) == failed
    assert set(got.tables) == {"organisation", "domain", "xref", "checkpoint"}



def test_csv_landing_writes_every_entity_and_the_lookup(spark, data_dir, scratch_dir):
    rows = r.csv_landing(spark, os.path.join(data_dir, "sf0.001"), store_root=scratch_dir)
    (run,) = os.listdir(os.path.join(scratch_dir, "landing"))
    landed = os.path.join(scratch_dir, "landing", run)
    assert {"organisation", "domainRelation", "lookup"} <= set(os.listdir(landed))
    lookup = spark.read.schema(LOOKUP_SCHEMA).option("header", True).csv(os.path.join(landed, "lookup"))
    assert {row.model for row in lookup.select("model").distinct().collect()} == {"organisation", "domain"}
    assert rows.count() > 0


def test_no_task_gets_all_pages_of_an_entity(spark, scratch_dir):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        rows = spark.range(400).select(F.lit("organisation").alias("entity"), F.col("id").cast("string").alias("salesforce_id"))
        pages = write_json_pages(rows, f"{scratch_dir}/pages", 50, ["salesforce_id"], "r1")
        assert {row["count"] for row in pages.groupBy("page").count().collect()} == {50}
        assert pages.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
