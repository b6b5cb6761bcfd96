"""API page jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from syncweave.plans.query_runs import land_query_runs
from syncweave.sources.files import write_json_folders
from syncweave.sources.store import RunStatsStore
from syncweave.sources.tables import read_table


def test_landed_records_are_neither_parsed_nor_listed_again(spark, data_dir, scratch_dir):
    replies = read_table(spark, os.path.join(data_dir, "sf0.001"), "crm_api_pages")
    found = land_query_runs(replies, f"{scratch_dir}/pages", RunStatsStore(spark, scratch_dir))
    plan = found.records._jdf.queryExecution().toString()
    assert "from_json" not in plan and "FileScan json" not in plan
    landed = spark.read.json(f"{scratch_dir}/pages")
    columns = ["entity", "Id", "Name", "external_id__c"]
    assert landed.count() == found.records.count() > 0
    assert found.records.select(columns).exceptAll(landed.select(columns)).count() == 0


def test_folders_are_the_same_on_mounted_disks_and_other_stores(spark, scratch_dir):
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.pages.link./all", f"file:{scratch_dir}")
    # Made-up records, some with line breaks and without values.
    rows = spark.createDataFrame(
        [("a:b/c=1", "000001", [("x\ny", 1), (None, None)]), ("a:b/c=1", "000002", [("é", 2)]), ("none", "000001", [])],
        "entity string, page string, records array<struct<Id: string, n: int>>",
    )
    found = {}
    for name, root in (("mounted", scratch_dir), ("store", "viewfs://pages/all")):
        write_json_folders(rows, "records", f"{root}/{name}")
        files = spark.read.text(f"{scratch_dir}/{name}", wholetext=True).select("value", "entity", "page")
        found[name] = sorted(map(tuple, files.withColumn("page", F.col("page").cast("int")).collect()))
    assert found["mounted"] == found["store"]
    assert [row[1:] for row in found["mounted"]] == [("a:b/c=1", 1), ("a:b/c=1", 2)]
