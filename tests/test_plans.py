"""Physical plans: filters reach the scans, only needed columns are read,
the dimension side is broadcast, work stays on the JVM."""

from __future__ import annotations

import os

import pytest

from syncweave.jobs import records, xref


def plan_of(df) -> str:
    """The physical plan before adaptive re-planning, with scan details in full."""
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_time_filter_reaches_the_scan(spark, folder):
    plan = plan_of(records.account_change_set(spark, folder))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "GreaterThan(LastModifiedDate" in pushed and "LessThanOrEqual(SystemModstamp" in pushed


def test_lookup_scans_read_only_key_columns(spark, folder):
    plan = plan_of(xref.xref_upsert(spark, folder))
    assert "Organisation__r" not in plan and "Public_suffix__c" not in plan


def test_content_types_are_broadcast(spark, folder):
    plan = plan_of(xref.xref_upsert(spark, folder))
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan


def test_current_images_combine_map_side(spark, folder):
    plan = plan_of(records.entity_scan(spark, folder))
    assert "partial_max" in plan


def test_adaptive_skew_handling_is_on(spark):
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
