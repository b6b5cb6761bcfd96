"""Runs that touch few keys, added entities and API replies, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from syncweave.jobs import api_sync, owners
from syncweave.jobs.runs import sync_context
from syncweave.plans import runs
from syncweave.sources.crm_api import query_path, time_slices
from syncweave.sources.files import list_files
from syncweave.spec import DOMAIN, DOMAIN_OWNER, FULL_REFRESH_SINCE, ORGANISATION, TABLE_SCHEMAS
from syncweave.streaming.crm import sync_from_crm
from tests.compare import assert_same, duck, spark_rows

CASES = [(owners.domain_owner_sync, owners.DOMAIN_OWNER_SYNC_SQL), (api_sync.api_reply_sync, api_sync.API_REPLY_SYNC_SQL)]
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scratch_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder, scratch_dir), duck(folder), sql)
    # A second run on the same store changes nothing.
    assert_same(job(spark, folder, scratch_dir), duck(folder), sql)


@pytest.fixture()
def tables(spark, tmp_path):
    rows = {
        "app_organisation": [(i, f"org {i}", None) for i in range(100)],
        "app_domain": [(i, f"d{i}.test", None, "old") for i in range(100)],
        "app_xref": [(i, str(i), 1 + i % 2, None, None) for i in range(100)],
        "app_content_type": [(1, "app", "organisation"), (2, "app", "domain")],
        "crm_account": [("001A", "org 7", "7", T0, T0)],
        "crm_domain": [("a0D1", "d5.test", None, None, None, None, " 05 ", T0, T0), ("a0D2", "d6.test", "001A", None, None, None, "6", T0, T0)],
        "sync_checkpoint": [],
    }
    for name, held in rows.items():
        spark.createDataFrame(held, TABLE_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_a_changed_key_rewrites_one_bucket_of_each_target(spark, tables, scratch_dir):
    ctx = sync_context(spark, tables, scratch_dir)
    since = {ORGANISATION.entity: FULL_REFRESH_SINCE}
    run = runs.extract(ctx, T0, since=since, specs=(ORGANISATION,))
    result = runs.apply(ctx, run)
    assert result.summary == [("organisation", 100, 100, 1, 0), ("xref", 100, 101, 0, 1)]
    layouts = ctx.store.commit_records()[0]["layouts"]
    assert {name: len(layout["runs"]) for name, layout in layouts.items()} == {"organisation": 1, "xref": 1}
    written = spark.read.parquet(ctx.store.table_path("organisation", run.run_id)).count()
    assert 0 < written < 50

    fresh = sync_context(spark, tables, scratch_dir)
    assert {r.id: r.salesforce_id for r in fresh.target("organisation").collect()} == {i: "001A" if i == 7 else None for i in range(100)}
    assert fresh.target("xref").count() == 101
    assert fresh.target("xref").where("object_id = '7' AND content_type_id = 1").collect()[0].salesforce_id == "001A"


def test_two_entities_may_update_one_target(spark, tables, scratch_dir):
    ctx = sync_context(spark, tables, scratch_dir)
    since = {spec.entity: FULL_REFRESH_SINCE for spec in (DOMAIN, DOMAIN_OWNER)}
    result = runs.apply(ctx, runs.extract(ctx, T0, since=since, specs=(DOMAIN, DOMAIN_OWNER)))
    assert result.summary[0] == ("domain", 100, 100, 2, 0)
    changed = ctx.target("domain").where("salesforce_id IS NOT NULL OR salesforce_organisation_id IS NULL")
    assert spark_rows(changed) == [(5, "d5.test", "a0D1", None), (6, "d6.test", "a0D2", "001A")]


def reply(run: int, page: int, url: str, records: list[tuple], total: int, following: str | None = None, error: str | None = None):
    body = {"totalSize": total, "done": following is None, "records": [{"Id": i, "Name": i, "external_id__c": key} for i, key in records]}
    if following:
        body["nextRecordsUrl"] = following
    if error:
        body = [{"message": "made up", "errorCode": error}]
    key = f"crm-changes-organisation-2024-01-0{run}T00:00:00Z.{page:06d}.json"
    return key, "organisation", url, T0 + dt.timedelta(days=run, seconds=page), 400 if error else 200, json.dumps(body)


def test_only_complete_query_runs_are_applied(spark, tables, scratch_dir):
    replies = [
        reply(1, 1, "/query?q", [("A1", "1"), ("A2", "2")], 3, "/next/1"),
        reply(1, 2, "/next/1", [("A3", "3")], 3),
        reply(2, 1, "/query?q", [("B1", "1")], 2, "/next/2"),  # its second page is lost
        reply(3, 1, "/query?q", [("C2", "2")], 2),  # a record is missing
        reply(4, 1, "/query?q", [("D3", "3")], 2, "/next/4"),
        reply(4, 2, "/next/4", [], 0, error="INVALID_SESSION_ID"),
        reply(5, 1, "/query?q", [("E2", " 02 "), ("E9", "2"), ("none", "x")], 3),
        reply(6, 1, "/query?q", [], 0),
    ]
    spark.createDataFrame(replies, TABLE_SCHEMAS["crm_api_pages"]).write.parquet(f"{tables}/crm_api_pages.parquet")
    found = api_sync.api_reply_sync(spark, tables, scratch_dir).where("set_by IS NOT NULL")
    assert [(r[1], r[2], r[3].day) for r in spark_rows(found)] == [(1, "A1", 1), (2, "E9", 5), (3, "A3", 1)]

    ctx = sync_context(spark, tables, scratch_dir)
    run_id = ctx.store.commit_records()[0]["run_id"]
    refused = spark.read.parquet(ctx.store.landing_path(run_id, "runs_not_applied"))
    assert {r.run_start.day: r.problem for r in refused.collect()} == {2: "chain breaks off", 3: "records missing", 4: "INVALID_SESSION_ID"}
    assert sorted(r.records for r in ctx.stats.read().collect()) == [0, 2, 2, 2, 3, 3]
    pages = f"{ctx.store.landing_path(run_id, 'pages')}/entity=organisation"
    first = int((T0.timestamp()) * 1e6)
    assert [len(list_files(spark, f"{pages}/run={first}/page=00000{n}", ".json")) for n in (1, 2, 3)] == [1, 1, 0]
    assert {r.object_id: r.salesforce_id for r in ctx.target("xref").where("salesforce_id IS NOT NULL").collect()} == {
        "1": "A1", "2": "E9", "3": "A3", " 02 ": "E2", "x": "none"
    }


def test_a_stopped_stream_from_the_crm_goes_on_where_its_last_commit_ended(spark, tables, tmp_path, scratch_dir):
    # Made-up replies for two windows; a query for any other window gets an error.
    first, second = T0, T0 + dt.timedelta(hours=1)
    windows = [(FULL_REFRESH_SINCE, first, {"Id": "001A", "external_id__c": "7"}), (first, second, {"Id": "001B", "external_id__c": "8"})]
    replies = {}
    for since, until, record in windows:
        (bounds,) = time_slices(since, until, 1)
        replies[query_path(ORGANISATION, *bounds)] = [200, json.dumps({"totalSize": 1, "done": True, "records": [record]})]
    (tmp_path / "replies.json").write_text(json.dumps(replies))

    def sync(until, **hooks):
        ctx = sync_context(spark, tables, scratch_dir)
        sync_from_crm(ctx, ORGANISATION, {"until": until.isoformat(), "replay_file": str(tmp_path / "replies.json")}, **hooks)

    def state():
        ctx = sync_context(spark, tables, scratch_dir)
        linked = {r.id: r.salesforce_id for r in ctx.target("organisation").where("salesforce_id IS NOT NULL").collect()}
        return linked, runs.checkpoint_times(ctx).get(ORGANISATION.entity), len(ctx.store.commit_records())

    def stop():
        raise runs.RunInterrupted("stopped before the commit")

    with pytest.raises(Exception, match="stopped before the commit"):
        sync(first, before_commit=stop)
    assert state() == ({}, None, 0)
    sync(first)
    assert state() == ({7: "001A"}, first, 1)
    sync(second)
    assert state() == ({7: "001A", 8: "001B"}, second, 2)
    sync(second)
    assert state() == ({7: "001A", 8: "001B"}, second, 2)
